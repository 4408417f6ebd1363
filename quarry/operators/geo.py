"""Polygon flattening and point-in-polygon counting.

Polygons arrive as GeoJSON features whose coordinates are JSON text. They are
parsed per geometry type with ``from_json`` and flattened with ``posexplode``.
Containment is a theta join, so points and polygon parts meet through an
equi-join on grid cells: each part is listed under every cell its bounding box
touches, each point falls in exactly one cell, and only those candidate pairs
run the exact test (ray crossing plus an explicit on-boundary check) as JVM
array expressions over the part's ring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def outer_rings(features: DataFrame) -> DataFrame:
    """One row per polygon part: (feature_id, name, part, ring) with the ring as [lng, lat] pairs.

    A Polygon gives one part named as its feature; a MultiPolygon gives one part
    per member polygon named ``name_i``. Holes are ignored.
    """
    gtype = F.col("geometry.type")
    coords = F.col("geometry.coordinates")
    polys = F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON))).when(
        gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON)
    )
    rings = F.transform(polys, lambda p: F.element_at(p, 1))
    parts = features.select(
        "feature_id",
        F.col("properties.name").alias("base"),
        gtype.alias("gtype"),
        F.posexplode(rings).alias("part", "ring"),
    )
    name = F.when(F.col("gtype") == "MultiPolygon", F.concat_ws("_", F.col("base"), F.col("part").cast("string"))).otherwise(
        F.col("base")
    )
    return parts.select("feature_id", name.alias("name"), "part", "ring")


def numbered_parts(features: DataFrame) -> DataFrame:
    """Parts with a ``group`` number from 0 over the table in (feature_id, part) order.

    The numbering window runs over polygon parts, a fixed-size dimension.
    """
    parts = outer_rings(features)
    w = Window.orderBy("feature_id", "part")
    return parts.withColumn("group", (F.row_number().over(w) - 1).cast("int"))


def vertices(features: DataFrame) -> DataFrame:
    """One row per outer-ring vertex: (name, group, order, lng, lat), closing vertex included."""
    parts = numbered_parts(features)
    v = parts.select("name", "group", F.posexplode("ring").alias("order", "xy"))
    return v.select(
        "name",
        "group",
        F.col("order").cast("int"),
        F.element_at("xy", 1).alias("lng"),
        F.element_at("xy", 2).alias("lat"),
    )


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def part_cells(parts: DataFrame, cell: float) -> DataFrame:
    """Each part with its bounding box, repeated under every grid cell the box touches."""
    xs = F.transform("ring", lambda p: F.element_at(p, 1))
    ys = F.transform("ring", lambda p: F.element_at(p, 2))
    boxed = parts.select(
        "*",
        F.array_min(xs).alias("minx"),
        F.array_max(xs).alias("maxx"),
        F.array_min(ys).alias("miny"),
        F.array_max(ys).alias("maxy"),
    )
    return boxed.select(
        "*",
        F.explode(F.sequence(_cell(F.col("minx"), cell), _cell(F.col("maxx"), cell))).alias("cx"),
    ).select("*", F.explode(F.sequence(_cell(F.col("miny"), cell), _cell(F.col("maxy"), cell))).alias("cy"))


def contains(ring: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies inside the closed ring or on its boundary (planar)."""
    idx = F.sequence(F.lit(1), F.size(ring) - 1)

    def vx(i):
        return F.element_at(F.element_at(ring, i), 1)

    def vy(i):
        return F.element_at(F.element_at(ring, i), 2)

    def on_edge(i):
        x1, y1, x2, y2 = vx(i), vy(i), vx(i + 1), vy(i + 1)
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        return (
            (cross == 0)
            & (px >= F.least(x1, x2))
            & (px <= F.greatest(x1, x2))
            & (py >= F.least(y1, y2))
            & (py <= F.greatest(y1, y2))
        )

    def crosses(i):
        x1, y1, x2, y2 = vx(i), vy(i), vx(i + 1), vy(i + 1)
        straddles = (y1 > py) != (y2 > py)
        return F.when(straddles & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1), 1).otherwise(0)

    boundary = F.exists(idx, on_edge)
    odd = F.aggregate(idx, F.lit(0), lambda acc, i: acc + crosses(i)) % 2 == 1
    return boundary | odd


def points_in_parts(points: DataFrame, parts: DataFrame, lng: str, lat: str, cell: float = 0.01) -> DataFrame:
    """Every (point, part) pair where the part contains the point, once per part.

    ``points`` keeps all its columns; ``parts`` must carry ``ring`` and its
    identifying columns. Points with NULL coordinates match nothing.
    """
    cells = part_cells(parts, cell)
    pts = points.filter(F.col(lng).isNotNull() & F.col(lat).isNotNull()).select(
        "*", _cell(F.col(lng), cell).alias("cx"), _cell(F.col(lat), cell).alias("cy")
    )
    cand = pts.join(cells, ["cx", "cy"]).filter(
        (F.col(lng) >= F.col("minx"))
        & (F.col(lng) <= F.col("maxx"))
        & (F.col(lat) >= F.col("miny"))
        & (F.col(lat) <= F.col("maxy"))
    )
    return cand.filter(contains(F.col("ring"), F.col(lng), F.col(lat))).drop(
        "cx", "cy", "minx", "maxx", "miny", "maxy", "ring"
    )


EARTH_RADIUS = 6_371_000.0


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in metres over a sphere between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(chord))
