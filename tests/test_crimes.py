"""Geo and incident jobs against brute-force Python and DuckDB."""

import json
import re

import pytest

from conftest import assert_same, duck
from quarry.plans import crimes as Q
from quarry.plans.trips import CLEAN_TRIPS_SQL


def inside(ring, x, y):
    hit = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            hit = not hit
    return hit


@pytest.fixture(scope="module")
def parts(data_dir):
    feats = duck(data_dir).sql(
        "SELECT feature_id, properties.name, geometry.type, geometry.coordinates FROM neighborhoods ORDER BY feature_id"
    ).fetchall()
    out = []
    for fid, name, gtype, coords in feats:
        c = json.loads(coords)
        polys = [c] if gtype == "Polygon" else c
        for i, poly in enumerate(polys):
            out.append((name if gtype == "Polygon" else f"{name}_{i}", poly[0]))
    return out


def test_vertices(spark, data_dir, parts):
    got = sorted((r.group, r.order, r.name, r.lng, r.lat) for r in Q.neighborhood_vertices(spark, data_dir).collect())
    want = sorted((g, o, name, xy[0], xy[1]) for g, (name, ring) in enumerate(parts) for o, xy in enumerate(ring))
    assert got == want


def test_points_in_parts_brute_force(spark, data_dir, parts):
    pts = duck(data_dir).sql(
        "SELECT longitude, latitude FROM crime_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
    ).fetchall()
    want = {g: sum(inside(ring, x, y) for x, y in pts) for g, (_, ring) in enumerate(parts)}
    got = {r.group: r.crime_count for r in Q.crimes_per_neighborhood_part(spark, data_dir).collect()}
    assert got == want
    whole = {}
    for g, (name, _) in enumerate(parts):
        key = re.sub(r"_\d+$", "", name)
        whole[key] = whole.get(key, 0) + want[g]
    got_whole = {r.full_neighborhood: r.number_of_crimes for r in Q.crimes_per_neighborhood(spark, data_dir).collect()}
    assert got_whole == whole


def test_boundary_points_count_once_per_part(spark):
    # a unit square and its neighbour sharing the edge x = 1; made-up shapes for the test
    from pyspark.sql import functions as F

    from quarry.operators import geo as G

    sq = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    nb = [[1.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 0.0]]
    feats = spark.createDataFrame(
        [(1, ("a", None), ("Polygon", json.dumps([sq]))), (2, ("b", None), ("MultiPolygon", json.dumps([[nb], [sq]])))],
        "feature_id int, properties struct<name string, acres double>, geometry struct<type string, coordinates string>",
    )
    parts = G.numbered_parts(feats).select("name", "group", "ring")
    pts = spark.createDataFrame([(1.0, 0.5), (1.0, 1.0), (0.5, 0.5), (3.0, 3.0), (0.0, 0.0)], "x double, y double")
    hits = G.points_in_parts(pts, parts, "x", "y", cell=0.3).groupBy("name").count()
    got = {r.name: r["count"] for r in hits.collect()}
    assert got == {"a": 4, "b_0": 2, "b_1": 4}


def test_trip_starts_per_neighborhood(spark, data_dir, parts):
    con = duck(data_dir)
    st = con.sql("SELECT id, lng, lat FROM stations WHERE lng IS NOT NULL AND lat IS NOT NULL").fetchall()
    hood = {}
    for sid, x, y in st:
        for name, ring in parts:
            if inside(ring, x, y):
                hood.setdefault(sid, set()).add(re.sub(r"_\d+$", "", name))
    trips = con.sql(f"SELECT strt_statn FROM ({CLEAN_TRIPS_SQL}) WHERE strt_statn IS NOT NULL").fetchall()
    want = {re.sub(r"_\d+$", "", n): [0, set()] for n, _ in parts}
    want[None] = [0, set()]
    for (s,) in trips:
        for h in hood.get(s, {None}):
            want[h][0] += 1
            want[h][1].add(s)
    got = {r.full_neighborhood: (r.trips, r.stations) for r in Q.trip_starts_per_neighborhood(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


@pytest.mark.parametrize(
    "job,sql",
    [(Q.crimes_by_offense_group, Q.CRIMES_BY_OFFENSE_GROUP_SQL), (Q.crimes_calendar_profile, Q.CRIMES_CALENDAR_PROFILE_SQL)],
)
def test_crime_profiles(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
