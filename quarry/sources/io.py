"""Load delivered files into typed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import SCHEMAS
from quarry.sources.workspace import fresh_dir

# Text columns come back unchanged under these options: nothing is trimmed, a quote is doubled
# inside quotes, and line breaks may stand inside them. A field without anything, not even quotes,
# is read as the null value; as no text holds that one, empty text in quotes stays empty text.
DELIMITED = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\0",
    "emptyValue": "",
    "encoding": "UTF-8",
}

# The incident feed: semicolons between values, one byte a character, times to the microsecond.
FEED = {**DELIMITED, "sep": ";", "encoding": "ISO-8859-1", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
FEED_COLUMNS = [
    "offense_code", "incident_number", "offense_code_group", "district", "shooting", "occurred_on", "street", "latitude", "longitude",
]

RING = "array<array<double>>"


def store_rows(rows: DataFrame, label: str) -> DataFrame:
    """Create an empty typed table for this run, append the rows and return it.

    Every run has a table of its own under the shared folder, so loading again never doubles rows.
    """
    spark = rows.sparkSession
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, path=fresh_dir(spark, label), source="parquet", schema=rows.schema)
    rows.write.insertInto(name)
    return spark.table(name)


def load_trip_export(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The delimited trip export as a typed table, with every value as delivered."""
    rows = spark.read.options(**DELIMITED, sep=sep, mode="FAILFAST", enforceSchema=False).schema(SCHEMAS["trips"]).csv(path)
    return store_rows(rows, "trip_export")


def load_incident_feed(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated Latin-1 incident feed as a typed table that keeps the lines it can't read.

    ``broken_line`` holds the text of a line with too few or unreadable values,
    whose other columns are null; it is null for whole lines. A file is read by
    one task, as line breaks may stand inside quotes.
    """
    kinds = {f.name: f.dataType.simpleString() for f in T._parse_datatype_string(SCHEMAS["crime_reports"])}
    declared = ", ".join(f"{c} {kinds[c]}" for c in FEED_COLUMNS)
    read = (
        spark.read.options(**FEED, mode="PERMISSIVE", columnNameOfCorruptRecord="broken_line", columnPruning=False)
        .schema(f"{declared}, broken_line string").csv(path)
    )
    whole = F.col("broken_line").isNull()
    return store_rows(read.select(*[F.when(whole, F.col(c)).alias(c) for c in FEED_COLUMNS], "broken_line"), "incident_feed")


def replace_table(rows: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Write the rows as the catalog table ``name``, in the place of an earlier run's.

    Rows lie in ``buckets`` files by their key, each in the key's order, so joins
    and groupings by the key read tables of equal ``buckets`` without a shuffle. Every
    run writes a table of its own and then turns the view ``name`` to it, so
    readers find the old rows or the new ones, never none or both.
    """
    spark = rows.sparkSession
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    dealt = rows.repartition(buckets, key)  # the rows of a bucket meet in one task, which writes one file
    dealt.write.option("path", fresh_dir(spark, name)).bucketBy(buckets, key).sortBy(key).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


def load_neighborhood_files(spark: SparkSession, path: str) -> DataFrame:
    """Neighbourhood shapes from GeoJSON features, one to a line, as a table with nested coordinates.

    ``polygons`` lists polygons of rings of points; it is null for other shapes
    and where coordinates are missing or can't be read.
    """
    declared = (
        "feature_id INT, properties STRUCT<name: STRING, acres: DOUBLE>, geometry STRUCT<type: STRING, coordinates: STRING>"
    )
    read = spark.read.schema(declared).json(path)
    shape = F.col("geometry.coordinates")
    one, many = F.from_json(shape, f"array<{RING}>"), F.from_json(shape, f"array<array<{RING}>>")
    polygons = F.when((F.col("geometry.type") == "Polygon") & one.isNotNull(), F.array(one)).when(
        F.col("geometry.type") == "MultiPolygon", many
    )
    rows = read.select(
        "feature_id", "properties.name", "properties.acres", F.col("geometry.type").alias("geometry_type"), polygons.alias("polygons")
    )
    return store_rows(rows, "neighborhood_shapes")
