"""Explicit schemas and loaders for the city tables.

Raw exports are read with a declared schema rather than an inferred one, so a
file whose types drift fails loudly instead of silently changing a column.
Every loader takes the folder that holds the tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.shipping import ship_package

# Column layouts of the raw tables, as the jobs receive them.
SCHEMAS: dict[str, str] = {
    "trips": (
        "seq_id BIGINT, hubway_id BIGINT, status STRING, duration INT, start_date STRING, "
        "strt_statn INT, end_date STRING, end_statn INT, bike_nr STRING, subsc_type STRING, "
        "zip_code STRING, birth_date INT, gender STRING"
    ),
    "stations": (
        "id INT, terminal STRING, station STRING, municipal STRING, lat DOUBLE, lng DOUBLE, "
        "status STRING"
    ),
    "neighborhoods": (
        "feature_id INT, properties STRUCT<name: STRING, acres: DOUBLE>, "
        "geometry STRUCT<type: STRING, coordinates: STRING>"
    ),
    "weather_daily": (
        "obs_date DATE, municipal STRING, temp_c DOUBLE, feels_like_c DOUBLE, humidity DOUBLE, "
        "wind_kmh DOUBLE, weathersit INT, holiday INT"
    ),
    "crime_reports": (
        "incident_number STRING, offense_code INT, offense_code_group STRING, district STRING, "
        "shooting STRING, occurred_on TIMESTAMP_NTZ, street STRING, latitude DOUBLE, "
        "longitude DOUBLE"
    ),
    "shops": (
        "store_id INT, manager_staff_id INT, address STRING, district STRING, city STRING, "
        "postal_code STRING, phone STRING"
    ),
    "films": (
        "film_id INT, title STRING, description STRING, release_year INT, rental_duration INT, "
        "rental_rate DECIMAL(4,2), length INT, replacement_cost DECIMAL(5,2), rating STRING, "
        "special_features ARRAY<STRING>"
    ),
    "film_category": "film_id INT, category_id INT, category_name STRING",
    "inventory": "inventory_id BIGINT, film_id INT, store_id INT, last_update TIMESTAMP_NTZ",
    "renters": (
        "customer_id BIGINT, store_id INT, first_name STRING, last_name STRING, email STRING, "
        "active INT, create_date TIMESTAMP_NTZ"
    ),
    "rentals": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id INT, last_update TIMESTAMP_NTZ"
    ),
    "payments": (
        "payment_id BIGINT, customer_id BIGINT, staff_id INT, rental_id BIGINT, "
        "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one city table with its declared schema (scan_table).

    Tables without a declared layout are read with the schema stored in the files.
    """
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
