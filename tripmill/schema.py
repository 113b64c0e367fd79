"""Canonical schemas and column groups of the trip feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 canonical trip columns, in feed order, with their types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "source_file"

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
# A landed trip row: the canonical columns plus the file it arrived in.
RAW_SCHEMA = T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField(SOURCE_FILE, T.StringType(), True)])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# The schema since 2025: three columns widened, one added.
_WIDENED = {"vendorid": T.LongType(), "passenger_count": T.DoubleType(), "ratecodeid": T.DoubleType()}
MERGED_SCHEMA = T.StructType([T.StructField(f.name, _WIDENED.get(f.name, f.dataType)) for f in RAW_SCHEMA.fields]
                             + [T.StructField("cbd_congestion_fee", T.DoubleType())])

PARTITION_KEYS = ["pickup_year", "pickup_month"]
DURATION = "trip_duration_minutes"
# Column order of the clean table as stored: data columns, then partition keys.
CLEAN_COLUMNS = RAW_COLUMNS + [DURATION] + PARTITION_KEYS

# Default cleaning rule parameters.
REQUIRED_COLUMNS = [PICKUP, DROPOFF, "fare_amount", "total_amount"]
POSITIVE_COLUMNS = ["fare_amount", "total_amount", "trip_distance", "passenger_count"]
YEAR_LO, YEAR_HI = 2009, 2025

# Optional fields and the defaults used to repair their NULLs.
REPAIR_DEFAULTS = {
    "passenger_count": 1,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}

# Widening order used when two files disagree on a numeric column's type.
NUMERIC_WIDENING = ["int", "bigint", "double"]
