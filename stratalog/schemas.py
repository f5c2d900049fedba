"""Schemas of the two pipeline tables and of parsed records."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bronze: raw log text as ingested, with provenance. Never interpreted.
BRONZE_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("raw_text", StringType(), False),
        StructField("source", StringType(), False),
        StructField("ingested_at", TimestampNTZType(), False),
    ]
)

# Silver: one parsed row per bronze row. ``timestamp`` stays text.
SILVER_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("timestamp", StringType(), True),
        StructField("level", StringType(), True),
        StructField("service", StringType(), True),
        StructField("message", StringType(), True),
        StructField("parsed_by", StringType(), False),
        StructField("parsed_at", TimestampNTZType(), False),
    ]
)

FIELDS = ("timestamp", "level", "service", "message")

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
