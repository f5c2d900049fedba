"""Table maintenance: repair ids and duplicates, upgrade unread rows, compact files, export by day, quarantine.

Jobs that rewrite a table publish the new rows in one step (``Warehouse.replace``),
so a stop at any point leaves the old or the new table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stratalog.functions.replies import decode_reply, normalize_reply
from stratalog.functions.text import strip_ws
from stratalog.functions.times import event_time
from stratalog.operators.numbering import dense_number
from stratalog.plans.jobs import ntz_literal
from stratalog.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from stratalog.sources import files
from stratalog.sources.tables import BRONZE_TABLE, SILVER_TABLE, Replaced, Warehouse


def one_row_per_id(silver: DataFrame) -> DataFrame:
    """Per id, the row with the least ``parsed_at``, then ``parsed_by``, then
    ``message`` (remaining columns break any further tie). A minimum over a
    struct combines map-side, so heavily repeated ids cost nothing extra."""
    best = F.min(F.struct("parsed_at", "parsed_by", "message", "timestamp", "level", "service"))
    return silver.groupBy("id").agg(best.alias("b")).select(
        "id", "b.timestamp", "b.level", "b.service", "b.message", "b.parsed_by", "b.parsed_at"
    )


def repair_silver(wh: Warehouse) -> Replaced:
    """Rewrite silver keeping one row per id."""
    return wh.replace(SILVER_TABLE, one_row_per_id(wh.silver()), SILVER_SCHEMA)


def compact_bronze(wh: Warehouse, target_file_bytes: int = 128 * 1024 * 1024) -> Replaced:
    """Rewrite bronze into about ``total size / target_file_bytes`` files.

    Partitions are merged without a shuffle, so every row is copied exactly
    once and the row multiset cannot change; the row count is checked before
    the new folder takes the table's place.
    """
    size = files.total_bytes(wh.spark, wh.bronze_path)
    n_files = max(1, -(-size // target_file_bytes))
    bronze = wh.bronze()
    return wh.replace(BRONZE_TABLE, bronze.coalesce(n_files), BRONZE_SCHEMA, expected=bronze.count())


def repair_bronze_ids(wh: Warehouse) -> DataFrame:
    """Give raw rows that share an id with another row an id of their own.

    Concurrent ingests can hand out an id twice, and parse runs then skip one of
    its rows. The first row by ingest time, source and text keeps the id; the
    others are numbered from above the largest id of either table, in order of
    ingest time, old id, source and text. Returns the table's new rows with
    ``old_id``. Without repeated ids nothing is written.
    """
    bronze = wh.bronze()
    repeated = bronze.groupBy("id").count().where("count > 1").select("id")
    sharing = dense_number(
        bronze.join(repeated, "id", "left_semi").withColumnRenamed("id", "old_id"),
        ["old_id", "ingested_at", "source", "raw_text"], id_col="place",
    )
    if sharing.isEmpty():
        return bronze.select("id", F.col("id").alias("old_id"), "raw_text", "source", "ingested_at")
    first = sharing.groupBy("old_id").agg(F.min("place").alias("place")).withColumn("keeps", F.lit(True))
    marked = sharing.join(first, ["old_id", "place"], "left").drop("place")
    largest = bronze.select("id").unionByName(wh.silver().select("id")).agg(F.max("id")).first()[0]
    moved = dense_number(marked.where("keeps is null"), ["ingested_at", "old_id", "source", "raw_text"], start=largest)
    kept = bronze.join(repeated, "id", "left_anti").withColumn("old_id", F.col("id")).unionByName(
        marked.where("keeps").drop("keeps").withColumn("id", F.col("old_id"))
    )
    columns = ["id", "old_id", "raw_text", "source", "ingested_at"]
    repaired = kept.select(columns).unionByName(moved.select(columns))
    wh.replace(BRONZE_TABLE, repaired, BRONZE_SCHEMA, expected=bronze.count())
    return repaired


def upgrade_unmatched(wh: Warehouse, replies: DataFrame, parsed_by: str, stamp: datetime) -> Replaced | None:
    """Fill silver rows that the regex parser could not read from model replies.

    ``replies`` holds ``request_id, id, raw_text, reply, replied_at``. A reply
    counts if it decodes and was given for the row's id and text; the latest one
    wins. All other rows stay as they are. Without such a reply nothing is written.
    """
    silver = wh.silver()
    unmatched = F.coalesce((F.col("parsed_by") == "regex") & F.col("timestamp").isNull(), F.lit(False))
    answers = (
        replies.select("id", strip_ws(F.col("raw_text")).alias("message"), "replied_at", "request_id", "raw_text", decode_reply(F.col("reply")).alias("d"))
        .where("d.ok")
        .groupBy("id", "message")
        .agg(F.max_by(normalize_reply(F.col("d"), F.col("raw_text")), F.struct("replied_at", "request_id")).alias("new"))
    )
    upgraded = silver.where(unmatched).join(answers, ["id", "message"]).select(
        "id", F.col("message").alias("old_message"), "new.timestamp", "new.level", "new.service", "new.message",
        F.lit(parsed_by).alias("parsed_by"), ntz_literal(stamp).alias("parsed_at"),
    ).checkpoint()
    if upgraded.isEmpty():
        return None
    done = upgraded.select("id", F.col("old_message").alias("message")).distinct()
    rest = silver.where(~unmatched).unionByName(silver.where(unmatched).join(done, ["id", "message"], "left_anti"))
    return wh.replace(SILVER_TABLE, rest.unionByName(upgraded.drop("old_message")), SILVER_SCHEMA, expected=silver.count())


EXPORT_SCHEMA = StructType(
    [*SILVER_SCHEMA.fields, StructField("day", DateType(), True)]
)


def export_by_day(silver: DataFrame, out_path: str, partitions: int | None = None) -> DataFrame:
    """Write silver rows under ``out_path/service=<s>/day=<d>/`` (replacing
    the folder) and return the written rows.

    ``day`` is the date of the typed event time (null when unreadable). The
    files also keep exact copies of ``service`` and ``day``: folder names
    cannot tell an empty string from null. Rows are range-partitioned by
    (service, day, id), so a very large service-day is split over several
    writers while each writer touches few folders.
    """
    spark = silver.sparkSession
    # Writing many small folders is bound by per-file latency, not CPU: use
    # at least four writers per core.
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism
    )
    rows = silver.select(*SILVER_COLUMNS).withColumn("day", F.to_date(event_time(F.col("timestamp"))))
    out = (
        rows.withColumn("service_value", F.col("service"))
        .withColumn("day_value", F.col("day"))
        .repartitionByRange(n, "service", "day", "id")
    )
    out.write.mode("overwrite").partitionBy("service", "day").parquet(out_path)
    return read_export(spark, out_path)


def read_export(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows written by :func:`export_by_day`, with exact service and day values."""
    stored = StructType(
        [f for f in SILVER_SCHEMA.fields if f.name != "service"]
        + [
            StructField("service_value", SILVER_SCHEMA["service"].dataType, True),
            StructField("day_value", DateType(), True),
        ]
    )
    df = spark.read.schema(stored).option("basePath", out_path).parquet(out_path)
    return df.select(
        "id", "timestamp", "level", F.col("service_value").alias("service"), "message",
        "parsed_by", "parsed_at", F.col("day_value").alias("day"),
    )


RULES = ("orphan", "level_case", "null_field", "repeated_id")


def rule_breaks(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per (silver row, broken rule): ``id, parsed_at, rule``.

    Rules: the id exists in bronze; the level is upper case; required fields
    are present; the id has a single silver row. Both lookups are joins on
    id against per-id aggregates, so each table is shuffled by id once.
    """
    known = bronze.select("id").distinct().withColumn("__known", F.lit(True))
    counts = silver.groupBy("id").agg(F.count(F.lit(1)).alias("__rows"))
    s = silver.join(known, "id", "left").join(counts, "id", "left")
    required = ["parsed_by", "parsed_at", "level", "service", "message"]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    checks = F.array(
        F.when(F.col("__known").isNull(), F.lit("orphan")),
        F.when(F.col("level") != F.upper("level"), F.lit("level_case")),
        F.when(any_null, F.lit("null_field")),
        F.when(F.col("__rows") > 1, F.lit("repeated_id")),
    )
    return s.select("id", "parsed_at", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("rule"))


def quarantine(bronze: DataFrame, silver: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the rule breaks to ``out_path`` and return them. An existing
    folder is refused unless ``mode`` says otherwise (``"overwrite"``)."""
    breaks = rule_breaks(bronze, silver)
    breaks.write.mode(mode).parquet(out_path)
    spark = silver.sparkSession
    return spark.read.schema(breaks.schema).parquet(out_path)
