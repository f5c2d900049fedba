"""Reports over the raw (bronze) table, several after parsing it with the regex rule.

Each report is a DataFrame function plus a ``(spark, folder)`` entry reading
``raw_logs``; ``*_SQL`` constants state them in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.functions.text import WHITESPACE
from stratalog.functions.times import event_time, micros_between, hour_of
from stratalog.operators.numbering import dense_number
from stratalog.operators.parsing import parse_regex
from stratalog.operators.ranking import median_ranks, values_at_ranks
from stratalog.plans.sqltext import parsed_bronze_sql, regex_fields_sql
from stratalog.sources.tables import BRONZE_TABLE, first_rows, max_id, read_table

DAY_MICROS = 86_400_000_000


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table of a folder of tables."""
    return read_table(spark, folder, BRONZE_TABLE)


def parsed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the four regex fields and the typed ``event_time``."""
    return parse_regex(bronze).withColumn("event_time", event_time(F.col("timestamp")))


# --- parse --------------------------------------------------------------------

def parse_regex_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the four fields the regex rule extracts."""
    return parse_regex(_bronze(spark, folder).select("id", "raw_text"))


PARSE_REGEX_FIELDS_SQL = f"""
SELECT id, raw_text, {regex_fields_sql('raw_text')} FROM raw_logs
"""


def parsed_level_counts_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (service, level) after parsing every raw row with the regex rule."""
    return (
        parse_regex(_bronze(spark, folder).select("raw_text"))
        .groupBy("service", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


PARSED_LEVEL_COUNTS_BY_SERVICE_SQL = f"""
SELECT service, level, count(*) AS n FROM (SELECT {regex_fields_sql('raw_text')} FROM raw_logs) p
GROUP BY service, level
"""


# --- lateness -----------------------------------------------------------------

def late(bronze: DataFrame, threshold_micros: int = DAY_MICROS) -> DataFrame:
    """Rows whose event time is more than a day before their ingest time."""
    p = parsed_bronze(bronze.select("id", "raw_text", "source", "ingested_at"))
    lag = micros_between(F.col("event_time"), F.col("ingested_at"))
    return p.where(F.col("event_time").isNotNull() & (lag > F.lit(threshold_micros))).select(
        "id",
        "source",
        "event_time",
        "ingested_at",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose event time is more than a day before their ingest time."""
    return late(_bronze(spark, folder))


LATE_ROWS_SQL = f"""
SELECT id, source, event_time, ingested_at,
       CAST(floor(date_diff('microsecond', event_time, ingested_at) / 1000000) AS BIGINT) AS lag_seconds
FROM {parsed_bronze_sql()} p
WHERE event_time IS NOT NULL AND date_diff('microsecond', event_time, ingested_at) > 86400000000
"""


def ingest_lags(bronze: DataFrame) -> DataFrame:
    """``source, lag``: seconds from event time to ingest for readable times."""
    p = parsed_bronze(bronze.select("raw_text", "source", "ingested_at"))
    return p.where(F.col("event_time").isNotNull()).select(
        "source", (micros_between(F.col("event_time"), F.col("ingested_at")) / F.lit(1e6)).alias("lag")
    )


def lag_by_source(bronze: DataFrame) -> DataFrame:
    """Per source: rows with a readable time, exact median lag and worst lag."""
    lags = ingest_lags(bronze)
    med = values_at_ranks(lags, ["source"], "lag", {**median_ranks(), "max_lag": lambda n: n})
    return med.select(
        "source",
        F.col("n").alias("rows"),
        ((F.col("__lo") + F.col("__hi")) / F.lit(2.0)).alias("median_lag"),
        "max_lag",
    )


def ingest_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows with a readable time, exact median lag and worst lag."""
    return lag_by_source(_bronze(spark, folder))


INGEST_LAG_BY_SOURCE_SQL = f"""
WITH l AS (SELECT source, date_diff('microsecond', event_time, ingested_at) / 1e6 AS lag
           FROM {parsed_bronze_sql()} p WHERE event_time IS NOT NULL),
r AS (SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS rk,
             count(*) OVER (PARTITION BY source) AS n FROM l)
SELECT source, max(n) AS rows,
       (max(CASE WHEN rk = (n + 1) // 2 THEN lag END) + max(CASE WHEN rk = n // 2 + 1 THEN lag END)) / 2.0
         AS median_lag,
       max(lag) AS max_lag
FROM r GROUP BY source
"""


# --- volume and batches -------------------------------------------------------

def hourly_volume(bronze: DataFrame) -> DataFrame:
    """Raw rows per source and ingest hour."""
    return bronze.groupBy(
        "source", hour_of("ingested_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rows"))


def hourly_volume_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows ingested per source per hour."""
    return hourly_volume(_bronze(spark, folder))


HOURLY_VOLUME_BY_SOURCE_SQL = """
SELECT source, date_trunc('hour', ingested_at) AS hour, count(*) AS rows FROM raw_logs GROUP BY ALL
"""


def batch_audit(bronze: DataFrame) -> DataFrame:
    """One row per ingest batch (source, ingest time): size and id range."""
    return (
        bronze.groupBy("source", "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .withColumn("dense", (F.col("max_id") - F.col("min_id") + 1) == F.col("distinct_ids"))
    )


def bronze_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ingest batch with its size, id range and whether ids are dense."""
    return batch_audit(_bronze(spark, folder))


BRONZE_BATCH_AUDIT_SQL = """
SELECT source, ingested_at, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT id) AS distinct_ids, max(id) - min(id) + 1 = count(DISTINCT id) AS dense
FROM raw_logs GROUP BY source, ingested_at
"""


# --- id gaps ------------------------------------------------------------------

def id_gaps(bronze: DataFrame) -> DataFrame:
    """Missing id ranges between consecutive distinct ids.

    A gap starts after an id ``a`` whose successor is missing and ends before
    the next present id ``b``, whose predecessor is missing. Ids are kept as the
    bits of words of 64, so that each task sums up its ids before they are moved
    and both kinds of bounds are found by shifting a word. The bounds are then
    paired by numbering them together in order (ends sort before starts on equal
    values), so no global window runs in one task.
    """
    lo, hi = bronze.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        lo = hi = 0
    words = bronze.groupBy(F.shiftright("id", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits")
    )
    # A word's outermost bits are also needed by the words beside it.
    beside = words.selectExpr(
        "stack(3, word, bits, 0L, 0L, word + 1, 0L, shiftrightunsigned(bits, 63), 0L,"
        " word - 1, 0L, 0L, shiftleft(bits, 63)) as (word, bits, before, after)"
    ).groupBy("word").agg(*(F.bit_or(c).alias(c) for c in ("bits", "before", "after")))
    bounds = (
        beside.selectExpr(
            "word",
            "stack(2, 1, bits & ~(shiftrightunsigned(bits, 1) | after),"
            " 0, bits & ~(shiftleft(bits, 1) | before)) as (kind, found)",
        )
        .where("found <> 0")
        .selectExpr("word", "kind", "explode(filter(sequence(0, 63), i -> shiftrightunsigned(found, i) & 1 = 1)) as bit")
        .select((F.shiftleft("word", 6) + F.col("bit")).alias("id"), "kind")
        .where(F.when(F.col("kind") == 1, F.col("id") < F.lit(hi)).otherwise(F.col("id") > F.lit(lo)))
    )
    numbered = dense_number(bounds, ["id", "kind"], id_col="seq")
    pairs = numbered.withColumn("pair", F.floor((F.col("seq") - 1) / 2)).groupBy("pair").agg(
        F.max(F.when(F.col("kind") == 1, F.col("id"))).alias("a"),
        F.max(F.when(F.col("kind") == 0, F.col("id"))).alias("b"),
    )
    return pairs.select(
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def bronze_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of ids missing between consecutive distinct raw ids."""
    return id_gaps(_bronze(spark, folder))


BRONZE_ID_GAPS_SQL = """
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM (
  SELECT id AS a, lead(id) OVER (ORDER BY id) AS b FROM (SELECT DISTINCT id FROM raw_logs) d) t
WHERE b > a + 1
"""


# --- duplicates ---------------------------------------------------------------

def repeated_ids(bronze: DataFrame) -> DataFrame:
    """Ids held by more than one raw row, with distinct texts and sources.

    The repeated ids are found from the id column alone; only their rows are
    then read with their text (the id set is small and is broadcast by
    adaptive execution when it is).
    """
    dup = bronze.groupBy("id").count().where(F.col("count") > 1).select("id")
    rows = bronze.select("id", "raw_text", "source").join(dup, "id", "left_semi")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("raw_text").alias("distinct_texts"),
        F.count_distinct("source").alias("distinct_sources"),
    )


def duplicate_bronze_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by more than one raw row, with distinct texts and sources."""
    return repeated_ids(_bronze(spark, folder))


DUPLICATE_BRONZE_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT raw_text) AS distinct_texts,
       count(DISTINCT source) AS distinct_sources
FROM raw_logs GROUP BY id HAVING count(*) > 1
"""


def reingested(bronze: DataFrame) -> DataFrame:
    """Texts ingested in two or more batches.

    Candidates are found by a 64-bit hash of the text, so the first shuffle
    moves hashes, not texts; only candidate rows are then grouped by their
    exact text (a hash collision cannot produce a wrong row).
    """
    b = bronze.select("id", "raw_text", "source", "ingested_at").withColumn(
        "__h", F.xxhash64("raw_text")
    )
    cand = (
        b.groupBy("__h")
        .agg(F.count_distinct("source", "ingested_at").alias("__b"))
        .where(F.col("__b") > 1)
        .select("__h")
    )
    rows = b.join(cand, "__h", "left_semi")
    return (
        rows.groupBy("raw_text")
        .agg(
            F.count_distinct("source", "ingested_at").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.min("id").alias("first_id"),
        )
        .where(F.col("batches") > 1)
    )


def reingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw texts ingested in two or more batches."""
    return reingested(_bronze(spark, folder))


REINGESTED_LINES_SQL = """
SELECT raw_text, count(DISTINCT (source, ingested_at)) AS batches, count(*) AS rows, min(id) AS first_id
FROM raw_logs GROUP BY raw_text HAVING count(DISTINCT (source, ingested_at)) > 1
"""


def dedup_text(bronze: DataFrame) -> DataFrame:
    """One row per distinct raw text: first id, copies, first ingest time."""
    return bronze.groupBy("raw_text").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def dedup_bronze_text(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw text with its first id, copies and first ingest time."""
    return dedup_text(_bronze(spark, folder))


DEDUP_BRONZE_TEXT_SQL = """
SELECT raw_text, min(id) AS first_id, count(*) AS copies, min(ingested_at) AS first_ingested_at
FROM raw_logs GROUP BY raw_text
"""


# --- parse quality ------------------------------------------------------------

def unmatched_rate(bronze: DataFrame) -> DataFrame:
    """Per source: rows, rows the regex rule cannot structure, and their share."""
    p = parse_regex(bronze.select("raw_text", "source"))
    return (
        p.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("timestamp").isNull()).alias("unmatched"))
        .withColumn("rate", F.col("unmatched").cast("double") / F.col("rows"))
    )


def unmatched_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw rows per source that the regex rule cannot structure."""
    return unmatched_rate(_bronze(spark, folder))


UNMATCHED_RATE_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS unmatched,
       CAST(count(*) FILTER (WHERE timestamp IS NULL) AS DOUBLE) / count(*) AS rate
FROM (SELECT source, {regex_fields_sql('raw_text')} FROM raw_logs) p GROUP BY source
"""


def multiline(bronze: DataFrame) -> DataFrame:
    """Rows whose text holds LF or CR: LF-separated piece count and the message kept."""
    rows = bronze.select("id", "raw_text").where(F.col("raw_text").rlike("[\n\r]"))
    return parse_regex(rows).select(
        "id", F.size(F.split("raw_text", "\n", -1)).cast("int").alias("lines"), "message"
    )


def multiline_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows spanning several lines, with the message the regex keeps."""
    return multiline(_bronze(spark, folder))


MULTILINE_RAW_ROWS_SQL = f"""
SELECT id, CAST(len(string_split(raw_text, chr(10))) AS INTEGER) AS lines, message
FROM (SELECT id, raw_text, {regex_fields_sql('raw_text')} FROM raw_logs) p
WHERE contains(raw_text, chr(10)) OR contains(raw_text, chr(13))
"""


# --- ids and display ----------------------------------------------------------

def max_bronze_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the largest raw id, 0 when the table is empty."""
    return max_id(_bronze(spark, folder))


MAX_BRONZE_ID_SQL = """
SELECT coalesce(max(id), 0) AS max_id FROM raw_logs
"""


def show_bronze(spark: SparkSession, folder: str, n: int | None = 20) -> DataFrame:
    """Up to ``n`` raw rows with the lowest ids (all when ``n`` is None)."""
    return first_rows(_bronze(spark, folder), n)


# --- new kinds of errors ----------------------------------------------------------

_NUMBERED_WORD = f"[^{WHITESPACE}]*[0-9][^{WHITESPACE}]*"


def new_patterns(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Kinds of error message, with words that hold digits masked, that a service
    first logged within the last ``days`` days of ingest."""
    latest = bronze.agg(F.max("ingested_at").alias("latest"))
    errors = parse_regex(bronze).where(F.col("level").isin("ERROR", "FATAL", "CRITICAL"))
    kinds = errors.groupBy("service", F.regexp_replace("message", _NUMBERED_WORD, "#").alias("pattern")).agg(
        F.min("ingested_at").alias("first_seen"), F.count("*").alias("n")
    )
    # The single row of ``latest`` is the bound that all kinds are held against.
    recent = F.col("first_seen") > F.col("latest") - F.expr(f"interval {24 * days} hours")
    return kinds.join(F.broadcast(latest), recent).drop("latest")


def new_error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of error message that a service logged for the first time in the last week."""
    return new_patterns(_bronze(spark, folder))


NEW_ERROR_PATTERNS_SQL = f"""
WITH e AS (SELECT ingested_at, {regex_fields_sql('raw_text')} FROM raw_logs)
SELECT service, regexp_replace(message, '{_NUMBERED_WORD}', '#', 'g') AS pattern, min(ingested_at) AS first_seen, count(*) AS n
FROM e WHERE level IN ('ERROR', 'FATAL', 'CRITICAL') GROUP BY 1, 2
HAVING min(ingested_at) > (SELECT max(ingested_at) FROM raw_logs) - INTERVAL 168 HOUR
"""
