"""Jobs and reports over captured language-model replies (``model_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators.model import (
    RepliesByText,
    decode_replies,
    latest_reply_per_id as latest_replies,
    model_fields,
    normalize_replies,
)
from stratalog.operators.parsing import FIELD_COLUMNS, parse_regex
from stratalog.plans.jobs import pending_rows
from stratalog.sources.tables import BRONZE_TABLE, SILVER_TABLE, read_table

REPLIES_TABLE = "model_replies"


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    """The captured model replies of a folder of tables."""
    return read_table(spark, folder, REPLIES_TABLE)


def decode_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply with ``ok`` and its four decoded values (fences removed)."""
    return decode_replies(_replies(spark, folder))


def normalize_model_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Final four fields of every non-null reply, with the pipeline's defaults."""
    return normalize_replies(_replies(spark, folder))


def latest_reply_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful reply of each raw id."""
    return latest_replies(_replies(spark, folder))


LATEST_REPLY_PER_ID_SQL = """
SELECT id, request_id, model, reply, replied_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY replied_at DESC, request_id DESC) AS rn
  FROM model_replies WHERE reply IS NOT NULL) t WHERE rn = 1
"""


def retry_stats(replies: DataFrame) -> DataFrame:
    """Per model: requests, failed requests, distinct ids and retried ids."""
    per_id = replies.groupBy("model", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reply").isNull()).alias("f")
    )
    return per_id.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("f").cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("n") > 1).alias("retried_ids"),
    )


def reply_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Model request outcomes per model: requests, failures, ids and retried ids."""
    return retry_stats(_replies(spark, folder))


REPLY_RETRY_STATS_SQL = """
SELECT model, sum(n)::BIGINT AS requests, sum(f)::BIGINT AS failed, count(*) AS ids,
       count(*) FILTER (WHERE n > 1) AS retried_ids
FROM (SELECT model, id, count(*) AS n, count(*) FILTER (WHERE reply IS NULL) AS f
      FROM model_replies GROUP BY model, id) t GROUP BY model
"""


def agreement(replies: DataFrame) -> DataFrame:
    """Per model: rows, and per field how often the model and the regex rule
    agree (equal, or both null). Both parses run on the same row, so the
    table is read once and aggregated map-side."""
    rows = replies.where(F.col("reply").isNotNull()).select("model", "raw_text", "reply")
    both = parse_regex(model_fields(rows))
    return both.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).eqNullSafe(F.col(f"fields.{c}"))).alias(f"{c}_same") for c in FIELD_COLUMNS],
    )


def parser_agreement_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, how often its replies agree with the regex rule on each field."""
    return agreement(_replies(spark, folder))


def call_log_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending raw line with the model's raw reply.

    The model here is the replay of recorded replies; a live client plugs in
    through ``operators.model.ClientReplies``. A failed call has a null reply.
    """
    bronze = read_table(spark, folder, BRONZE_TABLE)
    silver = read_table(spark, folder, SILVER_TABLE)
    source = RepliesByText(read_table(spark, folder, "recorded_replies"))
    return source.replies(pending_rows(bronze, silver))
