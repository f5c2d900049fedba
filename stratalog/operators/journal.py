"""A durable journal of model replies, so that no text is paid for twice.

Replies are appended to a Parquet folder as they come, before anything is made of
them. A run asks only for texts that the journal has no reply to, so one that was
stopped half-way goes on where it ended, and other jobs can decode the replies
anew at any time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators.model import ReplySource
from stratalog.session import scratch_path
from stratalog.sources import files

JOURNAL_SCHEMA = "model string, raw_text string, reply string, replied_at timestamp_ntz"
# Texts asked about between two appends: what a stopped run can lose.
SLICE_TEXTS = 10_000


class ReplyJournal:
    """The replies kept in a folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def replies(self, model: str) -> DataFrame:
        """``raw_text`` and the latest ``reply`` of a model to it."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], "raw_text string, reply string")
        kept = self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.path).where(F.col("model") == model)
        return kept.groupBy("raw_text").agg(F.max(F.struct("replied_at", "reply")).alias("last")).select("raw_text", "last.reply")

    def append(self, answers: DataFrame) -> None:
        """Keep the successful replies of ``answers`` (``model``, ``raw_text``, ``reply``)."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        answers.where("reply is not null").select(
            "model", "raw_text", "reply", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("replied_at")
        ).write.mode("append").parquet(self.path)


class JournaledReplies:
    """Replies from the journal, after asking ``source`` for those it lacks.

    Each distinct text is asked about once. The texts are dealt into slices of about
    ``slice_texts``, and the replies of a slice are in the journal before the next
    one begins. Failed calls aren't kept: a later run asks again. An id that several
    rows share has no reply as long as one of its texts has none, so that it stays
    pending as a whole.
    """

    def __init__(self, source: ReplySource, journal: ReplyJournal, slice_texts: int = SLICE_TEXTS) -> None:
        self.source = source
        self.journal = journal
        self.slice_texts = slice_texts
        self.model = source.model

    def _missing(self, rows: DataFrame) -> DataFrame:
        """Texts without a kept reply, written once so that slices are stable."""
        path = scratch_path(rows.sparkSession, "unanswered")
        texts = rows.select(F.coalesce("raw_text", F.lit("")).alias("raw_text")).distinct()
        texts.join(self.journal.replies(self.model), "raw_text", "left_anti").write.parquet(path)
        return rows.sparkSession.read.schema("raw_text string").parquet(path)

    def ask(self, rows: DataFrame) -> int:
        """Ask about all texts of ``rows`` that lack a reply; returns their number."""
        missing = self._missing(rows)
        count = missing.count()
        slices = -(-count // self.slice_texts)
        place = F.pmod(F.xxhash64("raw_text"), F.lit(max(slices, 1)))
        for k in range(slices):
            texts = missing.where(place == k).select(F.lit(None).cast("long").alias("id"), "raw_text")
            self.journal.append(self.source.replies(texts))
        return count

    def replies(self, rows: DataFrame) -> DataFrame:
        self.ask(rows)
        kept = self.journal.replies(self.model).withColumnRenamed("raw_text", "asked")
        found = rows.select("id", "raw_text").join(kept, F.coalesce("raw_text", F.lit("")) == F.col("asked"), "left").drop("asked")
        open_ids = found.where("reply is null").select("id").distinct()
        return found.join(open_ids, "id", "left_anti").select("id", "raw_text", F.lit(self.model).alias("model"), "reply")
