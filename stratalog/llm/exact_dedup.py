"""Exact deduplication of texts that differ in white space at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.cuckoo import DigestIndex, text_digest
from stratalog.llm.staged import written
from stratalog.sources.tables import read_table


def mark_copies(documents: DataFrame) -> DataFrame:
    """Say for every document which of its copies stays.

    Texts are equal when they are the same without ASCII white space; null counts
    as empty. Of equal texts the longest one stays, as it was written, then the
    one with the smallest doc_id. An index of digests finds the texts that occur
    more than once; only their rows are compared.

    Returns ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space), one row per
    input row. Rows that repeat a doc_id are copies like others, and all rows with
    the doc_id that stays count as kept. Rows without a doc_id only stay where no
    copy has one. Other columns are ignored.
    """
    size = F.length(F.coalesce("text", F.lit("")))
    rows = written(documents.select("doc_id", size.alias("size"), text_digest(F.col("text")).alias("digest")), "digests")
    repeated = DigestIndex.empty(documents.sparkSession, rows.count()).add(rows).live(least=2)
    # Copies within a task become one row before they meet those of other tasks.
    best = F.min(F.struct((-F.col("size")).alias("short"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("best")
    near = rows.groupBy("digest", F.spark_partition_id().alias("task")).agg(best, F.count("*").alias("n"))
    groups = near.join(repeated.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    found = rows.join(groups.select("digest", F.col("best.doc_id").alias("keep_id"), "n"), "digest", "left")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without their exact copies, with all columns; repeated rows stay once."""
    kept = mark_copies(documents).where("kept").select("doc_id", F.unhex("text_sha256").alias("digest")).distinct()
    rows = documents.select("doc_id", text_digest(F.col("text")).alias("digest"), F.struct("*").alias("row"))
    same = (rows["digest"] == kept["digest"]) & rows["doc_id"].eqNullSafe(kept["doc_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a folder of tables."""
    return mark_copies(read_table(spark, folder, "documents"))
