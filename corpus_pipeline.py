"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept, and the
folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalog.llm.decontaminate import remove_leaks
from stratalog.llm.jaccard_join import keep_one_per_group
from stratalog.llm.language import keep_identified
from stratalog.llm.packing import pack_documents, tokenizer_file
from stratalog.llm.secrets import mask_secrets
from stratalog.session import scratch_path
from stratalog.sources.tables import read_table


# Texts are long, and each task holds several batches of them at once.
BATCH_ROWS = "1000"


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its language, and drop those that have none.

    As the first stage, it sets the session's batch size for all of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in texts by a mask."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of one language each."""
    return pack_documents(docs, tokenizer_file(), apart="lang")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    out = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
