"""The bronze and silver tables of one warehouse.

A warehouse is a folder; each table is a folder of Parquet files under
``<root>/<namespace>/``. Tables are read with their declared schema (no
inference) and written by appends, so a crashed append leaves the table as it
was (Spark's commit protocol only publishes a finished job). Empty appends are
skipped: Spark would otherwise write an empty file.

A table's rows can be replaced as a whole. The new rows are written to a folder
of their own, and one rename to ``<table>.v<n>`` publishes it: the highest
version is the table, so a stop at any point leaves the old or the new rows.
Rewritten files lie in a folder ``rewritten`` within the version, apart from the
files appended later, so that streams can follow the appended rows alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratalog.operators.id_blocks import IdBlocks
from stratalog.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from stratalog.sources import files

BRONZE_TABLE = "raw_logs"
SILVER_TABLE = "structured_logs"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a Parquet file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """A pattern of ``<folder>/<name>.parquet`` alone, for streams.

    Spark's file stream takes a plain path for a folder. A pattern may match a
    Parquet file or a folder of them, the two forms of a table.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


@dataclass(frozen=True)
class Replaced:
    """A finished replacement: the table's new folder, the one before, and the rows written."""

    path: str
    previous: str
    rows: int


@dataclass(frozen=True)
class Warehouse:
    """Locations of the two pipeline tables."""

    spark: SparkSession
    root: str
    namespace: str = "logging"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{table}"

    def version(self, table: str) -> int:
        """How often the table was replaced."""
        found = files.matching(self.spark, f"{self.path(table)}.v*")
        return max((int(n) for f in found if (n := f.rpartition(".v")[2]).isdigit()), default=0)

    def folder(self, table: str) -> str:
        """The folder that holds the table's current rows."""
        version = self.version(table)
        return f"{self.path(table)}.v{version}" if version else self.path(table)

    @property
    def bronze_path(self) -> str:
        return self.folder(BRONZE_TABLE)

    @property
    def silver_path(self) -> str:
        return self.folder(SILVER_TABLE)

    def appended_files(self, table: str) -> str:
        """Pattern of the folders in which streams find every row ever appended,
        once each, however often the table was replaced."""
        return f"{self.path(table)}{{,.v*}}{{,/batch-*}}"

    @property
    def id_blocks(self) -> IdBlocks:
        """Bronze ids for ingests that run at the same time."""
        return IdBlocks(self.spark, f"{self.path(BRONZE_TABLE)}.ids")

    def append_batch(self, table: str, rows: DataFrame, schema: StructType) -> int:
        """Append rows while others append too; return the count.

        Spark's appends to one folder share a working folder, which the first to
        finish removes. So the rows are written to a folder of their own, and one
        rename makes all of them part of the table.
        """
        name = uuid.uuid4().hex[:12]
        staging = f"{self.path(table)}.next-{name}"
        n = append(rows, staging, schema)
        if n:
            files.rename(self.spark, staging, f"{self.folder(table)}/batch-{name}")
        return n

    def replace(self, table: str, rows: DataFrame, schema: StructType, expected: int | None = None) -> Replaced:
        """Make ``rows`` the table's content in one step.

        With ``expected``, another number of rows leaves the table as it was. The
        previous folder is kept: running streams may still have to read it.
        """
        previous, target = self.folder(table), f"{self.path(table)}.v{self.version(table) + 1}"
        staging = f"{self.path(table)}.next-{uuid.uuid4().hex[:12]}"
        seen = Observation("replaced")
        guard_required(rows, schema).observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{staging}/rewritten")
        n = int(seen.get["n"])
        if expected is not None and n != expected:
            raise RuntimeError(f"{expected} rows became {n}; {table} is left as it was")
        files.rename(self.spark, staging, target)
        return Replaced(target, previous, n)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.folder(table))

    def ensure_tables(self) -> None:
        """Create both tables if absent; existing data is kept."""
        for path, schema in ((self.path(BRONZE_TABLE), BRONZE_SCHEMA), (self.path(SILVER_TABLE), SILVER_SCHEMA)):
            if not files.exists(self.spark, path):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def bronze(self) -> DataFrame:
        return self._read(BRONZE_TABLE, BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        return self._read(SILVER_TABLE, SILVER_SCHEMA)

    def append_bronze(self, rows: DataFrame) -> int:
        return append(rows, self.bronze_path, BRONZE_SCHEMA)

    def append_silver(self, rows: DataFrame) -> int:
        return append(rows, self.silver_path, SILVER_SCHEMA)

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to SQL as ``<prefix>raw_logs`` and ``<prefix>structured_logs``."""
        self.bronze().createOrReplaceTempView(f"{prefix}{BRONZE_TABLE}")
        self.silver().createOrReplaceTempView(f"{prefix}{SILVER_TABLE}")


def guard_required(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, failing the job on a null in a
    required column (Parquet does not enforce NOT NULL)."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"null in required column {field.name}"))
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return rows.select(*cols)


def append(rows: DataFrame, path: str, schema: StructType, skip_empty_check: bool = False) -> int:
    """Append ``rows`` to the table at ``path`` in one write; return the count.

    Nothing is written when there are no rows (callers that already know the
    rows are not empty pass ``skip_empty_check``). The count comes from the
    write job itself, so the rows are computed once.
    """
    rows = guard_required(rows, schema)
    if not skip_empty_check and rows.isEmpty():
        return 0
    obs = Observation("appended")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return int(obs.get["n"])


def max_id(table: DataFrame, start_seed: int = 1) -> DataFrame:
    """One row, one column ``max_id``: the largest ``id``, or ``start_seed - 1``
    when the table is empty."""
    return table.agg(F.coalesce(F.max("id"), F.lit(start_seed - 1).cast("bigint")).alias("max_id"))


def first_rows(table: DataFrame, n: int | None = 20) -> DataFrame:
    """Up to ``n`` rows with the lowest ids (all rows when ``n`` is None).

    Runs as a per-partition top-n merged at the end, never a full sort.
    """
    if n is None:
        return table
    if n < 0:
        raise ValueError("n must be >= 0 or None")
    return table.orderBy("id").limit(n)
