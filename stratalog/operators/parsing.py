"""Parsers: named transforms from ``(id, raw_text)`` rows to the four fields.

One row comes out per row in, whatever the parser. The regex parser is a
native expression (no Python worker). The model parser asks a reply source
and decodes the replies. User parsers - a Python function of one line or of a
list of lines - run in Arrow batches through ``mapInPandas``; their results
are used as returned (not normalised).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.fields import regex_fields
from stratalog.operators.model import ReplySource, model_fields

FIELD_COLUMNS = ("timestamp", "level", "service", "message")
MODEL_PARSER_NAMES = frozenset({"dspy", "gemma", "llm"})


def parse_regex(rows: DataFrame, raw_col: str = "raw_text") -> DataFrame:
    """``rows`` plus the four regex fields."""
    return rows.withColumn("__f", regex_fields(F.col(raw_col))).select(
        "*", *[F.col(f"__f.{c}").alias(c) for c in FIELD_COLUMNS]
    ).drop("__f")


class Parser:
    """Base of all parsers: ``transform`` maps (id, raw_text) to (id, fields)."""

    name = "base"

    def transform(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class RegexParser(Parser):
    name = "regex"

    def transform(self, rows: DataFrame) -> DataFrame:
        return parse_regex(rows.select("id", "raw_text")).select("id", *FIELD_COLUMNS)


class ModelParser(Parser):
    """Fields from a language model's replies (see ``operators.model``).

    Rows without a reply are left out, so that they stay pending.
    """

    def __init__(self, source: ReplySource, name: str | None = None) -> None:
        self.source = source
        self.name = name or f"dspy-{source.model}"

    def transform(self, rows: DataFrame) -> DataFrame:
        return model_fields(self.source.replies(rows).where(F.col("reply").isNotNull())).select(
            "id", *[F.col(f"fields.{c}").alias(c) for c in FIELD_COLUMNS]
        )


_OUT_SCHEMA = "id bigint, timestamp string, level string, service string, message string"


def _as_text(v: Any) -> str | None:
    if v is None or isinstance(v, str):
        return v
    import json

    return json.dumps(v)


class BatchFunctionParser(Parser):
    """A user's ``parse_batch(list[str]) -> list[dict]`` run in Arrow batches.

    Each dict must hold the four keys; results pair with rows by position.
    Non-string values are kept as their JSON text.
    """

    def __init__(self, parse_batch: Callable[[list[str]], Sequence[dict]], name: str = "base") -> None:
        self.parse_batch = parse_batch
        self.name = name

    def transform(self, rows: DataFrame) -> DataFrame:
        fn = self.parse_batch

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                raws = [None if pd.isna(r) else r for r in pdf["raw_text"].tolist()]
                out = list(fn(raws))
                if len(out) != len(raws):
                    raise ValueError("parser returned a wrong number of records")
                cols = {k: [_as_text(rec[k]) for rec in out] for k in FIELD_COLUMNS}
                yield pd.DataFrame({"id": pdf["id"].to_numpy(), **cols})

        return rows.select("id", "raw_text").mapInPandas(run, _OUT_SCHEMA)


class RowFunctionParser(BatchFunctionParser):
    """A user's ``parse(str) -> dict`` applied to each line of an Arrow batch."""

    def __init__(self, parse: Callable[[str], dict], name: str = "base") -> None:
        super().__init__(lambda raws: [parse(r) for r in raws], name)


def get_parser(name: str | None = None, replies: ReplySource | None = None) -> Parser:
    """The built-in parser for a name: None or ``regex`` gives the regex
    parser; ``dspy``, ``gemma`` and ``llm`` give the model parser, which needs
    a reply source. Other names are rejected."""
    if name in (None, "regex"):
        return RegexParser()
    if name in MODEL_PARSER_NAMES:
        if replies is None:
            raise ValueError(f"parser {name!r} needs a reply source (a model client)")
        return ModelParser(replies)
    raise ValueError(f"unknown parser {name!r}")
