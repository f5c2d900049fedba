"""Asking a language model for the four fields of each log line.

The model is reached through a *reply source*: something that, given rows of
``(id, raw_text)``, returns them with the model's raw ``reply`` text. Two are
provided:

* :class:`ClientReplies` calls a model client from Spark tasks in Arrow
  batches (``mapInPandas``), one client per task, so concurrency is bounded
  by the number of partitions.
* :class:`RecordedReplies` replays replies captured earlier (a table shaped
  like ``model_replies``) with a join, so a parse can be re-run without the
  model.

Replies are then decoded and normalised with native expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions.replies import decode_reply, normalize_reply, reply_object


class ModelClient(Protocol):
    def complete(self, texts: list[str]) -> list[str | None]:
        """One reply per input text; None when the call failed."""


class ReplySource(Protocol):
    model: str

    def replies(self, rows: DataFrame) -> DataFrame:
        """``rows`` (id, raw_text) plus ``model`` and ``reply``."""


class ClientReplies:
    """Replies from a live model client, called in Arrow batches inside tasks.

    ``client_factory(model)`` is called once per task (clients are not
    serialised). ``partitions`` bounds how many tasks call the model at once.
    """

    def __init__(
        self,
        client_factory: Callable[[str], ModelClient],
        model: str = "gemma",
        batch_size: int = 32,
        partitions: int | None = None,
    ) -> None:
        self.client_factory = client_factory
        self.model = model
        self.batch_size = batch_size
        self.partitions = partitions

    def replies(self, rows: DataFrame) -> DataFrame:
        factory, model, size = self.client_factory, self.model, self.batch_size

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = factory(model)
            for pdf in batches:
                for lo in range(0, len(pdf), size):
                    part = pdf.iloc[lo : lo + size]
                    texts = part["raw_text"].fillna("").tolist()
                    answers = list(client.complete(texts))
                    if len(answers) != len(texts):
                        raise ValueError("model client returned a wrong number of replies")
                    yield pd.DataFrame(
                        {
                            "id": part["id"].to_numpy(),
                            "raw_text": part["raw_text"].to_numpy(),
                            "model": model,
                            "reply": answers,
                        }
                    )

        src = rows.select("id", "raw_text")
        if self.partitions:
            src = src.repartition(self.partitions)
        return src.mapInPandas(call, "id bigint, raw_text string, model string, reply string")


class RecordedReplies:
    """Replies captured earlier, matched to rows by id (latest success wins)."""

    def __init__(self, captured: DataFrame, model: str | None = None) -> None:
        self.captured = captured
        self.model = model or "recorded"
        self._filter_model = model

    def replies(self, rows: DataFrame) -> DataFrame:
        cap = self.captured
        if self._filter_model:
            cap = cap.where(F.col("model") == F.lit(self._filter_model))
        latest = latest_reply_per_id(cap).select("id", "model", "reply")
        return rows.select("id", "raw_text").join(latest, "id", "left").select(
            "id", "raw_text", F.coalesce("model", F.lit(self.model)).alias("model"), "reply"
        )


class RepliesByText:
    """Replies recorded by the text they answer (``raw_text``, ``reply``)."""

    def __init__(self, recorded: DataFrame, model: str = "recorded") -> None:
        self.recorded = recorded
        self.model = model

    def replies(self, rows: DataFrame) -> DataFrame:
        # Copies of a text have the same reply.
        known = self.recorded.groupBy("raw_text").agg(F.max("reply").alias("reply"))
        return rows.select("id", "raw_text").join(known, "raw_text", "left").select(
            "id", "raw_text", F.lit(self.model).alias("model"), "reply"
        )


def latest_reply_per_id(replies: DataFrame) -> DataFrame:
    """Per id, the successful reply with the latest ``replied_at`` (ties: the
    greatest ``request_id``). A max over a struct aggregates map-side, so a
    heavily retried id costs no more than any other."""
    best = F.max(F.struct("replied_at", "request_id", "model", "reply"))
    return (
        replies.where(F.col("reply").isNotNull())
        .groupBy("id")
        .agg(best.alias("b"))
        .select("id", "b.request_id", "b.model", "b.reply", "b.replied_at")
    )


def with_decoded(rows: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add struct ``decoded`` (ok and the four values) of each row's reply.

    The reply is parsed once into its own column, which Spark does not inline
    into every use.
    """
    parsed = rows.withColumn("__obj", reply_object(F.col(reply_col)))
    return parsed.withColumn("decoded", decode_reply(F.col(reply_col), F.col("__obj"))).drop("__obj")


def decode_replies(replies: DataFrame) -> DataFrame:
    """``request_id, ok`` and the four decoded values of every reply row."""
    return with_decoded(replies.select("request_id", "reply")).select(
        "request_id", "decoded.ok", "decoded.timestamp", "decoded.level", "decoded.service", "decoded.message"
    )


def model_fields(rows: DataFrame, reply_col: str = "reply", raw_col: str = "raw_text") -> DataFrame:
    """Add the normalised four fields of each row's reply (struct ``fields``)."""
    d = with_decoded(rows, reply_col)
    return d.withColumn("fields", normalize_reply(F.col("decoded"), F.col(raw_col))).drop("decoded")


def normalize_replies(replies: DataFrame) -> DataFrame:
    """Final fields for every non-null reply of a ``model_replies``-shaped table."""
    return model_fields(replies.where(F.col("reply").isNotNull())).select(
        "request_id", "id", "fields.timestamp", "fields.level", "fields.service", "fields.message"
    )
