"""Decoding and normalising a language model's reply.

A reply should be one JSON object with ``timestamp``, ``level``, ``service``
and ``message``. Models often wrap it in Markdown fences, so three backticks
(with an optional ``json`` in any case) are removed at the start of any line,
and three backticks at the end of any line; only LF ends a line. The rest is
stripped of white space and decoded strictly. Prose around the object or an
indented fence leaves invalid JSON, which gives the default record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalog.functions.fields import DEFAULT_LEVEL, DEFAULT_SERVICE
from stratalog.functions.jsonobj import as_written, json_object
from stratalog.functions.text import strip_ws

# (?i) any case, (?m) per line, (?d) LF is the only line terminator,
# (?u) Unicode case folding.
FENCE_PATTERN = r"(?imdu)^```(?:json)?|```$"

REPLY_KEYS = ("timestamp", "level", "service", "message")


def strip_fences(reply: Column) -> Column:
    return strip_ws(F.regexp_replace(reply, FENCE_PATTERN, ""))


def reply_object(reply: Column) -> Column:
    """The reply's JSON object (values as text), or null when it is not one."""
    return json_object(strip_fences(reply), REPLY_KEYS)


def decode_reply(reply: Column, obj: Column | None = None) -> Column:
    """Struct ``(ok, timestamp, level, service, message)`` from a reply.

    ``ok`` is true when the unfenced reply is one strict JSON object. Values
    are strings as given, other JSON values as JSON text, absent or null keys
    as null. A null reply is not ok. ``obj`` may carry the already parsed
    object (:func:`reply_object`) so that it is parsed once.
    """
    obj = reply_object(reply) if obj is None else obj
    ok = F.coalesce(obj.isNotNull(), F.lit(False))
    return F.struct(
        ok.alias("ok"),
        *[F.when(ok, as_written(reply, k, obj.getField(k))).alias(k) for k in REPLY_KEYS],
    )


def normalize_reply(decoded: Column, raw_text: Column) -> Column:
    """Final four fields from a decoded reply, with the pipeline's defaults.

    Not ok: the default record (null time, ``UNKNOWN``, ``unknown``, stripped
    raw text). Ok: the time passes through (an empty string is kept); an empty
    or missing level, service or message falls back to its default; the level
    is upper-cased. Model values are not stripped.
    """
    ok = decoded.getField("ok")
    fallback = strip_ws(F.coalesce(raw_text, F.lit("")))
    level = F.nullif(decoded.getField("level"), F.lit(""))
    service = F.nullif(decoded.getField("service"), F.lit(""))
    message = F.nullif(decoded.getField("message"), F.lit(""))
    return F.struct(
        F.when(ok, decoded.getField("timestamp")).alias("timestamp"),
        F.when(ok, F.coalesce(F.upper(level), F.lit(DEFAULT_LEVEL)))
        .otherwise(F.lit(DEFAULT_LEVEL))
        .alias("level"),
        F.when(ok, F.coalesce(service, F.lit(DEFAULT_SERVICE)))
        .otherwise(F.lit(DEFAULT_SERVICE))
        .alias("service"),
        F.when(ok, F.coalesce(message, fallback)).otherwise(fallback).alias("message"),
    )
