"""Strict decoding of one JSON object held in a string column.

Python's ``json.loads`` is the behaviour the pipeline promises: the whole text
must be exactly one JSON value (no trailing text), strings use double quotes,
``NaN`` is accepted and the last duplicate key wins. Spark's JSON functions
ignore trailing text, so the text is parsed as the first element of an array
whose second element carries a hash of the text: the hash only shows up where
it belongs if the text was one whole value. Values that are not JSON strings
are given as they are written: their span is found in one pass over the text's
tokens, which keeps apart equal keys of nested objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"allowSingleQuotes": "false"}
_END = "\x01end"
# Texts of the values that Python takes for false, apart from the empty string.
_FALSY = r"^(-?0(\.0*)?([eE][+-]?[0-9]+)?|false|\[\s*\]|\{\s*\})$"


def json_object(text: Column, keys: Sequence[str]) -> Column:
    """Struct of the named keys' values when ``text`` is exactly one JSON
    object, else null. Keys are case-sensitive; other keys are ignored.

    A JSON string is given decoded, null and absent keys as null, and any other
    value as Spark renders it (see :func:`as_written`).
    """
    end = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"\\u0001end":'), end.cast("string"), F.lit("}]"))
    fields = ",".join(f"`{k}`:string" for k in [*keys, _END])
    parsed = F.from_json(wrapped, f"array<struct<{fields}>>", _OPTIONS)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_END] == end.cast("string"))
    return F.when(text.startswith("{") & whole, F.get(parsed, F.lit(0)))


# Strings, structural marks, and what stands between them: together the whole text.
_TOKEN = r'"(?:[^"\\]|\\.)*+"|[\[\]{}:,]|[^\[\]{}:,"]++'


def written_value(text: Column, key: str) -> Column:
    """The last value of ``key`` in a JSON object, as it stands in ``text``.

    Only keys of the object itself count, not those of objects within it.
    """
    def state(at, depth, named, start, first, last) -> Column:
        names = ("at", "depth", "named", "start", "first", "last")
        return F.struct(*(F.lit(c).cast(t).alias(n) if not isinstance(c, Column) else c.cast(t).alias(n)
                          for n, c, t in zip(names, (at, depth, named, start, first, last), ("int", "int", "boolean", "int", "int", "int"))))

    def step(s: Column, token: Column) -> Column:
        top = s["depth"] == 1
        after = s["at"] + F.length(token)
        spelled = F.when(token.contains("\\"), F.get(F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), F.lit(0)))
        is_key = F.coalesce(spelled, F.substring(token, 2, F.length(token) - 2)) == key
        ends = top & token.isin(",", "}")
        closes = ends & (s["start"] > 0)
        return state(
            after,
            s["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0),
            # The last string before a colon is the key.
            F.when(top & token.startswith('"') & (s["start"] == 0), is_key).when(ends, False).otherwise(s["named"]),
            # From the colon to the next comma of the object stands the value; -1 for other keys.
            F.when(ends, 0).when(top & (token == ":"), F.when(s["named"], after).otherwise(-1)).otherwise(s["start"]),
            F.when(closes, s["start"]).otherwise(s["first"]),
            F.when(closes, s["at"]).otherwise(s["last"]),
        )

    span = F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), state(0, 0, False, 0, 0, 0), step)
    return F.btrim(F.call_function("substring", text, span["first"] + 1, span["last"] - span["first"]), F.lit(" \t\n\r"))


def as_written(text: Column, key: str, value: Column) -> Column:
    """The ``value`` that :func:`json_object` read for ``key``, as it stands in
    ``text`` if it is not a JSON string: same numbers, white space and ``NaN``.

    The text's tokens are only looked at if some key may have such a value.
    """
    other = text.rlike(rf'(?:"{key}"|\\u[0-9a-fA-F]{{4}}[^"]*")\s*:\s*[^"\s]')
    written = written_value(text, key)
    return F.when(other & value.isNotNull(), F.when(written.startswith('"'), value).otherwise(written)).otherwise(value)


def truthy(text: Column, key: str, value: Column) -> Column:
    """Python truthiness of the ``value`` that :func:`json_object` read for ``key``.

    Falsy: absent, null, ``""``, numeric zero, ``false``, ``[]`` and ``{}``. Only
    where a value reads like one of these is its spelling looked at, to tell the
    string ``"0"`` from the number.
    """
    is_string = written_value(text, key).startswith('"')
    return F.coalesce(F.when(value.rlike(_FALSY), is_string).otherwise(value != ""), F.lit(False))
