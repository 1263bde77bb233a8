"""Decoding and encoding of the JSON measurement messages.

A message body is one JSON object with a string message id ``id``, a string
device id ``di``, the device time ``dt`` in epoch milliseconds (usually a
quoted integer, sometimes a bare one), a string category ``c``, an integer
measure ``m1`` and a real measure ``m2``. Other fields, such as long
diagnostic texts, are ignored.

Decoding parses each body once. The six fields are read as ``VARIANT`` values,
which keep the JSON type of each value, so a quoted ``m1`` or a numeric ``c``
is told apart from a proper one; fields that are not needed are skipped by the
parser without being materialised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumbletally.functions.timecols import MAX_EPOCH_MS, MIN_EPOCH_MS

# Field of the object that follows the body in the text that is parsed.
_END = "__end_of_body__"
_RAW_SCHEMA = f"array<struct<id VARIANT, di VARIANT, dt VARIANT, c VARIANT, m1 VARIANT, m2 VARIANT, {_END} INT>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reasons a body is set aside, in the order they are tested.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_MISSING = "missing"
REASON_BAD_VALUE = "bad_value"

# Only white space: the Unicode white space characters plus the ASCII
# separators \x1c-\x1f.
_BLANK = r"(?U)^[\s\x1c-\x1f]*$"
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _vtype(raw: Column, field: str) -> Column:
    return F.schema_of_variant(raw[field])


def _present(raw: Column, field: str) -> Column:
    v = raw[field]
    return v.isNotNull() & ~F.is_variant_null(v)


def decode_body(body: Column | str) -> Column:
    """Parse a body once into a struct of the six fields as ``VARIANT`` values.

    The body is read as the first of two array elements, the second being an
    end mark. Unless exactly these two come back, the body is not one JSON
    object. The result is an array that holds the struct, or is empty. Use
    :func:`tumbletally.operators.messages.parse_messages` to get typed
    columns and the reason of an invalid body.
    """
    b = F.col(body) if isinstance(body, str) else body
    both = F.from_json(F.concat(F.lit("["), b, F.lit(f',{{"{_END}":1}}]')), _RAW_SCHEMA, _STRICT)
    return F.array_compact(F.transform(F.filter(F.array(both), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))[_END] == 1)),
                                       lambda x: F.get(x, F.lit(0))))


def decoded_dt(raw: Column) -> Column:
    """``dt`` as a long: a JSON integer, or a string of an optional minus and digits."""
    kind = _vtype(raw, "dt")
    text = F.try_variant_get(raw["dt"], "$", "string")
    return (F.when(kind == "BIGINT", F.try_variant_get(raw["dt"], "$", "bigint"))
            .when((kind == "STRING") & F.regexp_like(text, F.lit(_INTEGER_TEXT)), text.try_cast("long")))


def decode_reason(body: Column, raw: Column, dt: Column) -> Column:
    """Why a body is set aside, or null when it is valid.

    The first that applies of ``empty`` (null or only white space),
    ``malformed`` (not one JSON object), ``missing`` (a field absent or JSON
    null) and ``bad_value`` (``id``, ``di`` or ``c`` not a string; ``dt``
    neither an integer nor a string of an optional minus and digits, or
    outside the timestamp range; ``m1`` not an integer; ``m2`` not a number).
    ``raw`` is the :func:`decode_body` result and ``dt`` the
    :func:`decoded_dt` value.
    """
    t = {f: _vtype(raw, f) for f in ("id", "di", "c", "m1", "m2")}
    m2_ok = ((t["m2"] == "BIGINT") | t["m2"].startswith("DECIMAL")
             | ((t["m2"] == "DOUBLE") & (F.abs(F.try_variant_get(raw["m2"], "$", "double")) < float("inf"))))
    types_ok = ((t["id"] == "STRING") & (t["di"] == "STRING") & (t["c"] == "STRING")
                & F.coalesce(dt.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.lit(False))
                & (t["m1"] == "BIGINT") & m2_ok)
    all_present = _present(raw, "id")
    for f in ("di", "dt", "c", "m1", "m2"):
        all_present = all_present & _present(raw, f)
    # A body that is only white space parses to nothing, so the pattern is
    # tested only for bodies without a parse.
    blank = body.isNull() | (raw.isNull() & F.regexp_like(body, F.lit(_BLANK)))
    return (F.when(blank, F.lit(REASON_EMPTY))
            .when(raw.isNull(), F.lit(REASON_MALFORMED))
            .when(~all_present, F.lit(REASON_MISSING))
            .when(~types_ok, F.lit(REASON_BAD_VALUE)))


def decoded_values(raw: Column, dt: Column, valid: Column) -> dict[str, Column]:
    """The six typed fields of a valid body; null for an invalid one.

    The values are read only once the types are known to be right, so the
    reads cannot fail.
    """
    def text(f):
        return F.when(valid, F.variant_get(raw[f], "$", "string"))
    return {
        "id": text("id"),
        "di": text("di"),
        "dt": F.when(valid, dt),
        "c": text("c"),
        "m1": F.when(valid, F.variant_get(raw["m1"], "$", "bigint")),
        "m2": F.when(valid, F.variant_get(raw["m2"], "$", "double")),
    }


def encode_message(id_col: Column | str = "id", di: Column | str = "di", dt: Column | str = "dt",
                   c: Column | str = "c", m1: Column | str = "m1", m2: Column | str = "m2") -> Column:
    """The JSON text a device sends: fields id, di, dt, c, m1, m2 in that order.

    ``dt`` is written as a quoted decimal integer, ``m1`` as a JSON integer and
    ``m2`` as a JSON number that reads back to the same double.
    """
    def col(x):
        return F.col(x) if isinstance(x, str) else x
    return F.to_json(F.struct(
        col(id_col).alias("id"), col(di).alias("di"), col(dt).cast("string").alias("dt"),
        col(c).alias("c"), col(m1).cast("long").alias("m1"), col(m2).cast("double").alias("m2")))
