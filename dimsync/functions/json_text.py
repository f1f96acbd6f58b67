"""JSON value text, as the sync stores it.

Spark's JSON readers re-print numbers through a double (``12345678.90`` becomes
``1.23456789E7``), and the variant type drops trailing zeros. Dimension cells must
hold a number exactly as the producer wrote it, so envelopes are decoded by the
Arrow-batched pandas UDFs below. They only turn one JSON text into flat columns;
everything else (routing, state, reductions) stays in Spark expressions.

Value text of a JSON value:

* string: its decoded characters;
* number: its characters as written (``100.00`` stays ``100.00``);
* ``true`` / ``false``;
* ``null``: a null;
* array or object: compact JSON (no white space between tokens, payload order).

In an object the last of repeated keys counts. ``NaN`` and ``Infinity`` are not
JSON and make the text malformed.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal, InvalidOperation

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


class _Number(str):
    """A JSON number token, kept as written."""


class _Text:
    """A piece of JSON text that is ready to be written."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A decoder keeping number tokens as written; in an object the last of repeated
    keys counts."""
    return json.JSONDecoder(
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_reject_constant,
    )

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def parse(text: str | None, decoder: json.JSONDecoder | None = None):
    """Parse one JSON text; (value, ok), ok false when it is not valid JSON."""
    if text is None:
        return None, False
    try:
        return (decoder or make_decoder()).decode(text), True
    except (ValueError, RecursionError):
        return None, False


def _compact(value) -> str:
    """Compact JSON text of a parsed value. What is still to be written waits on a stack, so
    nesting may be as deep as the parser allows."""
    out: list[str] = []
    waiting: list = [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, _Text):
            out.append(value.text)
        elif isinstance(value, dict):
            parts = [x for k, v in value.items() for x in (_Text("," + json.dumps(k, ensure_ascii=False) + ":"), v)]
            if parts:
                parts[0] = _Text(parts[0].text[1:])
            waiting += reversed([_Text("{"), *parts, _Text("}")])
        elif isinstance(value, list):
            parts = [x for v in value for x in (_Text(","), v)][1:]
            waiting += reversed([_Text("["), *parts, _Text("]")])
        elif isinstance(value, _Number):
            out.append(str(value))
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def value_text(value) -> str | None:
    """The text a cell stores for one parsed JSON value."""
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return str(value)
    return _compact(value)


def _clean(text: str | None) -> str | None:
    """Replace lone surrogates (from ``\\ud800`` escapes), which UTF-8 cannot hold."""
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def object_map(value, clean: bool) -> dict | None:
    """Map of key -> value text for a JSON object, None for anything else."""
    if not isinstance(value, dict):
        return None
    if clean:
        return {_clean(k): _clean(value_text(v)) for k, v in value.items()}
    return {k: value_text(v) for k, v in value.items()}


def number_as_long(value) -> int | None:
    """A JSON number as a whole number (truncated), None for non-numbers."""
    if not isinstance(value, _Number):
        return None
    try:
        number = Decimal(value)
        if number and number.adjusted() > 19:  # far out of range; writing it out could take forever
            return None
        n = int(number)
    except (InvalidOperation, ValueError, OverflowError):
        return None
    if n < _INT64_MIN or n > _INT64_MAX:
        return None
    return n


def decode_envelope_text(text: str | None, decoder: json.JSONDecoder | None = None) -> dict:
    """Decode one row-change envelope into flat fields (pure Python, for one text)."""
    obj, ok = parse(text, decoder)
    if not ok or not isinstance(obj, dict):
        return {"is_object": False if text is not None else None, "database": None,
                "table": None, "type": None, "ts": None, "ts_text": None, "data": None, "old": None}
    clean = "\\u" in text
    fields = obj
    txt = (lambda v: _clean(value_text(v))) if clean else value_text
    return {
        "is_object": True,
        "database": txt(fields.get("database")),
        "table": txt(fields.get("table")),
        "type": txt(fields.get("type")),
        "ts": number_as_long(fields.get("ts")),
        "ts_text": str(fields["ts"]) if isinstance(fields.get("ts"), _Number) else None,
        "data": object_map(fields.get("data"), clean),
        "old": object_map(fields.get("old"), clean),
    }


STRING_MAP = MapType(StringType(), StringType(), True)

ENVELOPE_TYPE = StructType([
    StructField("is_object", BooleanType()),
    StructField("database", StringType()),
    StructField("table", StringType()),
    StructField("type", StringType()),
    StructField("ts", LongType()),
    StructField("ts_text", StringType()),
    StructField("data", STRING_MAP),
    StructField("old", STRING_MAP),
])

_ARROW_MAP = pa.map_(pa.string(), pa.string())


def decode_arrow_batches(batches, text_column: str = "text"):
    """``mapInArrow`` body: append the envelope fields of ``text_column`` to each batch.

    ``is_object`` is false when the text is not one JSON object (the message is
    malformed) and null when the text is null. Map columns are built as Arrow arrays
    directly, without a pandas round trip.
    """
    decoder = make_decoder()
    for batch in batches:
        rows = [decode_envelope_text(t, decoder) for t in batch.column(text_column).to_pylist()]
        extra = [
            pa.array([r["is_object"] for r in rows], pa.bool_()),
            pa.array([r["database"] for r in rows], pa.string()),
            pa.array([r["table"] for r in rows], pa.string()),
            pa.array([r["type"] for r in rows], pa.string()),
            pa.array([r["ts"] for r in rows], pa.int64()),
            pa.array([r["ts_text"] for r in rows], pa.string()),
            pa.array([None if r["data"] is None else list(r["data"].items()) for r in rows], _ARROW_MAP),
            pa.array([None if r["old"] is None else list(r["old"].items()) for r in rows], _ARROW_MAP),
        ]
        names = batch.schema.names + [f.name for f in ENVELOPE_TYPE.fields]
        yield pa.RecordBatch.from_arrays(list(batch.columns) + extra, names=names)


@F.pandas_udf(ENVELOPE_TYPE)
def decode_envelope(texts: pd.Series) -> pd.DataFrame:
    """Envelope fields of each text, as a struct column (for small inputs)."""
    decoder = make_decoder()
    rows = [decode_envelope_text(t, decoder) for t in texts]
    return pd.DataFrame(rows, columns=[f.name for f in ENVELOPE_TYPE.fields])


def source_row_of(key: str | None) -> dict:
    """The source row that a producer key names: an object of ``database``, ``table`` and one
    field ``pk.<column>``. All null for any other text."""
    fields, _ = parse(key)
    found = {"database": None, "table": None, "column": None, "pk": None}
    if isinstance(fields, dict):
        keys = [k for k in fields if k.startswith("pk.")]
        if len(keys) == 1:
            values = (fields.get("database"), fields.get("table"), keys[0][3:], fields[keys[0]])
            texts = [_clean(value_text(v)) for v in values]
            if None not in texts:
                found = dict(zip(found, texts, strict=True))
    return found


SOURCE_ROW_TYPE = StructType([StructField(name, StringType()) for name in ("database", "table", "column", "pk")])


@F.pandas_udf(SOURCE_ROW_TYPE)
def decode_source_row(keys: pd.Series) -> pd.DataFrame:
    """The source row of each producer key, as a struct column."""
    return pd.DataFrame([source_row_of(k) for k in keys], columns=SOURCE_ROW_TYPE.names)


# Python workers receive these UDFs by value, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
