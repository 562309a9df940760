"""Assessment requests: de-duplication, body decoding, quarantine, cleaning and form validation.

A request body is JSON text, either a named object or ``{"data": [...]}``
with 12 or 13 values by position. Decoding must keep each value's text
exactly as written (a number such as ``1.0`` stays ``'1.0'``), take the last
of repeated keys, and reject anything that is not one strict JSON value.
Spark's JSON readers normalise numbers and accept trailing text, so the
decoding is a small Arrow-batched pandas UDF around the standard ``json``
module; every later step is a built-in column expression.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from riskloom import spec
from riskloom.functions import cleaning as C
from riskloom.session import ship_package

BAD_REASONS = ("empty", "invalid_json", "not_object", "bad_length")
POSITIONAL_ORDER_12 = tuple(f for f in spec.FEATURES if f != "exercise")


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def _json_text(value) -> str:
    """The value as compact JSON text; without recursion, as a body may nest deeper than Python's calls."""
    pieces, waiting = [], [(value, False)]
    while waiting:
        item, is_text = waiting.pop()
        if is_text or isinstance(item, _Number):
            pieces.append(str(item))
        elif isinstance(item, (list, dict)):
            named = isinstance(item, dict)
            inside = []
            for entry in item:
                inside.append(("," if inside else "", True))
                if named:
                    inside.append((json.dumps(entry, ensure_ascii=False) + ":", True))
                inside.append((item[entry] if named else entry, False))
            waiting += [("}" if named else "]", True), *reversed(inside), ("{" if named else "[", True)]
        else:
            pieces.append(json.dumps(item, ensure_ascii=False))
    return "".join(pieces)


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _storable(text: str) -> str:
    """The text with any unpaired surrogate (from a cut-off escape) replaced, so it can be stored as UTF-8."""
    if _LONE_SURROGATE.search(text):
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text


def value_text(value) -> str | None:
    """A decoded JSON value as text: strings unquoted, numbers and booleans as written, JSON null as None."""
    if value is None:
        return None
    if isinstance(value, str):
        return _storable(str(value))
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _storable(_json_text(value))


def decode_one(body: str | None) -> tuple:
    """(kind, n_values, 13 texts) for one body; kind is 'named', 'positional' or a quarantine reason.

    A body that nests deeper than the JSON parser can follow (about 10,000 levels) counts as invalid.
    """
    empty = (None,) * len(spec.FEATURES)
    if body is None or not body.strip():
        return ("empty", None) + empty
    try:
        parsed = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return ("invalid_json", None) + empty
    if not isinstance(parsed, dict):
        return ("not_object", None) + empty
    data = parsed.get("data")
    if isinstance(data, list):
        if len(data) == len(spec.FEATURES):
            order = spec.FEATURES
        elif len(data) == len(POSITIONAL_ORDER_12):
            order = POSITIONAL_ORDER_12
        else:
            return ("bad_length", len(data)) + empty
        bound = dict(zip(order, data))
        return ("positional", len(data)) + tuple(value_text(bound.get(f)) for f in spec.FEATURES)
    return ("named", None) + tuple(value_text(parsed.get(f)) for f in spec.FEATURES)


def decode_batch(bodies: pd.Series) -> pd.DataFrame:
    """Decode one Arrow batch of bodies."""
    rows = [decode_one(b if isinstance(b, str) else None) for b in bodies]
    frame = pd.DataFrame(rows, columns=["kind", "n_values", *spec.FEATURES])
    frame["n_values"] = frame["n_values"].astype("Int32")
    return frame


def decode_body(body: Column) -> Column:
    """The decoded struct of a body column (see ``decode_one``)."""
    schema = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("n_values", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in spec.FEATURES]
    )
    return pandas_udf(decode_batch, returnType=schema)(body)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A re-delivery repeats the whole row byte for byte, so whole-row distinct
    is the same as one row per request_id; grouping by every column keeps the
    de-duplication a hash aggregation (partial, then final) with no sort.
    """
    return requests.distinct()


def decoded(requests: DataFrame) -> DataFrame:
    """Request metadata plus ``kind``, ``n_values`` and the 13 feature texts of its body."""
    ship_package(requests.sparkSession)
    return requests.withColumn("_d", decode_body(F.col("body"))).select(
        "request_id", "site_id", "channel", "submitted_at", "received_at", "threshold_high",
        "threshold_medium", "debug", "_d.*",
    )


def quarantined(dec: DataFrame) -> DataFrame:
    """(request_id, site_id, received_at, reason) of requests whose body cannot become a record."""
    return dec.where(F.col("kind").isin(*BAD_REASONS)).select(
        "request_id", "site_id", "received_at", F.col("kind").alias("reason")
    )


def accepted(dec: DataFrame) -> DataFrame:
    """Requests whose body is a record, named or positional."""
    return dec.where(F.col("kind").isin("named", "positional"))


def cleaned_features(frame: DataFrame, keep: list[str] | tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The 13 features cleaned from their texts: numbers, yes/no bits, NULL when missing."""
    cols: list[Column] = [F.col(c) for c in keep]
    for f in spec.FEATURES:
        cleaned = C.extract_number(F.col(f)) if f in spec.NUMERIC_FEATURES else C.binary_bit(F.col(f))
        cols.append(cleaned.alias(f))
    return frame.select(*cols)


def form_violations(tolerance: float = 1e-9) -> Column:
    """Ordered '<field>:missing|negative|step' codes of the intake form's field rules."""
    codes = []
    for f in spec.FEATURES:
        x = F.col(f)
        step = 10.0 if f in ("imc", "weight") else 1.0
        scaled = x * F.lit(step)
        off_step = F.abs(scaled - F.round(scaled)) > F.lit(tolerance * step)
        codes.append(
            F.when(x.isNull(), F.lit(f"{f}:missing"))
            .when(x < 0, F.lit(f"{f}:negative"))
            .when(off_step, F.lit(f"{f}:step"))
        )
    return F.array_compact(F.array(*codes))


def zero_default(frame: DataFrame) -> DataFrame:
    """The web form's coercion: each text read as a whole finite number, else 0."""
    return frame.select(
        "request_id", *[F.coalesce(C.strict_number(F.col(f)), F.lit(0.0)).alias(f) for f in spec.FEATURES]
    )
