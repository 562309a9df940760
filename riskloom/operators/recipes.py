"""The exploratory notebook's cleaning recipe, as a second harmonising preset.

It differs from the main harmoniser: headers are renamed only on an exact,
case-sensitive match; yes/no words are recoded with a fixed map (other text
is kept, then fails the final numeric cast); allergies and relatives become
presence flags; every column ends as a whole-value numeric cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions.cleaning import strict_number

RECIPE_COLUMNS = spec.FEATURES + (spec.LABEL_COLUMN,)


def recipe_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per data row of every readable file, cleaned by the notebook's recipe."""
    from riskloom.operators.harmonise import column_positions, pick_columns

    pairs = [x for k, v in sorted(spec.NOTEBOOK_RENAMES.items()) for x in (F.lit(k), F.lit(v))]
    target = F.try_element_at(F.create_map(*pairs), F.col("header"))
    raw = pick_columns(rows, column_positions(headers, target), RECIPE_COLUMNS)
    recode = F.create_map(*[x for k, v in spec.NOTEBOOK_RECODE.items() for x in (F.lit(k), F.lit(str(v)))])
    out: list[Column] = [F.col("upload_id"), F.col("site_id"), F.col("row_number")]
    for c in RECIPE_COLUMNS:
        x = F.col(c)
        if c in spec.NOTEBOOK_PRESENCE_NEGATIVES:
            negative = F.lower(x).isin(*spec.NOTEBOOK_PRESENCE_NEGATIVES[c])
            value = F.when(x.isNull() | negative, F.lit(0.0)).otherwise(F.lit(1.0))
        elif c in spec.NOTEBOOK_RECODED_COLUMNS:
            value = strict_number(F.coalesce(F.try_element_at(recode, x), x))
        else:
            value = strict_number(x)
        out.append(value.alias(c))
    return raw.select(*out)


def label_from_map(c: Column, mapping: dict) -> Column:
    """A 0/1 label from an explicit value map; unmapped values are NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def label_not_close_to(c: Column, value: float, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """0 when the value is close to ``value`` (|x - v| <= atol + rtol·|v|), 1 otherwise, NULL when missing."""
    close = F.abs(c - F.lit(float(value))) <= F.lit(atol + rtol * abs(float(value)))
    return F.when(c.isNull(), F.lit(None)).when(close, F.lit(0)).otherwise(F.lit(1)).cast("int")


def label_is_maximum(df: DataFrame, column: str, out: str = "label") -> DataFrame:
    """1 where the value equals the column's maximum over the table, else 0 (NULL when missing).

    The maximum is one aggregate (partial per task, then final); only that
    number reaches the driver.
    """
    top = df.agg(F.max(column).alias("m")).first()["m"]
    value = F.col(column)
    return df.withColumn(out, F.when(value.isNull(), F.lit(None)).when(value == F.lit(top), F.lit(1))
                         .otherwise(F.lit(0)).cast("int"))
