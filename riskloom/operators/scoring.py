"""Decisions on a score: threshold overrides, risk bands, percentages, advice codes and display words.

All are column expressions on a row's own values, so scoring a table or a
stream needs no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions.cleaning import strict_number


def resolved_threshold(override: Column, default: float | Column) -> tuple[Column, Column]:
    """(threshold, source): the override read as a whole finite number, else the default."""
    parsed = strict_number(override)
    default_col = default if isinstance(default, Column) else F.lit(float(default))
    return (
        F.coalesce(parsed, default_col),
        F.when(parsed.isNotNull(), F.lit("override")).otherwise(F.lit("default")),
    )


def risk_band(score: Column, high: Column, medium: Column) -> Column:
    """'high' if score >= high, else 'medium' if score >= medium, else 'low'; high is tested first."""
    return (
        F.when(score >= high, F.lit("high")).when(score >= medium, F.lit("medium")).otherwise(F.lit("low"))
    )


def band_prediction(band: Column) -> Column:
    """0 for the low band, 1 otherwise."""
    return F.when(band == "low", F.lit(0)).otherwise(F.lit(1)).cast("int")


def percent(score: Column, decimals: int = 2) -> Column:
    """score × 100 rounded half up, in double arithmetic: floor(score·10^(decimals+2) + 0.5) / 10^decimals."""
    scale = 10.0 ** (decimals + 2)
    return F.floor(score * F.lit(scale) + F.lit(0.5)) / F.lit(10.0 ** decimals)


def lifestyle_codes(tobacco: Column, alcohol: Column, exercise: Column, imc: Column, breastfeeding: Column,
                    children: Column) -> Column:
    """Ordered lifestyle advice codes triggered by cleaned, unimputed answers (NULL means not answered)."""
    return F.array_compact(F.array(
        F.when(tobacco == 1, F.lit("stop_smoking")),
        F.when(alcohol == 1, F.lit("reduce_alcohol")),
        F.when(exercise.isNull() | (exercise == 0), F.lit("exercise")),
        F.when(imc >= 30, F.lit("lose_weight")),
        F.when((imc >= 25) & (imc < 30), F.lit("balanced_diet")),
        F.when((breastfeeding.isNull() | (breastfeeding == 0)) & (children > 0), F.lit("breastfeeding")),
    ))


def medical_codes(score: Column, nrelbc: Column) -> Column:
    """Ordered medical advice codes from fixed score tiers and family history."""
    tier = (
        F.when(score >= spec.MEDICAL_TIER_HIGH, F.array(F.lit("consult"), F.lit("imaging")))
        .when(score >= spec.MEDICAL_TIER_MEDIUM, F.array(F.lit("screening_interval")))
        .otherwise(F.array(F.lit("routine_screening")))
    )
    family = F.array_compact(F.array(F.when(nrelbc >= 1, F.lit("genetic_counselling"))))
    return F.concat(tier, family)


def band_label(band: Column) -> Column:
    """Screen word for a band: High, Moderate or Low."""
    expr = None
    for key, word in spec.BAND_LABELS.items():
        expr = F.when(band == key, F.lit(word)) if expr is None else expr.when(band == key, F.lit(word))
    return expr


def status_label(pred: Column) -> Column:
    """'At risk' for a positive prediction, else 'Not at risk'."""
    return F.when(pred == 1, F.lit(spec.STATUS_AT_RISK)).otherwise(F.lit(spec.STATUS_NOT_AT_RISK))


def advice_text(codes: Column) -> Column:
    """Codes joined with '; ', or the default advice for an empty list."""
    return F.when(F.size(codes) > 0, F.array_join(codes, "; ")).otherwise(F.lit(spec.DEFAULT_ADVICE))
