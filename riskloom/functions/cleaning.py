"""Column expressions that clean raw text cells into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and apply the same way to batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import spec

# A whole value that reads as a decimal number: sign, digits, one point, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The first number inside free text, such as '45' in '45 years' or '23' in '23,5'.
FIRST_NUMBER_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"
# White space as Unicode has it: tabs, line breaks and all kinds of spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim white space (tabs and Unicode spaces too) from both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def finite(x: Column) -> Column:
    """The double itself when finite, else NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def strict_number(c: Column | str) -> Column:
    """The trimmed text read entirely as a finite decimal number, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), finite(t.try_cast("double")))


def first_number(c: Column | str) -> Column:
    """The first match of a signed decimal inside the text, else NULL."""
    match = F.regexp_extract(_col(c), FIRST_NUMBER_PATTERN, 0)
    return F.when(match != "", finite(match.try_cast("double")))


def extract_number(c: Column | str) -> Column:
    """Numeric cleaning: a whole-value number first, then the first number in the text."""
    return F.coalesce(strict_number(c), first_number(c))


def token(c: Column | str) -> Column:
    """Trimmed, lower-cased text used for token matching."""
    return F.lower(strip_space(c))


def binary_bit(c: Column | str) -> Column:
    """Yes/no cleaning: 1.0 for a yes token, 0.0 for a no token, else NULL."""
    t = token(c)
    return F.when(t.isin(*spec.TRUE_TOKENS), F.lit(1.0)).when(t.isin(*spec.FALSE_TOKENS), F.lit(0.0))


def side_value(c: Column | str) -> Column:
    """Breast side: trimmed and lower-cased, with the short forms expanded."""
    t = token(c)
    expr = None
    for short, full in spec.SIDE_SYNONYMS.items():
        expr = (F.when(t == short, F.lit(full)) if expr is None else expr.when(t == short, F.lit(full)))
    return expr.otherwise(t)


def label_bit(c: Column | str, positive_tokens: Column, negative_tokens: Column) -> Column:
    """Diagnosis label from a site's own tokens, compared trimmed and case-blind: 1, 0 or NULL."""
    t = token(c)
    pos = F.transform(positive_tokens, lambda x: F.lower(x))
    neg = F.transform(negative_tokens, lambda x: F.lower(x))
    return (
        F.when(F.array_contains(pos, t), F.lit(1))
        .when(F.array_contains(neg, t), F.lit(0))
        .cast("int")
    )


def null_missing_tokens(c: Column | str) -> Column:
    """NULL when the raw text is exactly a missing-value token (the empty string included)."""
    c = _col(c)
    return F.when(~c.isin(*spec.MISSING_TOKENS), c)


def normalise_header(c: Column | str) -> Column:
    """Header text lower-cased, '-' and '_' as spaces, runs of white space as one space, trimmed."""
    spaced = F.regexp_replace(F.lower(_col(c)), "[-_]", " ")
    return strip_space(F.regexp_replace(spaced, r"(?U)\s+", " "))


def header_canonical(header: Column | str, label_header: Column | None = None) -> Column:
    """Canonical column of a header: alias match ignoring spaces, else the site's label header."""
    normalised = normalise_header(header)
    key = F.regexp_replace(normalised, " ", "")
    pairs = []
    for alias_key, canonical in sorted(spec.alias_keys().items()):
        pairs += [F.lit(alias_key), F.lit(canonical)]
    by_alias = F.try_element_at(F.create_map(*pairs), key)
    if label_header is None:
        return by_alias
    by_label = F.when(
        label_header.isNotNull() & (normalised == normalise_header(label_header)), F.lit(spec.LABEL_COLUMN)
    )
    return F.coalesce(by_alias, by_label)


def stand_in_points(
    age: Column | str = "age",
    nrelbc: Column | str = "nrelbc",
    tobacco: Column | str = "tobacco",
    exercise: Column | str = "exercise",
) -> Column:
    """Points of the transparent stand-in risk score, clamped to 0..100.

    It replaces a trained model wherever an operator must be checked exactly:
    age over 25, 20 per affected relative, 15 for tobacco, minus 10 for exercise.
    """
    raw = (
        F.coalesce(_col(age), F.lit(50.0))
        - 25
        + 20 * F.coalesce(_col(nrelbc), F.lit(0.0))
        + 15 * F.coalesce(_col(tobacco), F.lit(0.0))
        - 10 * F.coalesce(_col(exercise), F.lit(0.0))
    )
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw.cast("double")))


def stand_in_score(**cols) -> Column:
    """The stand-in score: points divided by 100."""
    return stand_in_points(**cols) / F.lit(100.0)
