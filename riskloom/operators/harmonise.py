"""Harmonising differently formatted site files into one canonical cohort.

Steps, all as DataFrame operators:

1. resolve each raw header to a canonical column (an alias match, or the
   site's own diagnosis header);
2. pick each data row's 15 canonical raw texts from its cells, the first
   non-missing cell in header order where two headers map to one column. The
   header positions are a small per-file table joined by file, so data rows
   are never shuffled for this;
3. clean the texts (numbers, yes/no tokens, side, site-specific label tokens,
   the site's menopause coding);
4. drop rows whose 13 features are all missing, and keep equal rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import spec
from riskloom.functions import cleaning as C

SITE_COLUMNS = (
    "site_id",
    "site_code",
    "label_header",
    "positive_tokens",
    "negative_tokens",
    "menopause_one_means",
)
MAX_BROADCAST_SITES = 1_000_000


def site_attributes(sites: DataFrame) -> DataFrame:
    """The site registry columns the cleaning needs, broadcast after checking its size.

    The registry holds one row per screening site; it is broadcast only when
    it has at most ``MAX_BROADCAST_SITES`` rows and joined by shuffle beyond.
    """
    small = sites.select(*SITE_COLUMNS)
    return F.broadcast(small) if small.count() <= MAX_BROADCAST_SITES else small


def resolve(frame: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``normalised`` and ``canonical`` to a frame with ``site_id`` and ``header``."""
    reg = site_attributes(sites).select("site_id", "label_header")
    return (
        frame.join(reg, "site_id", "left")
        .withColumn("normalised", C.normalise_header(F.col("header")))
        .withColumn("canonical", C.header_canonical(F.col("header"), F.col("label_header")))
        .drop("label_header")
    )


def resolve_headers(headers: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct (site_id, header) with its normalised form, canonical column and file count."""
    return (
        resolve(headers, sites)
        .groupBy("site_id", "header", "normalised", "canonical")
        .agg(F.countDistinct("upload_id").alias("n_files"))
        .select("site_id", "header", "normalised", "canonical", "n_files")
    )


def resolved_cells(rows: DataFrame, file_headers: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw cells with the canonical column of their header (NULL when it matches none).

    Headers are resolved once per file, on the small per-file table (a
    higher-order ``transform`` over its header list), and zipped with each
    row's values, so no text rule runs per cell.
    """
    from riskloom.sources.intake import with_file_table

    reg = site_attributes(sites).select("site_id", "label_header")
    per_file = file_headers.join(reg, "site_id", "left").select(
        "upload_id",
        "headers",
        F.transform("headers", lambda h: C.header_canonical(h, F.col("label_header"))).alias("canonicals"),
    )
    cells = with_file_table(rows, per_file).select(
        "upload_id", "site_id", "row_number",
        F.posexplode(F.arrays_zip(F.col("headers").alias("header"), F.col("canonicals").alias("canonical"),
                                  F.col("values").alias("value"))).alias("pos", "cell"),
    )
    return cells.select(
        "upload_id", "site_id", "row_number", (F.col("pos") + 1).cast("int").alias("col_number"),
        F.col("cell.header").alias("header"), F.col("cell.canonical").alias("canonical"),
        F.col("cell.value").alias("value"),
    )


def column_positions(headers: DataFrame, target: Column) -> DataFrame:
    """(upload_id, positions): per file, a map from target column to its 1-based header positions, in order.

    ``target`` is an expression over ``header`` (and the site registry
    columns) giving the column a header feeds, or NULL.
    """
    return (
        headers.withColumn("_target", target)
        .where(F.col("_target").isNotNull())
        .groupBy("upload_id", "_target")
        .agg(F.sort_array(F.collect_list("col_number")).alias("_pos"))
        .groupBy("upload_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("_target", "_pos"))).alias("positions"))
    )


def first_present(values: Column, positions: Column) -> Column:
    """The first non-missing value among the given 1-based positions of a row, else NULL."""
    picked = F.transform(F.coalesce(positions, F.array().cast("array<int>")), lambda p: F.try_element_at(values, p))
    return F.try_element_at(F.filter(picked, lambda x: x.isNotNull()), F.lit(1))


def pick_columns(rows: DataFrame, positions: DataFrame, columns: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Data rows as (upload_id, site_id, row_number, the columns to keep, one raw text per column).

    Each column takes the first non-missing cell in header order among the
    headers that feed it. The per-file positions are joined by file (a small
    table), so no data row is shuffled.
    """
    from riskloom.sources.intake import with_file_table

    joined = with_file_table(rows, positions)
    return joined.select(
        "upload_id", "site_id", "row_number", *keep,
        *[first_present(F.col("values"), F.col("positions")[c]).alias(c) for c in columns],
    )


def canonical_positions(headers: DataFrame, sites: DataFrame) -> DataFrame:
    """Per file, the header positions feeding each canonical column."""
    return column_positions(resolve(headers, sites), F.col("canonical"))


def canonical_raw_rows(rows: DataFrame, headers: DataFrame, sites: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data row: the raw text of each canonical column, first non-missing in header order.

    Every data row is kept, also one with no canonical column at all, so row
    counts here equal the files' row counts.
    """
    return pick_columns(rows, canonical_positions(headers, sites), spec.COHORT_COLUMNS, keep)


def clean_rows(raw_rows: DataFrame, sites: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned values of every data row, before dropping empty and repeated rows.

    Adds ``menopause_coded``, the menopause bit before the site's coding is
    applied, for coding checks.
    """
    reg = site_attributes(sites)
    joined = raw_rows.join(reg, "site_id", "left")
    cols: list[Column] = [F.col("upload_id"), F.col("site_id"), F.col("row_number"), *map(F.col, keep)]
    for name in spec.FEATURES:
        if name in spec.NUMERIC_FEATURES:
            cols.append(C.extract_number(F.col(name)).alias(name))
        elif name == "menopause":
            coded = C.binary_bit(F.col(name))
            flipped = F.when(F.col("menopause_one_means") == "no", F.lit(1.0) - coded).otherwise(coded)
            cols.append(flipped.alias(name))
        else:
            cols.append(C.binary_bit(F.col(name)).alias(name))
    cols.append(F.when(F.col(spec.SIDE_COLUMN).isNotNull(), C.side_value(F.col(spec.SIDE_COLUMN))).alias(spec.SIDE_COLUMN))
    cols.append(
        C.label_bit(F.col(spec.LABEL_COLUMN), F.col("positive_tokens"), F.col("negative_tokens")).alias(spec.LABEL_COLUMN)
    )
    cols.append(C.binary_bit(F.col("menopause")).alias("menopause_coded"))
    return joined.select(*cols)


def any_feature(prefix: str = "") -> Column:
    """True when at least one of the 13 features is not missing."""
    return F.greatest(*[F.col(prefix + c).isNotNull().cast("int") for c in spec.FEATURES]) == 1


def harmonise(cleaned: DataFrame) -> DataFrame:
    """The canonical cohort: rows with at least one feature, equal rows kept once."""
    return cleaned.where(any_feature()).select(*spec.COHORT_COLUMNS).dropDuplicates()


def labelled(cohort: DataFrame) -> DataFrame:
    """Cohort rows whose label is 0 or 1."""
    return cohort.where(F.col(spec.LABEL_COLUMN).isin(0, 1))


def row_key(cols: tuple[str, ...] = spec.COHORT_COLUMNS) -> Column:
    """A 64-bit hash of a row's values, the sort key for stable row ids."""
    return F.xxhash64(*[F.col(c) for c in cols])
