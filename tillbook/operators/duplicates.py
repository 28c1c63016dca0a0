"""Remove duplicate rows and conflicting records.

These are plain aggregations with fixed-size state, so map-side partial aggregation collapses
duplicates and conflicting versions before the shuffle, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.names import quoted
from tillbook.operators.joins import (
    broadcast_if_small,
    lookup,
    shuffle_if_large,
    union_by_name,
)
from tillbook.operators.routing import (
    RoutedRows,
    is_large,
    key_filter,
    sparse_semi_join,
    split_by_keys,
)
from tillbook.session import materialize, materialize_all

# Approximate shuffle cost of building a key filter, relative to shuffling the keys themselves.
FILTER_COST = 3


def _split(df: DataFrame, ignore_cols: Sequence[str]) -> tuple[list[str], list[str]]:
    compare_cols = [quoted(name) for name in df.columns if name not in ignore_cols]
    passthrough_cols = [quoted(name) for name in ignore_cols if name in df.columns]
    return compare_cols, passthrough_cols


def deduplicate(
    df: DataFrame, ignore_cols: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Remove duplicate rows using null-safe equality.

    ``ignore_cols`` are not compared: timestamps and numbers take their minimum, and strings all come
    from one of the duplicates. The other columns are packed into a struct, which Spark hashes and
    compares about a third faster than separate columns.

    Aggregating a string forces a sort-based aggregation. To avoid this, pass the ``source`` of the
    rows, a stored table with the same ignored columns: a hash is aggregated instead, then joined
    back to the source's distinct strings, such as its file names.
    """
    compare_cols, passthrough_cols = _split(df, ignore_cols)
    string_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if name in ignore_cols and dtype == "string"
    ]
    agg_inputs = {name: name for name in passthrough_cols if name not in string_cols}
    if string_cols:
        string_struct = f"struct({', '.join(string_cols)})"
        agg_inputs["_texts"] = (
            string_struct
            if source is None
            else f"xxhash64({_null_safe_hash_args(string_cols)})"
        )
    records = df.selectExpr(
        f"struct({', '.join(compare_cols)}) AS _record", *passthrough_cols
    )
    min_exprs = [
        F.expr(f"min({value}) AS {name}") for name, value in agg_inputs.items()
    ]
    deduped = (
        records.groupBy("_record").agg(*min_exprs) if min_exprs else records.distinct()
    )
    if string_cols and source is not None:
        distinct_strings = source.selectExpr(*string_cols).distinct()
        by_hash = distinct_strings.groupBy(F.expr(f"{agg_inputs['_texts']} AS _hash"))
        string_lookup = materialize(
            by_hash.agg(F.expr(f"min({string_struct}) AS _texts"))
        )
        hashed = deduped.withColumnRenamed("_texts", "_hash")
        deduped = lookup(
            hashed, broadcast_if_small(string_lookup, string_lookup.count()), ["_hash"]
        )
    prefixes = dict.fromkeys(compare_cols, "_record.") | dict.fromkeys(
        string_cols, "_texts."
    )
    return deduped.selectExpr(
        *[prefixes.get(name, "") + name for name in map(quoted, df.columns)]
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows with possibly duplicate ``keys`` and rows known to be unique."""
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    return split_by_keys(df, duplicate_keys, keys)


def deduplicate_by_key(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    ignore_cols: Sequence[str],
) -> RoutedRows:
    """Apply :func:`deduplicate` to ``transform(source)``, optimized for mostly unique ``keys``.

    ``transform`` must be row-wise and preserve the keys. A row with a unique key has no duplicates,
    so for a large table only the key columns and the rows with duplicate keys are shuffled.
    """
    if not is_large(source):
        return RoutedRows(deduplicate(transform(source), ignore_cols, source))
    candidates, unique_rows = map(transform, split_duplicate_candidates(source, keys))
    return RoutedRows(deduplicate(candidates, ignore_cols, source), unique_rows)


def _null_safe_hash_args(cols: Sequence[str]) -> str:
    """Build hash arguments with null flags, so that nulls in different columns hash differently."""
    return ", ".join(f"{name}, isnull({name})" for name in cols)


def new_rows(
    df: DataFrame, existing: DataFrame, ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality.

    ``ignore_cols`` are not compared and take their minimum. ``existing`` is prefiltered by the
    incoming row hashes. For a small batch this only scans it, whereas an anti join would shuffle
    all of it. Full rows are then compared, so hash collisions are harmless. A column missing from
    either side is treated as null there.
    """
    df, existing = union_by_name([df, existing.limit(0)]), union_by_name(
        [existing, df.limit(0)]
    )
    compare_cols, passthrough_cols = _split(df, ignore_cols)
    record = f"struct({', '.join(compare_cols)})"
    record_exprs = [f"{record} AS _record", f"xxhash64({record}) AS _hash"]
    incoming = df.selectExpr(*record_exprs, *passthrough_cols, "false AS _known")
    hashes = (
        shuffle_if_large(incoming)
        if is_large(df) and not is_large(existing)
        else incoming
    )
    matches = sparse_semi_join(
        existing.selectExpr(*record_exprs, "true AS _known"), hashes, ["_hash"]
    )
    return (
        union_by_name([incoming, matches])
        .groupBy("_record")
        .agg(
            F.bool_or("_known").alias("_known"),
            *[F.expr(f"min({c}) AS {c}") for c in passthrough_cols],
        )
        .filter("NOT _known")
        .selectExpr("_record.*", *passthrough_cols)
    )


def find_new_rows_by_key(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    ignore_cols: Sequence[str] = (),
) -> RoutedRows:
    """Apply :func:`new_rows` to a stored table, optimized for mostly unique ``keys``.

    A row whose key is unique across incoming and existing rows must be new, so for a large batch
    only the key columns and the rows with duplicate keys are shuffled.
    """
    if not is_large(df):
        return RoutedRows(new_rows(df, existing, ignore_cols))
    df, existing = union_by_name([df, existing.limit(0)]), union_by_name(
        [existing, df.limit(0)]
    )
    existing_keys = existing.select(*keys)
    if existing.count() > FILTER_COST * df.count():
        existing_keys, _ = split_by_keys(existing_keys, df, keys)
    by_key = union_by_name(
        [df.selectExpr(*keys, "true AS _arrived"), existing_keys]
    ).groupBy(*keys)
    flagged_keys = by_key.agg(F.expr("count(*) > 1 AND bool_or(_arrived) AS _repeated"))
    split = key_filter(
        materialize(flagged_keys.filter("_repeated").select(*keys)), keys
    )
    (candidates, unique_rows), (existing_matches, _) = split(df), split(existing)
    unseen = new_rows(*materialize_all(candidates, existing_matches), ignore_cols)
    return RoutedRows(unseen, unique_rows)


def find_conflicting_keys(
    df: DataFrame, key: str, ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys with multiple distinct rows, with the count in ``versions``."""
    versions = df.filter(F.col(key).isNotNull()).drop(*ignore_cols).distinct()
    return (
        versions.groupBy(key).agg(F.count("*").alias("versions")).filter("versions > 1")
    )


def drop_conflicts(
    df: DataFrame, keys: Sequence[str], ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, and drop all rows for any key with conflicting values.

    A key has no conflict if its min and max records are equal, which takes one shuffle and no join.
    A row with a null key column never conflicts, so it is grouped only with its own duplicates.
    """
    compare_cols, passthrough_cols = _split(df, ignore_cols)
    record = F.struct(*compare_cols)
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in keys))
    min_max = df.groupBy(*keys, F.when(has_null_key, record).alias("_keyless")).agg(
        F.min(F.struct(record.alias("_record"), *passthrough_cols)).alias("_least"),
        F.max(record).alias("_greatest"),
    )
    return (
        min_max.filter("_least._record = _greatest")
        .selectExpr(
            "_least._record.*", *[f"_least.{name}" for name in passthrough_cols]
        )
        .selectExpr(*map(quoted, df.columns))
    )
