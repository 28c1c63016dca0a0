"""Joins that avoid shuffling most rows of a large table.

A size-bounded broadcast resolves as many rows as possible map-side. The rest fall back to a regular
join, so results never depend on the contents of the broadcast. The input is scanned once per route
and must be deterministic.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    BROADCAST_ROW_LIMIT,
    lookup,
    semi_join,
    shuffle_if_large,
    union_by_name,
)
from tillbook.session import materialize, materialize_all
from tillbook.sources.filesystem import HadoopPath

# The Bloom filter uses 16 bits per key, up to 32 MB. Beyond that, its false positive rate rises.
KEYS_PER_WORD = 4
WORDS_PER_BLOCK = 1024
MAX_BLOCKS = 4096


class RoutedRows(NamedTuple):
    """Shuffled rows (``moved``) and any rows still in their input partitions (``stayed``)."""

    moved: DataFrame
    stayed: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        return (
            self.moved
            if self.stayed is None
            else union_by_name([self.stayed, self.moved])
        )


def is_large(rows: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the input files exceed its size threshold."""
    spark = rows.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    file_sizes = (HadoopPath(spark, unquote(uri)).size() for uri in rows.inputFiles())
    return threshold_bytes > 0 and any(
        total > threshold_bytes for total in accumulate(file_sizes)
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter.

    ``keys`` must be materialized. Null keys compare equal.
    """
    return key_filter(keys, on)(rows)


def key_filter(
    keys: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Build a reusable :func:`split_by_keys` that routes a key the same way in every table."""
    num_words = WORDS_PER_BLOCK * min(
        keys.count() // (KEYS_PER_WORD * WORDS_PER_BLOCK) + 1, MAX_BLOCKS
    )
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash} >> 18, {num_words})"
    bitmask = " | ".join(
        f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_blocks = materialize(
        keys.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
        .union(keys.sparkSession.range(num_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word DIV {WORDS_PER_BLOCK} AS _block"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
    )
    bloom_word = f"_words[int({word_index} % {WORDS_PER_BLOCK})]"
    might_contain = F.expr(
        f"{word_index} DIV {WORDS_PER_BLOCK} = _block AND (~{bloom_word} & ({bitmask})) = 0"
    )

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        if rows.select(*on).dtypes != keys.select(*on).dtypes:
            # Equal values of different types have different hashes.
            return rows, rows.limit(0)
        return tuple(
            rows.join(F.broadcast(bloom_blocks), might_contain, how)
            for how in ("semi", "anti")
        )

    return split


def sparse_semi_join(rows: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`semi_join`, optimized for when only a small fraction of the rows match."""
    if is_large(rows):
        right = materialize(right.select(*on).dropna().distinct())
        rows, _ = split_by_keys(rows, right, on)
        right = shuffle_if_large(right)
    return semi_join(rows, right, on)


def sparse_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`lookup`, optimized for when only a small fraction of the rows match."""
    if is_large(rows) and is_large(table := materialize(table.dropna(subset=list(on)))):
        candidates, unmatched = split_by_keys(rows, table, on)
        return union_by_name([lookup(candidates, table, on), unmatched])
    return lookup(rows, table, on)


def skewed_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    sample: DataFrame,
    nulls_match: bool = False,
) -> DataFrame:
    """Like :func:`lookup`, optimized for a narrow table and a skewed join key.

    The lookup rows for the most frequent keys in ``sample`` are broadcast.
    """
    if not is_large(rows):
        return lookup(rows, table, [key], nulls_match=nulls_match)
    return make_skewed_router(table, key, sample, nulls_match)(rows).rows


def make_skewed_router(
    table: DataFrame, key: str, sample: DataFrame, nulls_match: bool = False
) -> Callable[[DataFrame], RoutedRows]:
    """Build a reusable :func:`skewed_lookup` that shares its broadcast across large DataFrames."""

    def join(rows: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        return lookup(rows, lookup_df, [key], how, nulls_match)

    def broadcast_all_keys(rows: DataFrame) -> RoutedRows:
        joined = join(rows, F.broadcast(table))
        return RoutedRows(joined.limit(0), joined)

    def broadcast_hot_keys(rows: DataFrame) -> RoutedRows:
        keys = hot_lookup.selectExpr(f"{key} AS _common")
        cold_rows = rows.join(keys, F.expr(f"{key} <=> _common"), "anti")
        return RoutedRows(join(cold_rows, table), join(rows, hot_lookup, "inner"))

    if table.count() <= BROADCAST_ROW_LIMIT:
        return broadcast_all_keys
    table, key_counts = materialize_all(
        table, sample.groupBy(key).agg(F.count("*").alias("uses"))
    )
    # Safe to collect: n rows produce fewer than sqrt(2 * n) distinct key counts.
    histogram = sorted(key_counts.groupBy("uses").count().collect(), reverse=True)
    cumulative_counts = accumulate(bucket["count"] for bucket in histogram)
    cold_frequencies = [
        bucket.uses
        for bucket, total in zip(histogram, cumulative_counts)
        if total > BROADCAST_ROW_LIMIT
    ]
    hot_keys = key_counts.filter(F.col("uses") > max(cold_frequencies, default=0))
    hot_lookup = F.broadcast(
        materialize(semi_join(table, hot_keys, [key], nulls_match))
    )
    return broadcast_hot_keys
