"""Fuzzy-match misspelled words to known words without comparing every pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_nearest_spellings(
    words: DataFrame, known_words: DataFrame, by: Sequence[str], max_edits: int
) -> DataFrame:
    """Match each ``word`` to the nearest ``known_word`` in its group by Levenshtein distance.

    Ties go to the lexicographically smallest; words with no match within ``max_edits`` are dropped.
    Each known word is split into ``max_edits + 1`` segments, so any match contains one segment
    unchanged and near its original position. Only pairs that share such a segment are compared
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    def extract_segment(word_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(F.col("length") * (F.col("piece") + n) / num_segments)
            for n in (0, 1)
        )
        return F.substr(
            word_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segment_index = (
        known_words.withColumn("length", F.length("known_word"))
        .withColumn("piece", segment_indices)
        .withColumn("text", extract_segment("known_word", F.lit(0)))
    )
    probes = (
        words.select(*by, "word", offsets.alias("growth"))
        .withColumn("length", F.length("word") + F.col("growth"))
        .withColumn("piece", segment_indices)
        .withColumn("shift", offsets)
        .withColumn("text", extract_segment("word", F.col("shift")))
    )
    return (
        probes.join(segment_index, [*by, "length", "piece", "text"])
        .withColumn("edits", F.levenshtein("word", "known_word", max_edits))
        .filter("edits >= 0")
        .groupBy(*by, "word")
        .agg(F.min(F.struct("edits", "known_word"))["known_word"].alias("known_word"))
    )
