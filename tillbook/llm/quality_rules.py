"""Filter for texts that resemble a trusted corpus more than the raw corpus.

Word unigrams and bigrams are hashed into buckets, and a multinomial over the buckets is fitted to
each corpus. A text's score is the mean log-likelihood ratio of its n-grams (following Xie,
Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling", 2023), but
a fixed threshold replaces resampling. Texts must first pass basic length and repetition rules.

Only built-in Spark expressions are used. Bucket counts are shuffled, but texts never are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.texts import whole_text

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW_WORDS = 5

# In Java, \s matches the space and the control characters from tab to carriage return.
_WHITE_SPACE = r"\s+"
_SYMBOL = r"[#*$%&|<>]"
# Ratios are stored as integer thousandths of a nat, so their sums are exact on any machine.
_UNITS_PER_NAT = 1000
# The low bits of a sort key hold a window's position (an array index); the high bits hold its hash.
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class QualityRules:
    """Per-bucket log-likelihood ratios, as a JSON array, and the minimum mean required to pass."""

    ratios: str
    bucket_bits: int
    threshold: float

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        threshold: float = -0.15,
        bucket_bits: int = 16,
        smoothing: float = 8.0,
    ) -> QualityRules:
        """Estimate log-likelihood ratios from the n-grams in the ``text`` column of both corpora.

        Each multinomial is mixed with the uniform distribution in the proportion that adds
        ``smoothing`` to every trusted count. Rare buckets therefore have little effect, and all
        ratios are 0 if there is no trusted text. The default ``threshold``, in nats per n-gram, is
        negative because good texts score around 0 when the raw corpus is already clean.
        """
        all_buckets = raw_df.sparkSession.range(1 << bucket_bits, numPartitions=1)
        counts_df = (
            _explode_ngram_buckets(raw_df, bucket_bits)
            .selectExpr("bucket", "1 AS raw", "0 AS trusted")
            .union(
                _explode_ngram_buckets(trusted_df, bucket_bits).selectExpr(
                    "bucket", "0", "1"
                )
            )
            .union(all_buckets.selectExpr("id", "0", "0"))
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        )
        summary_df = counts_df.agg(
            F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias(
                "counts"
            ),
            (F.sum("trusted") / F.greatest(F.sum("raw"), F.lit(1))).alias("scale"),
        )

        def compute_log_ratio(bucket: Column) -> Column:
            expected = bucket["raw"] * F.col("scale")
            nats = F.log((bucket["trusted"] + smoothing) / (expected + smoothing))
            return F.rint(nats * _UNITS_PER_NAT).cast("int")

        ratios = summary_df.select(
            F.to_json(F.transform("counts", compute_log_ratio))
        ).first()[0]
        return cls(ratios, bucket_bits, threshold)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

        ``n_words``, ``word_chars``
            Number of words, split on ASCII whitespace, and their total length in code points.
        ``n_symbols``
            Number of characters from the set ``#*$%&|<>``.
        ``n_dup_lines``
            Number of non-blank lines that duplicate an earlier line.
        ``n_repeat_words``
            Number of words covered by a five-word window that occurs more than once in the text.
        ``base_failed``
            Whether there are fewer than ten words, or more than 20% are in repeated windows.
        ``kept``
            Whether the base rules pass and ``log_ratio`` is at least the threshold.
        ``log_ratio``
            The mean log-likelihood ratio in nats, or 0 if there are no words.

        A null or empty text has zero counts and fails. Duplicate rows and rows with a null id are
        preserved and evaluated like any other row.
        """
        return docs.select("doc_id", F.inline(F.array(self._verdict(whole_text()))))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` flags as ``kept``, preserving all columns."""

        def passes_rules(words: Column, unigrams: Column, bigrams: Column) -> Column:
            num_repeated = _count_repeated_words(words, unigrams, bigrams).cast("long")
            failed = _fails_base_rules(F.size(words).cast("long"), num_repeated)
            return (self._log_ratio(unigrams, bigrams) >= self.threshold) & ~failed

        return docs.filter(_with_ngrams(whole_text(), passes_rules))

    def _verdict(self, text: Column) -> Column:
        def compute_metrics(words: Column, unigrams: Column, bigrams: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
                _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
                _count_repeated_words(words, unigrams, bigrams)
                .cast("long")
                .alias("n_repeat_words"),
                self._log_ratio(unigrams, bigrams).alias("log_ratio"),
            )

        def apply_rules(metrics: Column) -> Column:
            failed = _fails_base_rules(metrics["n_words"], metrics["n_repeat_words"])
            return (
                metrics.dropFields("log_ratio")
                .withField("base_failed", failed)
                .withField("kept", ~failed & (metrics["log_ratio"] >= self.threshold))
                .withField("log_ratio", metrics["log_ratio"])
            )

        return _let(_with_ngrams(text, compute_metrics), apply_rules)

    def _log_ratio(self, unigrams: Column, bigrams: Column) -> Column:
        ratios = F.from_json(F.lit(self.ratios), "array<long>")

        def add_ratio(acc: Column, gram: Column) -> Column:
            return acc + ratios[_hash_bucket(gram, self.bucket_bits)]

        total = F.aggregate(
            F.concat(unigrams, bigrams), F.lit(0).cast("long"), add_ratio
        )
        return total / (2.0 * _UNITS_PER_NAT * F.greatest(F.size(unigrams), F.lit(1)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even in a higher-order function."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITE_SPACE), "")


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _pair_hash(first: Column, second: Column) -> Column:
    """Combine two word hashes into a bigram hash. ``second`` is null at the end of the text."""
    return first.bitwiseXOR(F.shiftleft(F.coalesce(second, F.lit(-1)), 17))


def _hash_bucket(gram: Column, bucket_bits: int) -> Column:
    return F.shiftrightunsigned(gram, 64 - bucket_bits)


def _with_ngrams(
    text: Column, body: Callable[[Column, Column, Column], Column]
) -> Column:
    """Call ``body`` with the text's words, unigram hashes and bigram hashes (one per word)."""

    def bind_bigrams(words: Column, unigrams: Column) -> Column:
        bigrams = F.zip_with(unigrams, _drop_first(unigrams), _pair_hash)
        return _let(bigrams, lambda bound: body(words, unigrams, bound))

    def bind_unigrams(words: Column) -> Column:
        unigrams = F.transform(words, lambda word: F.xxhash64(word))
        return _let(unigrams, lambda bound: bind_bigrams(words, bound))

    return _let(_words(text), bind_unigrams)


def _explode_ngram_buckets(docs: DataFrame, bucket_bits: int) -> DataFrame:
    """Return one row per n-gram. Generators support codegen, unlike higher-order functions."""
    words = F.col("words")
    word_pairs = F.arrays_zip(words.alias("word"), _drop_first(words).alias("next"))
    word_hash = F.xxhash64("word")
    next_hash = F.when(F.isnotnull("next"), F.xxhash64("next"))
    return (
        docs.select(_words(whole_text()).alias("words"))
        .select(F.inline(word_pairs))
        .select(
            F.explode(F.array(word_hash, _pair_hash(word_hash, next_hash))).alias(
                "gram"
            )
        )
        .select(_hash_bucket(F.col("gram"), bucket_bits).alias("bucket"))
    )


def _fails_base_rules(num_words: Column, num_repeated: Column) -> Column:
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(words: Column, unigrams: Column, bigrams: Column) -> Column:
    """Count words in repeated windows. Find candidates by sorted hash, then compare exactly."""

    def build_sort_key(start: Column) -> Column:
        tail_hash = F.shiftleft(bigrams[start + 2], 3).bitwiseXOR(
            F.shiftleft(unigrams[start + 4], 7)
        )
        return (
            bigrams[start]
            .bitwiseXOR(tail_hash)
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(start)
        )

    def has_same_hash(key: Column, other: Column) -> Column:
        return key.bitwiseXOR(other).bitwiseAND(~_POSITION_MASK) == 0

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        window = F.concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW_WORDS))
        return F.struct(window.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            _drop_first(starts),
            lambda a, b: F.least(b - a, F.lit(_REPEAT_WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS), build_sort_key
    )
    candidates = F.transform(_filter_duplicates(keys, has_same_hash), extract_window)
    repeated = _filter_duplicates(candidates, lambda a, b: a["words"] == b["words"])
    total = _let(F.sort_array(repeated["start"]), count_covered_words)
    return F.when(F.size(words) > _REPEAT_WINDOW_WORDS, total).otherwise(0)


def _filter_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and keep only duplicates: the values that match an adjacent value."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value, next_value = (
                F.get(sorted_values, index + step) for step in (-1, 1)
            )
            return is_match(value, prev_value) | is_match(value, next_value)

        return F.filter(sorted_values, is_duplicate)

    return _let(F.sort_array(values), keep_duplicates)
