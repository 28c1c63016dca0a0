"""Identify a text's language as the one whose model compresses it best.

Spark counts the byte n-grams of all training texts. The counts define one context tree per
language, and each text's full code length is computed under every tree. Frequent n-grams are looked
up in a broadcast table, and the rest are joined with the stored counts. Texts are never shuffled.
If the languages do not fit in one broadcast, they are scored in multiple passes over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    lists_from_offsets,
    map_cogroups,
    map_partitions,
    map_texts,
    segment_sums,
    iter_text_batches,
)
from tillbook.llm.context_tree import (
    MAX_ORDER,
    SYMBOL_BITS,
    ContextTree,
    extract_ngrams,
    suffix_mask,
)
from tillbook.llm.hashing import IntegerHashTable
from tillbook.llm.texts import select_id_and_text, whole_text
from tillbook.operators.joins import lookup, union_by_name
from tillbook.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MIN_SHARE = 2e-6
# The most frequent n-grams that one language can have with the default settings: 40 MB of counts.
NGRAMS_PER_PASS = 2_500_000
# Approximate size of a join task: the counts it holds in memory and the n-grams it scores.
GRAMS_PER_SHARD = 250_000
GRAMS_PER_LANE = 1_000_000

_SHARD_HASH_MULTIPLIER = 2_654_435_761
_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram count table (``lang``, ``gram``, ``count``) that can be persisted and reused."""

    counts: DataFrame
    order: int
    min_share: float = MIN_SHARE

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, min_share: float = MIN_SHARE
    ) -> LanguageModel:
        """Count the byte n-grams of ``text`` per ``lang``, with up to ``order`` bytes of context.

        All n-grams are kept, but only those that make up at least ``min_share`` of their language's
        bytes are broadcast: at most ``(order + 1) / min_share`` per language. ``min_share`` does
        not affect predictions. Rows with a null ``lang`` and languages with no text are ignored.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
        if min_share <= 0:
            raise ValueError("Only a share above 0 bounds the size of a broadcast.")
        counts = materialize(_count_ngrams(docs, order))
        if (num_languages := counts.select("lang").distinct().count()) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has {num_languages} values, too many to be languages."
            )
        return cls(counts, order, min_share)

    def predict(
        self, docs: DataFrame, grams_per_pass: int = NGRAMS_PER_PASS
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, ``score`` and best code length in ``bits``.

        The score is the predicted language's posterior probability under a uniform prior. Ties are
        broken alphabetically. Texts that are null or contain no letters get ``und`` with score 0
        and null bits, as do all texts if the model has no languages.

        Each broadcast holds a single language or at most ``grams_per_pass`` n-grams. This limit
        only controls how the work is split and does not affect the result.
        """
        df, passes = select_id_and_text(docs), self.passes(grams_per_pass)
        if len(passes) == 1:
            return self._judge(df, "doc_id", *passes, grams_per_pass)
        df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        pass_dfs = (
            self._judge(df, "digest", languages, grams_per_pass) for languages in passes
        )
        predictions = union_by_name(
            materialize(pass_df.dropDuplicates(["digest"])) for pass_df in pass_dfs
        )
        return lookup(
            df.drop("text"), _merge_pass_predictions(predictions), ["digest"]
        ).drop("digest")

    def passes(self, grams_per_pass: int) -> list[list[str]]:
        """Split the sorted languages into passes based on their number of frequent n-grams."""
        passes, remaining = [[]], grams_per_pass
        for language, (num_frequent, _) in sorted(self._sizes.items()):
            if num_frequent > remaining and passes[-1]:
                passes.append([])
                remaining = grams_per_pass
            passes[-1].append(language)
            remaining -= num_frequent
        return passes

    def forest(self, languages: Sequence[str]) -> NgramForest:
        """Collect the n-gram counts for the given languages to the driver."""
        counts = self.counts.filter(F.col("lang").isin(*languages)).toArrow()
        by_language = {}
        for language in sorted(languages):
            lang_counts = counts.filter(pc.field("lang") == language)
            by_language[language] = (
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
            )
        return NgramForest(by_language, self.order)

    @cached_property
    def _marked(self) -> DataFrame:
        """The counts with a ``frequent`` flag, based on their share of the language's bytes."""
        unigrams = self.counts.filter(F.col("gram") <= suffix_mask(1))
        byte_totals = unigrams.groupBy("lang").agg(F.sum("count").alias("bytes"))
        is_frequent = F.col("count") >= F.col("bytes") * self.min_share
        return self.counts.join(F.broadcast(byte_totals), "lang").withColumn(
            "frequent", is_frequent
        )

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """The number of frequent and total n-grams per language."""
        sizes = self._marked.groupBy("lang").agg(F.count_if("frequent"), F.count("*"))
        return {
            language: (frequent, total) for language, frequent, total in sizes.collect()
        }

    def _judge(
        self, df: DataFrame, key: str, languages: list[str], max_grams: int
    ) -> DataFrame:
        """Run one prediction pass. Broadcast full trees only if all their n-grams are frequent."""
        sizes = [self._sizes[language] for language in languages]
        if all(frequent == total for frequent, total in sizes):
            return self.forest(languages).judge(df, key)
        top_grams = (
            self._marked.filter("frequent")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "gram")
            .limit(max_grams // len(languages))
        )
        num_shards = -(-sum(total for _, total in sizes) // GRAMS_PER_SHARD)
        forest = ShardedForest.of(self.counts, languages, self.order, num_shards)
        return forest.judge(df, key, forest.code_table(top_grams))


@dataclass(frozen=True)
class NgramForest:
    """N-grams and their counts, keyed by language in alphabetical order."""

    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    order: int

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """Context trees, built lazily on executors as they are ten times the size of the counts."""
        return {
            language: ContextTree(*arrays, self.order)
            for language, arrays in self.counts.items()
        }

    def judge(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's ``key`` and the best of this forest's languages for its ``text``."""
        broadcast_forest = df.sparkSession.sparkContext.broadcast(self)

        def predict_batch(keys: pa.Array, texts: pa.Array) -> Columns:
            return keys, *broadcast_forest.value._decide(texts)

        schema = f"{key} {dict(df.dtypes)[key]}, {_PREDICTION_SCHEMA}"
        return map_texts(df.select(key, "text"), predict_batch, schema)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        grams, offsets = extract_ngrams(texts, self.order)
        unique_grams, inverse = _unique_with_inverse(grams)
        trees = self.trees.values()
        return np.column_stack(
            [segment_sums(t.bits(unique_grams)[inverse], offsets) for t in trees]
        )

    def _decide(self, texts: pa.Array) -> Columns:
        if not self.trees:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        return _predict_languages(
            list(self.trees), self.code_lengths(texts), _has_letter(texts)
        )


@dataclass(frozen=True)
class CodeLengthTable:
    """Precomputed code lengths by language (row) and n-gram (column), plus a final zero column."""

    grams: np.ndarray
    bits: np.ndarray
    order: int

    @cached_property
    def _columns(self) -> IntegerHashTable:
        return IntegerHashTable(
            self.grams, np.arange(len(self.grams)), default=len(self.grams)
        )

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text bits of matched n-grams, the unmatched n-grams and their text indices."""
        grams, offsets = extract_ngrams(texts, self.order)
        unique_grams, inverse = _unique_with_inverse(grams)
        columns = self._columns[unique_grams][inverse]
        bits = np.column_stack(
            [segment_sums(lang_bits[columns], offsets) for lang_bits in self.bits]
        )
        unmatched = np.flatnonzero(columns == len(self.grams))
        return bits, grams[unmatched], np.searchsorted(offsets, unmatched, "right") - 1


@dataclass(frozen=True)
class ShardedForest:
    """Context trees stored in a DataFrame and sharded by the last two bytes of each context.

    Shorter contexts are replicated to every shard. Each shard therefore holds every context that
    its n-grams back off to, with all successors, and gives the same code lengths as the full tree.
    """

    branches: DataFrame
    languages: list[str]
    order: int
    shards: int

    @classmethod
    def of(
        cls, counts: DataFrame, languages: list[str], order: int, num_shards: int
    ) -> ShardedForest:
        all_shards = F.sequence(F.lit(0), F.lit(num_shards - 1))
        hashed_shard = F.array(_shard_column(num_shards))
        shard_ids = F.when(F.col("gram") <= suffix_mask(2), all_shards).otherwise(
            hashed_shard
        )
        branches = (
            counts.filter(F.col("lang").isin(*languages))
            .withColumn("shard", F.explode(shard_ids))
            .groupBy("shard", "lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("gram", "count"))).alias("counted")
            )
            .select("shard", "lang", "counted.gram", "counted.count")
        )
        return cls(materialize(branches), sorted(languages), order, num_shards)

    def code_table(self, grams_df: DataFrame) -> CodeLengthTable:
        """Compute the code lengths of each ``gram`` and collect them into a lookup table."""
        order = self.order

        def compute_code_lengths(
            branches: pa.Table, requested: pa.Table
        ) -> Iterator[Columns]:
            grams = requested["gram"].to_numpy()
            trees = _build_shard_trees(branches, order)
            yield _to_single_list_array(grams), _to_single_list_array(
                np.column_stack([t.bits(grams) for t in trees]).ravel()
            )

        requested_df = grams_df.select(
            _shard_column(self.shards).alias("shard"), "gram"
        )
        schema = "grams array<long>, bits array<double>"
        result = map_cogroups(
            self.branches, requested_df, ["shard"], compute_code_lengths, schema
        ).toArrow()
        bits = _flatten_to_numpy(result["bits"]).reshape(-1, len(self.languages))
        return CodeLengthTable(
            _flatten_to_numpy(result["grams"]),
            np.pad(bits, [(0, 1), (0, 0)]).T.copy(),
            order,
        )

    def judge(self, df: DataFrame, key: str, code_table: CodeLengthTable) -> DataFrame:
        """Predict like :meth:`NgramForest.judge`, shuffling only n-grams not in ``code_table``."""
        languages = self.languages
        batches = materialize(self._batches(df, key, code_table))

        def predict_batch(batch: pa.Table, responses: pa.Table) -> Iterator[Columns]:
            bits = _flatten_to_numpy(batch["bits"]).reshape(-1, len(languages)).copy()
            # Sum in a fixed order so identical texts get identical totals and ties are preserved.
            responses = responses.sort_by("shard")
            shard_bits = _flatten_to_numpy(responses["bits"]).reshape(
                -1, len(languages)
            )
            np.add.at(bits, _flatten_to_numpy(responses["texts"]), shard_bits)
            keys = batch["keys"].combine_chunks().flatten()
            yield keys, *_predict_languages(
                languages, bits, _flatten_to_numpy(batch["has_letter"])
            )

        responses_df = self._answers(batches.select("batch", F.inline("requests")))
        schema = f"{key} {dict(df.dtypes)[key]}, {_PREDICTION_SCHEMA}"
        return map_cogroups(
            batches.drop("requests"), responses_df, ["batch"], predict_batch, schema
        )

    def _batches(
        self, df: DataFrame, key: str, code_table: CodeLengthTable
    ) -> DataFrame:
        """Return one row per text batch, with partial code lengths and its shard requests."""
        broadcast_table = df.sparkSession.sparkContext.broadcast(code_table)
        num_shards = self.shards

        def prepare_batch(keys: pa.Array, texts: pa.Array) -> Columns:
            bits, grams, text_indices = broadcast_table.value.split(texts)
            requests = list(_pack_shard_requests(grams, text_indices, num_shards))
            return *map(
                _to_single_list_array, (keys, _has_letter(texts), bits.ravel())
            ), [requests]

        schema = (
            f"keys array<{dict(df.dtypes)[key]}>, has_letter array<boolean>, bits array<double>, "
            "requests array<struct<shard: int, size: long, packed: binary>>"
        )
        batches = map_texts(df.select(key, "text"), prepare_batch, schema)
        return batches.withColumn("batch", F.monotonically_increasing_id())

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        """Compute per-text bits for each request. Hot shards are salted by ``lane`` to cut skew."""
        order = self.order

        def score_requests(branches: pa.Table, requests: pa.Table) -> Iterator[Columns]:
            trees = _build_shard_trees(branches, order) if len(requests) else []
            for request in requests.to_pylist():
                grams, text_indices = _unpack_request(
                    request["packed"], request["size"]
                )
                (unique_grams, gram_inverse), (unique_indices, text_inverse) = (
                    _unique_with_inverse(grams),
                    _unique_with_inverse(text_indices),
                )
                bits = np.column_stack(
                    [
                        np.bincount(text_inverse, t.bits(unique_grams)[gram_inverse])
                        for t in trees
                    ]
                )
                yield [request["batch"]], [request["shard"]], *map(
                    _to_single_list_array, (unique_indices, bits.ravel())
                )

        num_salts = F.ceil(F.sum("size") / GRAMS_PER_LANE).alias("lanes")
        salt_counts = F.broadcast(
            materialize(requests_df.groupBy("shard").agg(num_salts))
        )
        all_salts = F.expr("explode(sequence(0L, lanes - 1))")
        batch_salt = F.expr("pmod(xxhash64(batch), lanes)")
        return map_cogroups(
            self.branches.join(salt_counts, "shard")
            .withColumn("lane", all_salts)
            .drop("lanes"),
            requests_df.join(salt_counts, "shard")
            .withColumn("lane", batch_salt)
            .drop("lanes"),
            ["shard", "lane"],
            score_requests,
            "batch long, shard int, texts array<long>, bits array<double>",
        )


def _shard_column(num_shards: int) -> Column:
    """Return the shard id of each ``gram``. Must match :func:`_compute_shard_ids`."""
    context_suffix = F.shiftright("gram", SYMBOL_BITS).bitwiseAND(suffix_mask(2))
    return (
        F.shiftright(context_suffix * _SHARD_HASH_MULTIPLIER, 16) % num_shards
    ).cast("int")


def _compute_shard_ids(grams: np.ndarray, num_shards: int) -> np.ndarray:
    context_suffix = (grams >> SYMBOL_BITS) & suffix_mask(2)
    return (context_suffix * _SHARD_HASH_MULTIPLIER >> 16) % num_shards


def _build_shard_trees(branches: pa.Table, order: int) -> list[ContextTree]:
    """Build one shard's partial context trees, sorted by language."""
    sorted_branches = branches.sort_by("lang")
    return [
        ContextTree(grams.values.to_numpy(), counts.values.to_numpy(), order)
        for grams, counts in zip(
            sorted_branches["gram"], sorted_branches["count"], strict=True
        )
    ]


def _pack_shard_requests(
    grams: np.ndarray, text_indices: np.ndarray, num_shards: int
) -> Iterator[dict]:
    """Serialize n-grams and text indices per shard. Byte-shuffled deltas compress well."""
    shard_ids = _compute_shard_ids(grams, num_shards)
    sort_order = np.lexsort((grams, shard_ids))
    unique_shards, starts = np.unique(shard_ids[sort_order], return_index=True)
    for shard, indices in zip(
        unique_shards.tolist(), np.split(sort_order, starts)[1:], strict=True
    ):
        pairs = np.column_stack(
            [np.diff(grams[indices], prepend=0), text_indices[indices]]
        ).astype("<i8")
        packed = pa.compress(pairs.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        yield {"shard": shard, "size": len(indices), "packed": packed}


def _unpack_request(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a request into its n-grams and their text indices."""
    byte_planes = np.frombuffer(pa.decompress(packed, 16 * size, "zstd"), np.uint8)
    deltas, text_indices = byte_planes.reshape(16, size).T.copy().view("<i8").T
    return np.cumsum(deltas), text_indices


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and the indices that reconstruct the input from them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return lists_from_offsets(values, np.array([0, len(values)]))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _predict_languages(
    languages: list[str], bits: np.ndarray, has_letter: np.ndarray
) -> Columns:
    """Return each text's predicted language, score and bits from its per-language code lengths."""
    min_bits = bits.min(axis=1)
    predictions = np.array(languages, object)[bits.argmin(axis=1)]
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    return (
        np.where(has_letter, predictions, UNDETERMINED),
        score * has_letter,
        pa.array(min_bits, mask=~has_letter),
    )


def _merge_pass_predictions(predictions: DataFrame) -> DataFrame:
    """Pick each text's best prediction. Per-pass scores give the likelihoods to renormalize by."""
    ranked = F.sort_array(F.collect_list(F.struct("bits", "lang_pred", "score")))
    odds = "try_divide(pow(2, ranked[0].bits - winner.bits), winner.score)"
    return (
        predictions.groupBy("digest")
        .agg(ranked.alias("ranked"))
        .selectExpr(
            "digest",
            "ranked[0].lang_pred AS lang_pred",
            f"coalesce(1 / reduce(ranked, 0D, (total, winner) -> total + {odds}), 0D) AS score",
            "ranked[0].bits AS bits",
        )
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the longest n-grams in each partition, then sum by suffix to get the shorter ones."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for languages, texts in iter_text_batches(batches):
            for language in languages.unique():
                grams, _ = extract_ngrams(
                    texts.filter(pc.equal(languages, language)), order
                )
                gram_counts = pa.array(grams).value_counts()
                yield pa.repeat(language, len(gram_counts)), *gram_counts.flatten()

    df = docs.select(F.col("lang").cast("string"), whole_text().alias("text"))
    partial_counts = map_partitions(
        df.filter("lang IS NOT NULL"),
        count_partition,
        "lang string, gram long, count long",
    )
    total = F.sum("count").alias("count")
    suffixes = [F.col("gram").bitwiseAND(suffix_mask(n + 1)) for n in range(order + 1)]
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(total)
        .withColumn("gram", F.explode(F.array_distinct(F.array(suffixes))))
        .groupBy("lang", "gram")
        .agg(total)
    )
