"""Tests that the bin-packing reduction preserves optimality and packing preserves every token."""

from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    library_ids,
)
from tillbook.llm.packing import assemble_sequences, split_into_pieces, index_runs, pack
from tillbook.llm.packing_plan import extract_dominant_sets, plan_packing
from tillbook.llm.settings import TRAINING_TOKENIZER
from tillbook.session import materialize


def optimal_sequence_count(lengths, capacity):
    @cache
    def search(remaining, free_space):
        if not remaining:
            return len(free_space)
        candidates = [(*free_space, capacity - remaining[0])] + [
            (*free_space[:i], available - remaining[0], *free_space[i + 1 :])
            for i, available in enumerate(free_space)
            if available >= remaining[0]
        ]
        return min(
            search(remaining[1:], tuple(sorted(candidate))) for candidate in candidates
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return loads


def reduce_packing_problem(lengths, capacity):
    counts = np.bincount(lengths, minlength=capacity + 1)
    fixed_bins = [
        group for group, copies in extract_dominant_sets(counts) for _ in range(copies)
    ]
    return fixed_bins, np.repeat(np.arange(capacity + 1), counts).tolist()


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, fixed_bin_sizes = Random(1), set()
    for _ in range(1500):
        lengths = rng.choices(range(rng.choice([1, 6, 9]), 31), k=rng.randint(1, 9))
        fixed_bins, remaining = reduce_packing_problem(lengths, 40)
        assert sorted(
            remaining + [length for group in fixed_bins for length in group]
        ) == sorted(lengths)
        assert len(fixed_bins) + optimal_sequence_count(
            remaining, 40
        ) == optimal_sequence_count(lengths, 40)
        fixed_bin_sizes.update(map(len, fixed_bins))
    assert fixed_bin_sizes == {1, 2, 3}


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 25), min_size=1))
def test_bulk_plan_matches_sequential_best_fit(histogram):
    loads, placed_counts = defaultdict(int), Counter()
    for run in plan_packing(histogram, 60):
        placed_counts[run.length] += run.pieces
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert loads[sequence_id] == run.offset
            loads[sequence_id] += run.per_sequence * run.length
    fixed_bins, remaining = reduce_packing_problem(
        list(Counter(histogram).elements()), 60
    )
    assert placed_counts == histogram and sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == sorted(
        [*map(sum, fixed_bins), *best_fit_loads(remaining, 60)]
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 513)}
    assert len(plan_packing(histogram, 512)) < 5000


def test_run_index_bounds_join_fanout_for_skewed_lengths():
    histogram = dict.fromkeys(range(300, 500), 10**6) | {3: 10**10}
    runs = plan_packing(histogram, 512)
    assert sum(run.length == 3 for run in runs) > 150
    index = index_runs(runs)
    assert len(index) <= 2 * len(runs)
    assert sum(index["stride"].to_pylist()) <= 2 * sum(histogram.values())


def test_frequent_short_pieces_fill_remaining_capacity(spark):
    length_expr = "if(id < 60, 33 + id div 2, 2) AS length"
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed = pack(pieces, 64).collect()
    loads = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(row.doc_id for row in packed) == list(range(1000))
    assert sorted(loads.values()) == sorted(
        best_fit_loads([row.length for row in packed], 64)
    )


@pytest.mark.parametrize("length", [None, 0, 61])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 60"):
        plan_packing({length: 1}, 60)


def test_packs_all_pieces_of_edge_case_documents_without_gaps(spark):
    pieces = materialize(
        split_into_pieces(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), TRAINING_TOKENIZER, 64, 1
        )
    )
    packed = materialize(
        pack(pieces.withColumns({"offset": F.lit(-1), "key": F.lit("x")}), 64)
    )
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_ids = library_ids(TRAINING_TOKENIZER, text) + [1]
        for piece, start in enumerate(range(0, len(token_ids), 64)):
            expected.append((doc_id, piece, start, token_ids[start : start + 64], "x"))
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "token_ids", "key"), expected
    )

    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            == row.token_ids
        )
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, sequences.values())) // 64 + 2
    placement_cols = ["doc_id", "piece", "sequence_id", "offset"]
    assert_same_rows(
        pack(pieces.repartition(5), 64).select(*placement_cols),
        packed.select(*placement_cols),
    )


def test_packing_empty_table_returns_no_rows(spark):
    assert (
        pack(
            split_into_pieces(
                create_documents_df(spark, []), TRAINING_TOKENIZER, 64, 1
            ),
            64,
        ).collect()
        == []
    )
