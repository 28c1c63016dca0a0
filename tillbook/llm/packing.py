"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

The packing is planned for the whole corpus at once, from a histogram with at most one row per
possible length. Spark then numbers the pieces of each length and joins them to the plan.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillbook.llm.packing_plan import Run, plan_packing
from tillbook.llm.texts import select_id_and_text
from tillbook.llm.tokenization import IdFormat, load_encoder
from tillbook.operators.ordered import with_running_totals
from tillbook.session import materialize


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    eos_id: int,
    id_format: IdFormat = IdFormat.LIST,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it every ``capacity`` tokens.

    Each row has the ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its
    ``length`` and its ``token_ids``. A null or empty text yields one piece containing only the EOS
    token. Duplicate rows and rows with a null id each produce their own pieces.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        token_ids, token_offsets = encoder.value.ids(texts, eos_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // capacity))
        doc_idx = offsets_to_row_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        boundaries = np.append(
            token_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        return (
            doc_ids.take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(boundaries),
            id_format.column(token_ids, boundaries),
        )

    schema = (
        f"doc_id long, piece int, start long, length long, token_ids {id_format.value}"
    )
    return map_texts(select_id_and_text(docs), split_batch, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, without gaps or overflow.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns pass through, and the two output columns are overwritten if present. Equal-length pieces
    are assigned in document and piece order, so the result does not depend on partitioning.
    """
    keyed_df = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        )
    )
    lengths_df = keyed_df.select("key", "row.doc_id", "row.piece", "row.length")
    histogram = dict(lengths_df.groupBy("length").count().limit(capacity + 1).collect())
    runs_df = pieces.sparkSession.createDataFrame(
        index_runs(plan_packing(histogram, capacity))
    )

    numbered_df = with_running_totals(
        lengths_df, ["length"], ["doc_id", "piece", "key"], {"nth": F.lit(1)}
    )
    # The broadcast plan has at most a few times capacity ** 1.5 runs, regardless of corpus size.
    assignments_df = (
        numbered_df.join(
            F.broadcast(runs_df.select("length", "stride").distinct()), "length"
        )
        .selectExpr("key", "length", "nth", "(nth - 1) div stride AS part")
        .join(F.broadcast(runs_df), ["length", "part"])
        .withColumn("slot", F.col("nth") - F.col("pieces_before") - 1)
        .filter("slot >= 0 AND slot < sequences * per_sequence")
        .selectExpr(
            "key",
            "first_sequence + slot div per_sequence AS sequence_id",
            "offset + slot % per_sequence * length AS offset",
        )
    )
    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    return keyed_df.join(assignments_df, "key").select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    tail_expr = "slice(pieces.token_ids, 2, size(pieces))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            f"reduce({tail_expr}, pieces[0].token_ids, (ids, more) -> ids || more) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def index_runs(runs: list[Run]) -> pa.Table:
    """Bucket the runs for a range join, with one row per run and ``part`` that it overlaps.

    ``pieces_before`` counts the same-length pieces in earlier runs. A frequent length may have
    thousands of runs, so its pieces are split into as many buckets of ``stride`` pieces each. A
    piece is then compared with about two runs on average instead of all of them.
    """
    rows, runs_by_length = [], defaultdict(list)
    for run in runs:
        runs_by_length[run.length].append(run)
    for group in runs_by_length.values():
        offsets = lengths_to_offsets([run.pieces for run in group]).tolist()
        stride = -(-offsets[-1] // len(group))
        for run, pieces_before in zip(group, offsets):
            buckets = range(
                pieces_before // stride, (pieces_before + run.pieces - 1) // stride + 1
            )
            rows += [(*run, pieces_before, stride, bucket) for bucket in buckets]
    column_names = [*Run._fields, "pieces_before", "stride", "part"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
