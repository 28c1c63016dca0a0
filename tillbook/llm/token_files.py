"""Read and write compressed token files with random access to individual documents.

A folder contains ``part-NNNNNNN.tokens.zst`` files in the Zstandard seekable format, whose names
sort in document order. Each document is one frame of little-endian unsigned token ids. The
documents are followed by a JSON metadata frame with ``id_bytes`` (2 or 4) and ``doc_ids``, and then
the seek table. ``zstd -d`` therefore decompresses a file to a raw stream of token ids.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    lengths_to_offsets,
    iter_text_batches,
)
from tillbook.llm.seekable import SeekableReader, SeekableWriter
from tillbook.llm.texts import select_id_and_text
from tillbook.llm.tokenization import IdFormat, load_encoder
from tillbook.llm.workers import (
    list_files,
    create_output_folder,
    open_file,
    publish_file,
)
from tillbook.operators.ordered import with_running_totals
from tillbook.session import materialize
from tillbook.sources.filesystem import HadoopPath

_SUFFIX = ".tokens.zst"
_SUCCESS_MARKER = "_SUCCESS"
_BOUNDARY_CHARS = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    files: int | None = None,
    level: int = 3,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` to a new folder, sorted by ``doc_id``.

    Each task encodes and streams one ``doc_id`` range; ``files`` defaults to the number of input
    partitions. Returns each file's ``path``, ``n_docs`` and ``n_tokens``. A null or empty text is
    stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all kept,
    ordered by text. Empty input produces a folder with a success marker and no token files.
    """
    spark = docs.sparkSession
    rows = select_id_and_text(docs)
    output_dir = create_output_folder(spark, folder)
    encoder = spark.sparkContext.broadcast(load_encoder(tokenizer))
    id_bytes = 2 if max(encoder.value.id_limit - 1, end_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/part-{TaskContext.get().partitionId():07d}{_SUFFIX}"
        doc_ids, n_tokens = [], 0
        with publish_file(path) as stream:
            writer = SeekableWriter(stream, level)
            for batch_doc_ids, texts in iter_text_batches(
                chain([first_batch], batches)
            ):
                token_ids, token_offsets = encoder.value.ids(texts, end_id)
                stored_ids = token_ids.astype(f"<u{id_bytes}")
                for start, end in pairwise(token_offsets.tolist()):
                    writer.add_frame(stored_ids[start:end].tobytes())
                doc_ids += batch_doc_ids.to_pylist()
                n_tokens += len(token_ids)
            writer.add_note(
                json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode()
            )
            writer.finish()
        yield [path], [len(doc_ids)], [n_tokens]

    # Text prefixes sort like the full texts, so they can split a skewed id across several files.
    range_keys = "doc_id", F.substring("text", 1, _BOUNDARY_CHARS)
    partitioned = rows.repartitionByRange(
        files or max(rows.rdd.getNumPartitions(), 1), *range_keys
    )
    sorted_rows = partitioned.sortWithinPartitions("doc_id", "text")
    schema = "path string, n_docs long, n_tokens long"
    manifest = materialize(map_partitions(sorted_rows, write_partition, schema))
    (HadoopPath(spark, output_dir) / _SUCCESS_MARKER).write_text("")
    return manifest


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    form: IdFormat = IdFormat.LIST,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset across the whole folder, computed from the seek tables
    alone. Only requested frames are read and decompressed. A checksum mismatch or an incompletely
    written folder raises an error. Unknown ids are ignored.
    """
    if not (HadoopPath(spark, folder) / _SUCCESS_MARKER).exists():
        raise FileNotFoundError(
            f"{folder} is not a completely written folder of token files."
        )
    requested_ids = spark.sparkContext.broadcast(
        None if doc_ids is None else frozenset(doc_ids)
    )

    def count_file_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                yield [path], TokenFile(file, path).starts[-1:]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(row["path"]) as file:
                token_file = TokenFile(file, row["path"])
                for batch_doc_ids, starts, token_ids in token_file.batches(
                    requested_ids.value, form
                ):
                    yield batch_doc_ids, row["start"] + starts, token_ids

    files = list_files(spark, folder, f"*{_SUFFIX}")
    token_counts = materialize(
        map_partitions(files, count_file_tokens, "path string, n_tokens long")
    )
    running_totals = with_running_totals(
        token_counts, [], ["path"], {"end": F.col("n_tokens")}
    )
    file_offsets = running_totals.select(
        "path", (F.col("end") - F.col("n_tokens")).alias("start")
    )
    partitioned = file_offsets.repartition(max(token_counts.count(), 1))
    return map_partitions(
        partitioned, read_partition, f"doc_id long, start long, token_ids {form.value}"
    )


class TokenFile:
    """Reader for a single token file, usable from a Spark task or a training data loader."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._frames = SeekableReader(file, name)
        metadata = json.loads(self._frames.note(len(self._frames.sizes) - 1))
        self._id_type = np.dtype(f"<u{metadata['id_bytes']}")
        self.doc_ids: list[int | None] = metadata["doc_ids"]
        self.starts = lengths_to_offsets(
            self._frames.sizes[:-1] // self._id_type.itemsize
        )

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return np.frombuffer(
            self._frames.frame(range(len(self.doc_ids))[index]), self._id_type
        )

    def batches(
        self, requested_ids: Collection[int] | None, form: IdFormat
    ) -> Iterator[Columns]:
        """Yield doc ids, file-relative token offsets and token ids for the requested documents."""
        indices = np.flatnonzero(
            [
                requested_ids is None or doc_id in requested_ids
                for doc_id in self.doc_ids
            ]
        )
        lengths = np.diff(self.starts)
        batch_numbers = 4 * np.cumsum(lengths[indices]) // BATCH_BYTES
        for batch in filter(
            len, np.split(indices, np.flatnonzero(np.diff(batch_numbers)) + 1)
        ):
            token_ids = np.concatenate([self[index] for index in batch])
            doc_ids = [self.doc_ids[index] for index in batch]
            yield doc_ids, self.starts[batch], form.column(
                token_ids, lengths_to_offsets(lengths[batch])
            )
