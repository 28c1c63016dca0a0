"""From raw documents to packed training data: two quality filters, deduplication and packing."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import stages
from tillbook.llm.packing import assemble_sequences
from tillbook.llm.resumable import run_stages
from tillbook.session import build_session, materialize

STAGES = [
    ("quality_classifier", stages.keep_by_classifier),
    ("quality_rules", stages.keep_by_rules),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("best_fit_packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage,
    so losing an executor recomputes at most part of one stage.
    """
    docs = stages.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences for a corpus, resuming after the last completed stage."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("work_dir", help="keeps each stage's result for a later run")
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args(argv)
    results = run_stages(build_session(), STAGES, args.data_dir, args.work_dir)
    for name, df in results.items():
        print(f"{name:<20}{df.count():>16,} rows")
    assemble_sequences(results["best_fit_packing"]).write.parquet(args.output)


if __name__ == "__main__":
    main()
