"""Find unknown labels and orphan ids, and suggest corrections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import feeds
from tillbook.audits.profiles import value_counts
from tillbook.feeds import CUSTOMERS, PRODUCTS, RETURNS, SALES, Feed
from tillbook.functions.arithmetic import coalesce_zero
from tillbook.functions.labels import normalize_label, normalize_id
from tillbook.operators.joins import lookup, semi_join, anti_join, union_by_name
from tillbook.operators.spelling import find_nearest_spellings
from tillbook.session import materialize

MAX_EDIT_DISTANCE = 2
KNOWN_LABELS = {
    SALES: {"channel": [*feeds.CHANNELS, *feeds.CHANNELS.values()]},
    CUSTOMERS: {"customer_segment": [*feeds.SEGMENTS], "region": [*feeds.REGIONS]},
    PRODUCTS: {"product_category": [*feeds.CATEGORIES], "active_flag": [*feeds.FLAGS]},
}
# (child, parent) feed pairs, where the child references the parent's key.
FOREIGN_KEY_RELATIONS = ((SALES, PRODUCTS), (SALES, CUSTOMERS), (RETURNS, SALES))


def find_unknown_labels(
    raw_feeds: Mapping[Feed, DataFrame], raw_targets: DataFrame
) -> DataFrame:
    """Find labels missing from the label mappings and suggest the closest known label.

    Channels in the targets feed also count as known. Flags get no suggestion: they are so short
    that yes and no values are always within the maximum edit distance of each other.
    """
    labels_by_column = {
        name: labels
        for feed in raw_feeds
        for name, labels in KNOWN_LABELS[feed].items()
    }
    mapped_labels = (
        raw_targets.sparkSession.range(1, numPartitions=1)
        .select(
            *[F.lit(labels).alias(name) for name, labels in labels_by_column.items()]
        )
        .unpivot([], None, "column_name", "labels")
        .select("column_name", F.explode("labels").alias("word"))
    )
    target_channels = raw_targets.filter("channel IS NOT NULL").select(
        F.lit("channel").alias("column_name"),
        normalize_label(F.col("channel")).alias("word"),
    )
    known_labels = mapped_labels.unionByName(target_channels).distinct()

    counts = union_by_name(
        value_counts(df, list(KNOWN_LABELS[feed])) for feed, df in raw_feeds.items()
    )
    observed_labels = counts.filter("raw_value IS NOT NULL").withColumn(
        "word", normalize_label(F.col("raw_value"))
    )
    unknown_labels = materialize(
        anti_join(observed_labels, known_labels, ["column_name", "word"])
    )
    nearest_matches = find_nearest_spellings(
        unknown_labels.filter("column_name <> 'active_flag'"),
        known_labels.withColumnRenamed("word", "known_word"),
        by=["column_name"],
        max_edits=MAX_EDIT_DISTANCE,
    )
    return lookup(unknown_labels, nearest_matches, ["column_name", "word"]).selectExpr(
        "column_name", "raw_value", "row_count", "known_word AS suggestion"
    )


def find_orphan_ids(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find orphan foreign keys and suggest parent ids differing only in case, padding or zeros."""
    ids = union_by_name(
        raw_feeds[feed].select(
            F.lit(f"{child.name}.{parent.key}").alias("relation"),
            F.col(parent.key).alias("id"),
            F.lit(feed is parent).alias("is_parent"),
        )
        for child, parent in FOREIGN_KEY_RELATIONS
        for feed in (child, parent)
    ).filter("id IS NOT NULL")
    normalized_id = normalize_id(F.col("id"))
    orphans = materialize(
        ids.groupBy("relation", "id")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter("NOT has_parent")
        .withColumn("loose", normalized_id)
    )
    join_keys = ["relation", "loose"]
    candidate_parents = (
        semi_join(
            ids.filter("is_parent").withColumn("loose", normalized_id),
            orphans,
            join_keys,
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("candidates"), F.min("id").alias("candidate"))
    )
    return lookup(orphans, candidate_parents, join_keys).select(
        "relation",
        F.col("id").alias("orphan_id"),
        "row_count",
        coalesce_zero("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggested_id"),
    )
