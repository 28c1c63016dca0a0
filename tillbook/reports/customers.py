"""Customer reports: cohort retention, RFM scoring, rolling activity and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import ratio, sum_if, sum_columns
from tillbook.functions.labels import normalize_label
from tillbook.functions.periods import month_index, truncate_to_month
from tillbook.operators.components import with_components
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_running_totals
from tillbook.session import materialize

NUM_RFM_GRADES = 5


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention and revenue for each monthly signup cohort by months since signup."""
    cohorts = customers.filter(
        "customer_id IS NOT NULL AND signup_date IS NOT NULL"
    ).select("customer_id", truncate_to_month("signup_date").alias("cohort_month"))
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_revenue = fact.groupBy("customer_id", "month").agg(
        *sum_columns("net_revenue")
    )
    activity = (
        lookup(monthly_revenue, cohorts, ["customer_id"], "inner")
        .withColumn(
            "months_since_signup", month_index("month") - month_index("cohort_month")
        )
        .filter("months_since_signup >= 0")
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count("*").alias("active_customers"), *sum_columns("net_revenue"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy(
        "months_since_signup"
    )
    cumulative_revenue = F.sum("net_revenue").over(cumulative_window)
    return lookup(activity, cohort_sizes, ["cohort_month"]).select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "net_revenue",
        ratio(cumulative_revenue, "cohort_size").alias(
            "cumulative_revenue_per_customer"
        ),
    )


def compute_rfm_metrics(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and net revenue per customer from orders before ``as_of``."""
    return (
        fact.filter(F.col("customer_id").isNotNull() & (F.col("order_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            *sum_columns("net_revenue"),
        )
    )


def rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5 by the share of customers ranked lower.

    Scores are monotonic in the metric, so the exact ranks of the distinct values reduce to a
    minimum threshold per score. These thresholds (at most 15) score all customers without a join.
    """
    rfm_metrics = materialize(rfm_metrics)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("net_revenue"),
    }
    metrics = {name: metric.cast("decimal(38,10)") for name, metric in metrics.items()}
    value_counts = (
        rfm_metrics.select(*[metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], None, "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    grade = F.expr(f"1 + {NUM_RFM_GRADES} * (buyers - count) DIV buyers_total").alias(
        "grade"
    )
    thresholds = (
        with_running_totals(
            value_counts, ["score"], ["merit"], {"buyers": F.col("count")}
        )
        .groupBy("score", grade)
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        grades = [
            F.when(metrics[name] >= t.least, t.grade)
            for t in thresholds
            if t.score == name
        ]
        return F.array_max(F.array(F.lit(1), *grades))

    return rfm_metrics.withColumns({name: compute_score(name) for name in metrics})


def rolling_activity(sales: DataFrame, days: int = 28) -> DataFrame:
    """Count distinct customers, new customers and orders per channel over the last ``days`` days.

    To avoid exploding each sale into every window, the counts are running sums of +1/-1 events.
    An id enters when it was not seen in the preceding window, and exits ``days`` days after an
    occurrence unless it recurs before then. Every window partition has at most one row per day.
    """
    daily_events = _build_window_events(sales, days).groupBy(
        "channel", "order_date", "kind"
    )
    entry_exit_expr = f"""
        stack(2, order_date, true, first, enters, order_date + {days}, false, -first, -leaves)
        AS (order_date, sold, first, change)
    """
    is_customer = F.col("kind") == "customer_id"
    is_order = F.col("kind") == "order_id"
    cumulative_window = Window.partitionBy("channel").orderBy("order_date")
    return (
        daily_events.agg(*sum_columns("first", "enters", "leaves"))
        .selectExpr("channel", "kind", entry_exit_expr)
        .groupBy("channel", "order_date")
        .agg(
            F.sum(sum_if(is_customer, "change"))
            .over(cumulative_window)
            .alias("active_customers"),
            F.sum(sum_if(is_customer, "first"))
            .over(cumulative_window)
            .alias("new_customers"),
            F.sum(sum_if(is_order, "change")).over(cumulative_window).alias("orders"),
            F.bool_or("sold").alias("sold"),
        )
        .filter("sold")
        .drop("sold")
    )


def _build_window_events(sales: DataFrame, days: int) -> DataFrame:
    """Flag each id's active days as first occurrence, window entry and/or last before exit."""
    ids = sales.unpivot(
        ["channel", "order_date"], ["customer_id", "order_id"], "kind", "id"
    )
    id_window = Window.partitionBy("channel", "kind", "id").orderBy("order_date")
    days_since_previous = F.datediff("order_date", F.lag("order_date").over(id_window))
    days_until_next = F.datediff(F.lead("order_date").over(id_window), "order_date")
    return ids.distinct().select(
        "channel",
        "order_date",
        F.when(F.col("id").isNotNull(), F.col("kind")).alias("kind"),
        days_since_previous.isNull().cast("int").alias("first"),
        F.when(days_since_previous < days, 0).otherwise(1).alias("enters"),
        F.when(days_until_next < days, 0).otherwise(1).alias("leaves"),
    )


def link_accounts(
    raw_customers: DataFrame, max_accounts_per_contact: int = 20
) -> DataFrame:
    """Assign each account a ``person_id`` via connected components of shared emails and cards.

    Values shared by more than ``max_accounts_per_contact`` accounts are ignored as placeholders.
    """
    accounts = raw_customers.filter("customer_id IS NOT NULL")
    contact_cols = [
        normalize_label(F.col(name)).alias(name) for name in ("email", "loyalty_card")
    ]
    contacts = (
        accounts.select("customer_id", *contact_cols)
        .unpivot("customer_id", None, "kind", "contact")
        .filter("contact <> ''")
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(F.col("holders").between(2, max_accounts_per_contact))
    )
    edges = lookup(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "customer_id", "first_holder"
    )
    components = with_components(
        accounts.select("customer_id").distinct(), "customer_id", edges
    )
    return components.toDF("customer_id", "person_id", "accounts")
