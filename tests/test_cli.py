"""CLI tests that run in the shared test Spark session."""

from pathlib import Path

import pytest

from tests.made_up_feeds import DEFAULT_VALUES, make_row, write_extracts
from tillbook.cli import main
from tillbook.feeds import FEEDS, SALES
from tillbook.registry import JOBS


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw_dir(tmp_path):
    for feed in FEEDS:
        feed_dir = tmp_path / "raw" / feed.name
        feed_dir.mkdir(parents=True)
        lines = (feed.columns, [value or "" for value in DEFAULT_VALUES[feed]])
        (feed_dir / "first.csv").write_text("\n".join(map(",".join, lines)))
    return tmp_path / "raw"


def test_layer_builds_merge_and_report_end_to_end(spark, command, raw_dir, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "tables")
    assert "bronze.sales" in command("bronze", raw_dir, *warehouse_args)
    assert "rows_rejected" in command("silver", *warehouse_args)
    assert "2025-01-01|online" in command("gold", "--by-month", *warehouse_args)

    delivery_dir = write_extracts(
        tmp_path / "delivery", {SALES: [make_row(SALES, order_line_id="L2")]}
    )
    command("merge", "gold.fact_sales", delivery_dir, *warehouse_args)
    output = tmp_path / "scores"
    as_of_args = ("--set", "as_of=2025-01-15")
    command(
        "run",
        "customer_rfm_scores",
        tmp_path / "tables",
        *as_of_args,
        "--output",
        output,
    )
    scores = spark.read.parquet(str(output)).first()
    assert (scores.recency_days, scores.net_revenue) == (10, 30)
    rewritten_tables = {
        Path(line).parts[-3:-1]
        for line in command("superseded", *warehouse_args).splitlines()
    }
    assert rewritten_tables == {
        *[("silver", name) for name in ("sales", "products", "returns")],
        *[("gold", name) for name in ("fact_sales", "monthly_channel_performance")],
    }
    assert "From one finished refresh: no" in command("tables", *warehouse_args)


def test_merges_csv_delivery_via_staging_warehouse(spark, command, raw_dir, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "tables", "--schema-prefix", "merged_")
    command(
        "bronze",
        raw_dir,
        "--warehouse",
        tmp_path / "staging",
        "--schema-prefix",
        "staging_",
    )
    command("merge", "current.customers", tmp_path / "staging", *warehouse_args)
    assert spark.table("merged_current.customers").first().region == "West"


def test_strict_refresh_reports_unparseable_number(command, raw_dir, tmp_path):
    (raw_dir / "returns" / "second.csv").write_text("refund_amount\n12 EUR")
    with pytest.raises(SystemExit, match="refund_amount='12 EUR'"):
        command("refresh", raw_dir, "--strict", "--warehouse", tmp_path / "tables")


def test_missing_table_error_includes_table_name(command, tmp_path):
    with pytest.raises(SystemExit, match="silver.sales has not been written"):
        command("gold", "--warehouse", tmp_path)


def test_missing_directory_error_includes_path(command, tmp_path):
    with pytest.raises(SystemExit, match="mistyped"):
        command("run", "top_products", tmp_path / "mistyped")


@pytest.mark.parametrize(
    ("setting", "hint"), [("day=1", "as_of"), ("as_of=soon", "YYYY-MM-DD")]
)
def test_invalid_job_option_error_includes_hint(command, tmp_path, setting, hint):
    with pytest.raises(SystemExit, match=hint):
        command("run", "customer_rfm_scores", tmp_path, "--set", setting)


def test_every_job_is_listed_and_documented(command):
    listing = command("jobs")
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in job_docs
    ] == []
