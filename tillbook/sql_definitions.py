"""Reference implementations of each job in plain DuckDB SQL.

Each package keeps these queries in its ``sql`` directory. They favour clarity over speed and
share no code with the Spark jobs, so tests can compare the two independently. A query may
reference the tables in ``plans/sql/layers.sql`` and use these macros:

``$job(name)``
    The result of another job.
``$figures``
    The nine revenue, margin, order and return metrics for a group of fact rows.
``$quotient(a, b, scale)``
    ``a / b`` as a decimal rounded half-up, which DuckDB's native division does not support.
``$integer`` and ``$decimal``
    Regular expressions that match a valid number and capture it in a group.
``$fact_where(condition)``
    The fact table built from only the raw rows that meet a condition.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_LAYERS_SQL_PATH = _SQL_FILES.pop("layers")

INTEGER_PATTERN_SQL = r"'^[\s\v]*([+-]?\d+)[\s\v]*$'"
DECIMAL_PATTERN_SQL = r"'^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$'"

METRICS_SQL = """
    sum(net_revenue) AS net_revenue,
    sum(gross_profit) AS gross_profit,
    sum(net_revenue) FILTER (standard_unit_cost IS NOT NULL) AS revenue_with_known_cost,
    count(DISTINCT order_id) AS orders,
    sum(net_units)::BIGINT AS net_units,
    count(DISTINCT order_id) FILTER (returned_qty > 0) AS returned_orders,
    $quotient(sum(gross_profit), revenue_with_known_cost, 6) AS gross_margin,
    $quotient(sum(net_revenue), orders, 10) AS average_order_value,
    returned_orders / nullif(orders, 0) AS return_rate
"""

HALF_UP_QUOTIENT_SQL = """(
    sign({a}) * sign({b}) * (
        (2 * 1{zeros} * (abs({a}) * 100000000)::HUGEINT + (abs({b}) * 100000000)::HUGEINT)
        // nullif(2 * (abs({b}) * 100000000)::HUGEINT, 0)
    ) * {unit}
)::DECIMAL(38, {scale})"""

FILTERED_FACT_SQL = """(
    WITH
        early_sales AS (SELECT * FROM sales_raw WHERE {condition}),
        early_products AS (SELECT * FROM products_raw WHERE {condition}),
        early_returns AS (SELECT * FROM returns_raw WHERE {condition})
    SELECT * FROM (
        WITH
            sales_raw AS (SELECT * FROM early_sales),
            products_raw AS (SELECT * FROM early_products),
            returns_raw AS (SELECT * FROM early_returns)
        SELECT * FROM ({layers} SELECT * FROM fact_sales)
    )
)"""


def _read_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8").replace("$figures", METRICS_SQL)
    return template.replace("$integer", INTEGER_PATTERN_SQL).replace(
        "$decimal", DECIMAL_PATTERN_SQL
    )


def _render_quotient(match: re.Match) -> str:
    dividend, divisor = (f"{operand}::DECIMAL(38, 8)" for operand in match.group(1, 2))
    scale = int(match[3])
    unit = f"{10**-scale:.{scale}f}"
    return HALF_UP_QUOTIENT_SQL.format(
        a=dividend, b=divisor, zeros="0" * scale, unit=unit, scale=scale
    )


def _render_filtered_fact(match: re.Match) -> str:
    return FILTERED_FACT_SQL.format(
        condition=match[1], layers=_read_sql_template(_LAYERS_SQL_PATH)
    )


def _expand_macros(query: str) -> str:
    query = re.sub(
        r"\$job\((\w+)\)",
        lambda match: f"(\n{_expand_macros(_read_sql_template(_SQL_FILES[match[1]]))})",
        query,
    )
    query = re.sub(r"\$fact_where\((.+?)\)", _render_filtered_fact, query)
    return re.sub(r"\$quotient\(([^,]+), ([^,]+), (\d+)\)", _render_quotient, query)


def with_layer_ctes(query: str) -> str:
    """Expand macros and add the layer CTEs, so the query needs only the five ``*_raw`` tables."""
    return f"{_read_sql_template(_LAYERS_SQL_PATH)}SELECT * FROM (\n{_expand_macros(query)}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Return each job's self-contained query, keyed by job name."""
    return {
        name: with_layer_ctes(_read_sql_template(path))
        for name, path in _SQL_FILES.items()
    }
