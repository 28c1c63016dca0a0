"""Fault injection: simulate cluster failures after table writes and restart the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException

from tillbook.sources.warehouse import Warehouse


class Interrupted(Exception):
    pass


def run_with_interruptions(
    warehouse: Warehouse, job: Callable[[Warehouse], object]
) -> None:
    """Retry ``job`` until it completes, interrupting it after the first write to each table."""
    interrupted_tables = set()

    class FaultInjectingWarehouse(Warehouse):
        def _publish(self, table, manifest):
            super()._publish(table, manifest)
            if table not in interrupted_tables:
                interrupted_tables.add(table)
                raise Interrupted(table)

    while True:
        try:
            job(
                FaultInjectingWarehouse(
                    warehouse.spark, str(warehouse.root), warehouse.schema_prefix
                )
            )
            break
        except Interrupted:
            continue
        except StreamingQueryException as error:
            if Interrupted.__name__ not in str(error):
                raise
    assert interrupted_tables, "the job wrote nothing"
