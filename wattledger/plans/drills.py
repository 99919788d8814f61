"""Fault injection for recovery drills: interrupt a job to verify that the next run recovers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.sources.tables import Table
from wattledger.sources.warehouse import Warehouse


class _SimulatedCrash(Exception):
    pass


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, stop_at: Table):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._stop_at = stop_at

    def _write(
        self, table: Table, rows: DataFrame, mode: str, label: str = "", tasks: int = 1
    ) -> None:
        if table.name == self._stop_at.name:
            raise _SimulatedCrash
        super()._write(table, rows, mode, label, tasks)


def simulate_crash_before_write(
    table: Table, job: Callable[[Warehouse], object], warehouse: Warehouse
) -> bool:
    """Run a job and simulate a crash just before it writes ``table``. Return whether the crash was triggered."""
    try:
        job(_CrashingWarehouse(warehouse, table))
    except _SimulatedCrash:
        return True
    return False
