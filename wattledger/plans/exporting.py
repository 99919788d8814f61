"""Export serving views as CSV."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from wattledger.operators.views import DEFAULT_LAYOUT, LatestViews, Layout
from wattledger.plans.parallel import run_concurrently
from wattledger.sources.csv_files import write_export
from wattledger.sources.tables import TableReader

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Output folders of successful exports and exceptions of failed ones, keyed by view name."""

    folders: dict[str, str] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)

    def raise_failures(self) -> None:
        if self.failures:
            raise ExceptionGroup(
                f"could not export {', '.join(self.failures)}",
                list(self.failures.values()),
            )


def export_views(
    tables: TableReader,
    view_names: Iterable[str],
    folder: str,
    layout: Layout = DEFAULT_LAYOUT,
    sort: bool = False,
) -> ExportReport:
    """Export each view to ``<folder>/<view name>``. A failed export does not stop the others.

    With ``sort``, rows are ordered by delivery time across files, at the cost of an extra shuffle.
    """
    views = LatestViews(tables, layout)
    report = ExportReport()

    def export_view(name: str) -> None:
        try:
            df = (
                views.named(name).orderBy("delivery_start", "market")
                if sort
                else views.named(name)
            )
            report.folders[name] = write_export(df, folder, layout.table(name))
        except Exception as error:
            _log.exception("could not export %s", name)
            report.failures[name] = error

    run_concurrently(tables.spark, export_view, dict.fromkeys(view_names))
    return report
