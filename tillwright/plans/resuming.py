"""Resume jobs by skipping steps whose outputs are up to date.

Each published table stores a stamp: a fingerprint of its inputs and parameters. A step whose stamp is unchanged
is skipped, so an interrupted job resumes after its last completed step and reruns are cheap.
"""

import hashlib
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwright import __version__
from tillwright.reporting import log
from tillwright.sources.datasets import Dataset
from tillwright.sources.tables import Folder, Source, open_source
from tillwright.sources.warehouse import Transaction, Warehouse

SubtotalsFn = Callable[[SparkSession, Source], DataFrame]


class RunInputs:
    """Per-run view of a source. Each dataset is opened once, so all steps and their audits read the same files."""

    def __init__(self, warehouse: Warehouse, source: Source):
        self.source = open_source(warehouse.spark, source)
        # Materialized subtotals shared by several tables in the run, keyed by the function that computes them.
        self.subtotals: dict[SubtotalsFn, DataFrame] = {}
        self._opened = cache(self._open)
        self._version = cache(self.source.input_version)
        self._has_later_runs = not warehouse.is_scratch
        self._opening = defaultdict(threading.Lock)

    def input_table(self, dataset: Dataset) -> DataFrame:
        # Capture the version before opening, so a file that arrives in between triggers a rebuild and is not missed.
        self.input_version(dataset)
        with self._opening[dataset.table]:
            return self._opened(dataset)[0]

    def record_count(self, dataset: Dataset) -> int:
        """Return the expected row count. For a CSV export, it comes from the raw text rather than the parser."""
        df = self.input_table(dataset)
        csv_record_count = self._opened(dataset)[1]
        return df.count() if csv_record_count is None else csv_record_count

    def input_version(self, dataset: Dataset) -> str | None:
        with self._opening[dataset.table]:
            return self._version(dataset) if self._has_later_runs else None

    def stamp(self, datasets: Sequence[Dataset], *parameters: object) -> str | None:
        """Return the stamp for a step that reads these datasets, or None if changes to them cannot be detected."""
        versions = [self.input_version(dataset) for dataset in datasets]
        return stamp(versions, parameters) if all(versions) else None

    def _open(self, dataset: Dataset) -> tuple[DataFrame, int | None]:
        export = (
            self.source.csv_export(dataset) if isinstance(self.source, Folder) else None
        )
        return (
            (export.rows(), export.structure.records)
            if export
            else (self.source.input_table(dataset), None)
        )


def stamp(*parts: object) -> str:
    """Return a SHA-256 fingerprint of the given inputs and parameters and the library version."""
    return hashlib.sha256(repr((__version__, parts)).encode()).hexdigest()


def publish_if_stale(
    warehouse: Warehouse,
    table_names: Sequence[str],
    input_stamp: str | None,
    build: Callable[[Transaction], object],
) -> None:
    """Publish everything ``build`` writes in one transaction, unless the named tables already have this stamp."""
    with warehouse.change(input_stamp) as transaction:
        if transaction.is_made_from(input_stamp, *table_names):
            log.info("Up to date: %s", ", ".join(table_names))
        else:
            build(transaction)
