"""Result table definitions: how each table is built, audited before publishing and exported as CSV.

A ``ComputedTable`` is built from the source data and a ``DerivedTable`` from a published table. A chain is one
``ComputedTable`` followed by any number of ``DerivedTable`` instances.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.audit import (
    audit_table,
    control_totals,
    require,
    require_columns,
    have_same_rows,
)
from tillwright.operators.concurrency import run_concurrently
from tillwright.operators.leaderboards import tie_break_order
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.staging import working_tables
from tillwright.plans.ledgers import BUSINESS, Ledger, get_measure_names, totals
from tillwright.plans.resuming import RunInputs, SubtotalsFn, stamp
from tillwright.reporting import log
from tillwright.sources.datasets import Dataset
from tillwright.sources.tables import Source
from tillwright.sources.warehouse import Transaction, Snapshot, Warehouse


@dataclass(frozen=True, kw_only=True)
class ResultTable:
    """A published table with one row per key."""

    name: str
    keys: Sequence[str]
    # Extra arguments for the function that builds the table. Changing them triggers a rebuild.
    parameters: tuple = ()
    # Setting either field enables the audit: the measures in ``adds_up`` must reconcile with the input, keys must
    # be unique, and no row may match ``forbidden``, which maps each violation to the SQL condition that detects it.
    adds_up: Sequence[Ledger] = ()
    forbidden: Mapping[str, str] = field(default_factory=dict)
    # The CSV is sorted by these columns in descending order, then by the keys.
    highest_first: Sequence[str] = ()
    # Whether the rows are already in that order and cheap to recompute, so the CSV export can skip the sort.
    is_made_in_order: bool = False
    wants_csv: bool = False
    reads_csv_back: bool = False

    def with_csv(self) -> "ResultTable":
        """Return a copy that is also exported as ``<name>_csv``. Once exported, the CSV is refreshed on every rebuild."""
        return replace(self, wants_csv=True)

    def _refresh(
        self,
        warehouse: Warehouse,
        fingerprint: str | None,
        build: Callable[[Transaction], DataFrame],
    ) -> None:
        csv_name, built_df = f"{self.name}_csv", None
        with warehouse.change(fingerprint) as transaction:
            if transaction.is_made_from(fingerprint, self.name):
                log.info("Up to date: %s", self.name)
            else:
                built_df = build(transaction)
            if (
                self.wants_csv or csv_name in transaction
            ) and not transaction.is_made_from(fingerprint, csv_name):
                self._export(
                    transaction, csv_name, built_df if self.is_made_in_order else None
                )

    def _write(
        self, transaction: Transaction, df: DataFrame, control_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        written_df = transaction.replace(self.name, df)
        if self.adds_up or self.forbidden:
            violation_conditions = {
                violation: F.expr(condition)
                for violation, condition in self.forbidden.items()
            }
            row_count = audit_table(
                self.name, written_df, self.keys, control_dfs, violation_conditions
            )
            log.info("%s: %d rows passed their checks", self.name, row_count)
        return df

    def _export(
        self, transaction: Transaction, csv_name: str, presorted_df: DataFrame | None
    ) -> None:
        df = transaction.read(self.name)
        sort_order = [*map(F.desc, self.highest_first), *tie_break_order(self.keys)]
        transaction.replace_csv(
            csv_name, presorted_df or (df.orderBy(*sort_order) if sort_order else df)
        )
        if self.reads_csv_back:
            require(
                have_same_rows(transaction.read(csv_name), df),
                f"{csv_name} does not read back as it was written",
            )
        log.info("%s: CSV in %s", self.name, *transaction.paths(csv_name))


@dataclass(frozen=True, kw_only=True)
class ComputedTable(ResultTable):
    """A table built by ``compute(spark, source, *parameters)``, which reads only the datasets in ``reads``."""

    compute: Callable[..., DataFrame]
    reads: Sequence[Dataset]
    # If several tables in a run use the same subtotals, ``compute`` gets a materialized copy from its ``RunInputs``.
    starts_from: SubtotalsFn | None = None

    def made_from(self, inputs: RunInputs) -> str | None:
        return inputs.stamp(self.reads, *self.parameters)

    def publish(
        self,
        warehouse: Warehouse,
        inputs: RunInputs,
        shared_totals: Mapping[Ledger, DataFrame],
    ) -> None:
        spark = warehouse.spark

        def build(transaction: Transaction) -> DataFrame:
            # Observing metrics during the main scan would be cheaper, but they double-count when a lost stage is retried.
            control_dfs = [
                shared_totals.get(ledger) or totals(spark, inputs, BUSINESS, ledger)
                for ledger in self.adds_up
            ]
            return self._write(
                transaction, self.compute(spark, inputs, *self.parameters), control_dfs
            )

        self._refresh(warehouse, self.made_from(inputs), build)


@dataclass(frozen=True, kw_only=True)
class DerivedTable(ResultTable):
    """A table built by ``derive(df, *parameters)`` from a published table that has the required columns.

    If it has measures, it must have one row per input row, so the audit also covers the input's keys.
    """

    derive: Callable[..., DataFrame]
    reads: str
    needs: Sequence[str] = ()

    def publish(self, warehouse: Warehouse) -> None:
        snapshot = warehouse.snapshot()

        def build(transaction: Transaction) -> DataFrame:
            input_df = snapshot.read(self.reads)
            measures = get_measure_names(self.adds_up)
            require_columns(
                self.reads, input_df.columns, sorted({*self.needs, *measures})
            )
            control_dfs = [control_totals(input_df, measures)] if measures else []
            return self._write(
                transaction, self.derive(input_df, *self.parameters), control_dfs
            )

        self._refresh(
            warehouse, stamp(snapshot.paths(self.reads), self.parameters), build
        )


def publish(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    *chain: ResultTable,
) -> DataFrame:
    """Refresh the tables of a chain in order and return the last one."""
    return publish_together(spark, source, warehouse, [chain]).read(chain[-1].name)


def publish_together(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    chains: Sequence[Sequence[ResultTable]],
) -> Snapshot:
    """Refresh several chains concurrently and return the resulting warehouse snapshot."""
    warehouse = warehouse or Warehouse(spark)
    inputs = RunInputs(warehouse, source)
    initial_snapshot = warehouse.snapshot()
    stale_tables = [
        root
        for root, *_ in chains
        if not initial_snapshot.is_made_from(root.made_from(inputs), root.name)
    ]
    shared_totals = _compute_shared_totals(spark, inputs, stale_tables)

    def publish_chain(chain: Sequence[ResultTable]) -> None:
        root, *derived_tables = chain
        root.publish(warehouse, inputs, shared_totals)
        for table in derived_tables:
            table.publish(warehouse)

    with _cache_shared_subtotals(spark, inputs, stale_tables):
        run_concurrently(spark, publish_chain, chains)
    return warehouse.snapshot()


@contextmanager
def _cache_shared_subtotals(
    spark: SparkSession, inputs: RunInputs, tables: Iterable[ComputedTable]
) -> Iterator[None]:
    """Materialize subtotals shared by several tables for the duration of the block, so the facts are shuffled only once."""
    usage_counts = Counter(table.starts_from for table in tables if table.starts_from)
    shared_fns = [
        subtotals_fn for subtotals_fn, count in usage_counts.items() if count > 1
    ]
    with working_tables(spark) if shared_fns else nullcontext() as materialize:
        inputs.subtotals = {
            subtotals_fn: materialize(subtotals_fn(spark, inputs))
            for subtotals_fn in shared_fns
        }
        yield


def _compute_shared_totals(
    spark: SparkSession, source: Source, tables: Iterable[ResultTable]
) -> dict[Ledger, DataFrame]:
    """Compute the source control totals shared by several tables once, for reuse across their audits."""
    usage_counts = Counter(ledger for table in tables for ledger in table.adds_up)
    shared_ledgers = [ledger for ledger, count in usage_counts.items() if count > 1]
    return dict(
        zip(
            shared_ledgers,
            run_concurrently(
                spark,
                lambda ledger: checkpoint_reliably(
                    totals(spark, source, BUSINESS, ledger)
                ),
                shared_ledgers,
            ),
        )
    )
