"""Incremental updates to tables of running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counts import sums
from rollcall.sources.stores import Table


def add_to_totals(table: Table, deltas: DataFrame, batch_id: str) -> None:
    """Add a batch's deltas, which may be negative, to a journaled table's counters exactly once.

    Only rows for the affected keys are merged and upserted. Rows whose counters all sum to zero
    are deleted.
    """
    keys = table.layout.keys
    counter_columns = [name for name in table.layout.columns if name not in keys]
    existing = table.read(without=batch_id, matching=deltas.select(*keys).distinct())
    totals = deltas.unionByName(existing).groupBy(*keys).agg(*sums(*counter_columns))
    table.upsert(totals, batch_id, remove=F.greatest(*map(F.abs, counter_columns)) == 0)
