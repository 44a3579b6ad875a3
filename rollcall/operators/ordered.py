"""Window functions over groups that may be too large for one task.

Large groups are range-partitioned into ordered slices. The window function runs within each slice,
and one summary row per slice is used to carry over the contribution of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.operators.skew import HotKeys, get_split_count
from rollcall.session import get_shuffle_partitions
from rollcall.workspace import materialize

_SLICE = "__slice"
_CARRY = "__carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window functions. Group keys must be non-null and the ordering must have no ties.

    Each window method adds one column; `rows` returns the resulting DataFrame.
    """

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Range-partition hot groups into slices of similar size, leaving other groups unsplit."""
        hot_keys = HotKeys.find(df, partition_by, row_count)
        if not hot_keys:
            return cls(partition_by, order_by, df, None)
        # Range boundaries can change between evaluations, so materialize the slices.
        partitioned = df.where(hot_keys.is_hot()).repartitionByRange(
            get_split_count(df), *partition_by, *order_by
        )
        sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        return cls(partition_by, order_by, df.where(~hot_keys.is_hot()), sliced)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def previous(self, output_col: str, *columns: Column | str) -> "OrderedGroups":
        """Add a struct of ``columns`` from the previous row (lag); null for a group's first row."""
        value = F.struct(*columns)
        return self._add(
            output_col,
            inside=lambda window: F.lag(value).over(window),
            summary=F.max_by(value, F.struct(*self.order)),
            across=lambda window: F.lag(_CARRY).over(window),
            combine=F.coalesce,
        )

    def following(self, output_col: str, *columns: Column | str) -> "OrderedGroups":
        """Add a struct of ``columns`` from the next row (lead); null for a group's last row."""
        value = F.struct(*columns)
        return self._add(
            output_col,
            inside=lambda window: F.lead(value).over(window),
            summary=F.min_by(value, F.struct(*self.order)),
            across=lambda window: F.lead(_CARRY).over(window),
            combine=F.coalesce,
        )

    def running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum through the current row. ``value`` must be non-null."""
        return self._running(
            output_col,
            value,
            F.sum,
            lambda local, carry: local + F.nvl(carry, F.lit(0)),
        )

    def running_max(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative maximum through the current row, ignoring nulls."""
        return self._running(output_col, value, F.max, F.greatest)

    def size(self, output_col: str) -> "OrderedGroups":
        """Add the group's row count."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return self._add(
            output_col,
            inside=lambda window: F.count("*").over(
                window.rowsBetween(*unbounded_frame)
            ),
            summary=F.count("*"),
            across=lambda window: F.sum(_CARRY).over(
                window.rowsBetween(*unbounded_frame)
            ),
            combine=lambda local, carry: carry,
        )

    def _running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        frame_start = Window.unboundedPreceding
        return self._add(
            output_col,
            inside=lambda window: aggregate(value).over(
                window.rowsBetween(frame_start, 0)
            ),
            summary=aggregate(value),
            across=lambda window: aggregate(_CARRY).over(
                window.rowsBetween(frame_start, -1)
            ),
            combine=combine,
        )

    def _add(
        self,
        output_col: str,
        inside: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        group_window = Window.partitionBy(*self.group)
        unsliced = self.whole.withColumn(
            output_col, inside(group_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)
        slice_keys = [*self.group, _SLICE]
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias(_CARRY))
        carry_values = summaries.withColumn(
            _CARRY, across(group_window.orderBy(_SLICE))
        )
        # Repartition explicitly: similar rows compress so well that AQE would coalesce the slices.
        sliced = (
            self.sliced.repartition(
                get_shuffle_partitions(unsliced.sparkSession), *slice_keys
            )
            .withColumn(
                output_col, inside(Window.partitionBy(*slice_keys).orderBy(*self.order))
            )
            .join(carry_values, slice_keys, "left")
            .withColumn(output_col, combine(F.col(output_col), F.col(_CARRY)))
            .drop(_CARRY)
        )
        return replace(self, whole=unsliced, sliced=sliced)
