"""Topic offset tracking. A position is the next offset to read from a partition."""

import time
from collections.abc import Callable
from functools import reduce
from itertools import groupby
from math import ceil
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.lookups import lookup_number
from rollcall.functions.times import MICROS
from rollcall.layouts import COMMITS
from rollcall.sources.folders import Folder
from rollcall.sources.stores import Store

Positions = dict[int, int]

# Positions are passed to the source as an option, so the partition count must be bounded.
MAX_PARTITIONS = 32_768
_MAX_SCAN_BOUNDS = 64
# One millisecond in microseconds, matching the document store's timestamp precision.
_CLOCK_TICK = 1_000


def end_positions(messages: DataFrame) -> Positions:
    """Return the offset after the last message in each partition."""
    return _collect_offsets(_next_offsets(messages))


def starting_positions(
    checkpoint: Folder, get_positions: Callable[[], Positions]
) -> Positions:
    """Return a job's starting offsets, checkpointed on the first run and reused on restart."""
    return dict(
        checkpoint.decide_once("start.json", lambda: [*get_positions().items()])
    )


def at_or_after(positions: Positions) -> Column:
    """Build a predicate matching unread messages. Partitions without a position are read in full.

    The lookup is exact. The range predicates before it can be pushed down to skip consumed data.
    """
    start_offset = lookup_number(positions, F.col("msg_partition"))
    predicates = (
        F.expr(
            f"msg_partition < {partitions[0]}L OR msg_partition > {partitions[-1]}L "
            f"OR msg_offset >= {min(map(positions.get, partitions))}L"
        )
        for partitions in _partition_ranges(positions)
    )
    return reduce(
        and_,
        [*predicates, F.coalesce(F.col("msg_offset") >= start_offset, F.lit(True))],
    )


def _partition_ranges(positions: Positions) -> list[list[int]]:
    """Group consecutive partitions into ranges for predicate pushdown.

    Full runs prune files that mix partitions; smaller chunks of those runs prune the other files.
    """
    groups = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    runs = [[partition for _, partition in run] for _, run in groups]
    step = ceil(2 * len(positions) / _MAX_SCAN_BOUNDS)
    chunks = [
        run[i : i + step]
        for run in runs
        if run[step:]
        for i in range(0, len(run), step)
    ]
    return sorted(runs + chunks, key=len, reverse=True)[:_MAX_SCAN_BOUNDS]


class CommitLog:
    """A consumer group's committed offsets, from ``history`` and the store's commits table."""

    def __init__(self, group: str, history: DataFrame, store: Store):
        self.group = group
        self.table = store.table(COMMITS)
        commits = history.unionByName(self.table.read()).where(
            F.col("consumer_group") == group
        )
        latest = F.max(
            F.struct(F.unix_micros("committed_at"), "commit_id", "next_offset")
        )
        latest_commits = _collect_offsets(commits.groupBy("msg_partition").agg(latest))
        self._clock = max((commit[0] for commit in latest_commits.values()), default=0)
        self._positions = {
            partition: commit.next_offset
            for partition, commit in latest_commits.items()
        }

    def positions(self) -> Positions:
        """Return each partition's latest committed offset, honoring rewinds as replay requests."""
        return dict(self._positions)

    def commit(self, batch_df: DataFrame, batch_id: str) -> None:
        """Commit the end offsets of a batch, which must include all messages that had arrived.

        Offsets never decrease, even if the batch holds only late messages with lower offsets.
        """
        end_offsets = end_positions(batch_df).items()
        new_positions = {
            p: end for p, end in end_offsets if end > self._positions.get(p, end - 1)
        }
        if not new_positions:
            return
        # Commit timestamps must be strictly increasing, even with clock skew between writers.
        self._clock = max(self._clock + _CLOCK_TICK, int(time.time()) * MICROS)
        offsets_table = pa.table(
            {
                "msg_partition": list(new_positions),
                "next_offset": list(new_positions.values()),
            }
        )
        commits = batch_df.sparkSession.createDataFrame(offsets_table).withColumns(
            {
                "commit_id": F.xxhash64(F.lit(batch_id), "msg_partition"),
                "consumer_group": F.lit(self.group),
                "committed_at": F.timestamp_micros(F.lit(self._clock)),
            }
        )
        self.table.append(commits.coalesce(1), batch_id)
        self._positions |= new_positions


def _next_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def _collect_offsets(offsets_df: DataFrame) -> dict:
    rows = offsets_df.take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"a topic may have at most {MAX_PARTITIONS} partitions")
    return {partition: offset for partition, offset in rows}
