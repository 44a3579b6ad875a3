"""Test harness with a topic, store and checkpoint for running streaming jobs across restarts."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from rollcall.layouts import MESSAGES, RESPONSES, Layout
from rollcall.sources.folders import Folder
from rollcall.sources.segments import Segments
from rollcall.sources.stores import FolderStore
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.runner import Run, await_termination
from tests.builders import make_arrow_table
from tests.compare import collect_records


class Crash(Exception):
    """Raised to simulate a crash of the job's process."""


class StreamingHarness:
    def __init__(self, folder: Folder):
        self.landing = (folder / "landing").create()
        self.topic = FolderTopic((folder / "topic").create())
        self.store = FolderStore(folder / "store")
        self.run = Run(folder / "checkpoint", until_idle=True, state_partitions=2)
        self._files = count()

    def send(self, *messages: dict) -> None:
        self._drop(self.topic.folder, MESSAGES, messages)

    def land(self, *responses: dict) -> None:
        self._drop(self.landing, RESPONSES, responses)

    def work(self, job, *messages: dict) -> None:
        """Send the messages and run the job until all available input is processed."""
        if messages:
            self.send(*messages)
        await_termination(job(self.topic, self.store, self.run))

    def work_through_crashes(self, job, *messages: dict) -> int:
        """Like `work`, but crash and restart after each new write. Return the crash count."""
        original_add = Segments.add

        def add_then_crash(segments, segment, write):
            is_new = not segments.holds(segment.label)
            original_add(segments, segment, write)
            if is_new:
                raise Crash

        if messages:
            self.send(*messages)
        with patch.object(Segments, "add", add_then_crash):
            for crash_count in range(10):
                try:
                    self.work(job)
                    return crash_count
                except StreamingQueryException as error:
                    assert "Crash" in str(error)
        raise AssertionError("the job keeps writing anew")

    def rows(self, layout: Layout, *columns: str) -> list[tuple]:
        records = collect_records(self.store.table(layout).read().selectExpr(*columns))
        return sorted((tuple(row.values()) for row in records), key=_nulls_first_key)

    def _drop(self, folder: Folder, layout: Layout, rows) -> None:
        path = Path(folder.path) / f"{next(self._files)}.parquet"
        pq.write_table(make_arrow_table(layout, list(rows)), path)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
