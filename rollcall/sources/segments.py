"""Atomic, idempotent writes to a folder of immutable segments.

Spark delivers micro-batches at least once, and a job may fail mid-write. Each write is therefore
staged in a hidden folder, then committed by renaming it to a numbered segment. Its label is the
idempotency key. Readers never see partial writes, no label is committed twice, and nothing is
overwritten. An index of empty folders, keyed by number and by label, lets writers look up labels
and the next segment number without listing every segment.

The file system must support atomic folder renames. Concurrent appends are allowed and may produce
segments with the same number; all other writes require exclusive access to the folder.
"""

import re
import uuid
from bisect import bisect
from collections.abc import Callable, Iterator
from typing import NamedTuple

from rollcall.sources.folders import Folder

SEGMENT = "segment"
_DRAFTS = "_drafts"
_BY_NUMBER = "_numbers"
_BY_LABEL = "_labels"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.]+")


class Segment(NamedTuple):
    """A single write, which supersedes any earlier segments numbered ``first`` or higher."""

    number: int
    first: int
    label: str

    @property
    def version(self) -> str:
        """The partition column value. Later segments sort after earlier ones."""
        return f"{self.number:010d}-{self.first}-{self.label}"

    @property
    def name(self) -> str:
        return f"{SEGMENT}={self.version}"

    @classmethod
    def parse(cls, name: str) -> "Segment":
        number, first, label = name.removeprefix(f"{SEGMENT}=").split("-")
        return cls(int(number), int(first), label)


def new_label() -> str:
    return uuid.uuid4().hex[:16]


def batch_label(job_id: str, batch_id: int) -> str:
    return f"{job_id}.{batch_id}"


def is_batch_label(label: str) -> bool:
    return "." in label


def batch_number(label: str) -> int:
    return int(label.rpartition(".")[2])


class Segments:
    def __init__(self, folder: Folder):
        self.folder = folder

    def newest_first(self) -> Iterator[Segment]:
        return _list_segments(self.folder)

    def latest(self) -> Segment | None:
        numbers = range(self._last_number(), 0, -1)
        return next(
            (
                segment
                for n in numbers
                for segment in self._written(f"{_BY_NUMBER}/{n}")
            ),
            None,
        )

    def holds(self, label: str) -> bool:
        return any(self._written(f"{_BY_LABEL}/{label}.label"))

    def current(self, without: str | None = None) -> list[Segment]:
        """Return the non-superseded segments, newest first, ignoring the label ``without``."""
        active_segments: list[Segment] = []
        superseded_range = range(0)
        for segment in self.newest_first():
            if segment.number in superseded_range:
                if superseded_range.start == 1:
                    break
            elif segment.label != without:
                active_segments.append(segment)
                superseded_range = (
                    range(segment.first, segment.number) or superseded_range
                )
        return active_segments

    def upcoming(self, label: str) -> Segment:
        """Validate the label and return the segment for the next write."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '.', unlike {label!r}"
            )
        number = self._last_number() + 1
        return Segment(number, number, label)

    def add(self, segment: Segment, write_fn: Callable[[Folder], None]) -> None:
        """Stage a segment with ``write_fn`` and commit it, unless its label already exists."""
        if not self.holds(segment.label):
            staging_folder = self.folder / _DRAFTS / f"{segment.number}-{new_label()}"
            write_fn(staging_folder)
            self._index(segment)
            staging_folder.rename(self.folder / segment.name)

    def drafts_up_to(self, number: int) -> list[Folder]:
        """Return staging folders left by writes that failed before segment ``number`` committed."""
        names = (self.folder / _DRAFTS).names_descending("*")
        orphaned_names = (
            name for name in names if int(name.rpartition("-")[0] or 0) <= number
        )
        return [self.folder / _DRAFTS / name for name in orphaned_names]

    def _index(self, segment: Segment) -> None:
        for entry in (
            f"{_BY_LABEL}/{segment.label}.label",
            f"{_BY_NUMBER}/{segment.number}",
        ):
            (self.folder / f"{entry}/_{segment.name}").create()

    def _written(self, entry: str) -> Iterator[Segment]:
        """Return the committed segments for an index entry.

        Entries are created before the commit, so they may reference segments that do not exist.
        """
        indexed_segments = _list_segments(self.folder / entry, prefix="_")
        return (
            segment
            for segment in indexed_segments
            if (self.folder / segment.name).exists()
        )

    def _last_number(self) -> int:
        def is_unused(number: int) -> bool:
            return not (self.folder / f"{_BY_NUMBER}/{number}").exists()

        if is_unused(1):
            self._rebuild_index()
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _rebuild_index(self) -> None:
        """Rebuild the index for a folder written without one, or copied without empty folders."""
        for segment in self.newest_first():
            self._index(segment)
            for number in reversed(range(segment.first, segment.number)):
                (self.folder / f"{_BY_NUMBER}/{number}").create()


def _list_segments(folder: Folder, prefix: str = "") -> Iterator[Segment]:
    names = folder.names_descending(f"{prefix}{SEGMENT}=*")
    return (Segment.parse(name.removeprefix(prefix)) for name in names)
