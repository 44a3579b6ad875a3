"""Ingestion with a dead-letter table to tolerate user store outages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.layouts import Layout
from rollcall.operators.payloads import parse_messages
from rollcall.sources.folders import Folder
from rollcall.sources.stores import FolderTable, Store
from rollcall.sources.topics import Topic
from rollcall.streaming.ingest import USERS, as_documents
from rollcall.streaming.runner import Run, start_stateless

log = logging.getLogger(__name__)

DEAD_LETTERS = Layout(
    "dead_letters",
    USERS.columns | {"batch_id": "string", "error": "string"},
    USERS.keys,
)


def start_guarded_ingest(
    topic: Topic, store: Store, run: Run, dead_letters: Folder
) -> StreamingQuery:
    """Ingest messages, routing batches that fail to write to the dead-letter table.

    If the dead-letter write also fails, the job stops without data loss.
    """
    user_table = store.table(USERS)
    dead_letter_table = FolderTable(dead_letters, DEAD_LETTERS)

    def write_or_dead_letter(batch: DataFrame, batch_id: str) -> None:
        try:
            user_table.append(batch, batch_id)
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".split("\n\tat ")[0]
            log.error("batch %s goes to the dead letters: %s", batch_id, summary)
            failed = batch.withColumns(
                {"batch_id": F.lit(batch_id), "error": F.lit(summary)}
            )
            dead_letter_table.append(failed, batch_id)

    return start_stateless(
        as_documents(parse_messages(topic.stream())), write_or_dead_letter, run
    )


def replay_dead_letters(store: Store, dead_letters: Folder) -> None:
    """Replay dead-lettered batches into the user store.

    Each batch keeps its original ID, so one that was already fully or partially written is not
    duplicated. It is then marked as replayed so that later replays skip it.
    """
    user_table = store.table(USERS)
    dead_letter_table = FolderTable(dead_letters, DEAD_LETTERS)
    replay_markers = dead_letters / "_replayed"
    for segment in reversed(dead_letter_table.segments.current()):
        if not replay_markers.read_note(segment.label):
            user_table.append(
                as_documents(dead_letter_table.read_segments(segment), "replayed"),
                segment.label,
            )
            replay_markers.write_note(segment.label, True)
