"""Sessionize events per account to detect duplicate submissions and automated sign-ups.

Spark's session windows require a watermark and can't count distinct ids, so sessions are built from
fixed time buckets (slots) instead. A slot is as long as the session gap, so an account's events in
one slot always share a session. Even a high-volume account adds only one row per slot to the merge.

Distinct ids are counted without collecting them. Each id is counted in one anchor slot, its
earliest slot in the batch where it first appears, so the counts can be summed when sessions merge.
The few ids that occur in multiple slots (``is_stray``) are tracked in a separate table and counted
once more in each of their sessions that doesn't contain the anchor slot.
"""

from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import DAY, MICROS, MINUTE, period_number
from rollcall.layouts import POSITION, Layout
from rollcall.operators.accounts import with_account
from rollcall.operators.counts import ONE_MINUTE, sums
from rollcall.operators.payloads import parse_messages
from rollcall.sources.stores import FolderStore, Store
from rollcall.sources.topics import Topic
from rollcall.streaming.history import is_batch_row, shuffle_for_reuse, with_key_history
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run, start_summarized
from rollcall.workspace import materialize_measured, temporary_workspace

SESSIONS = Layout(
    "UserData.Sessions",
    {"account": "string", "session_start": "timestamp", "session_end": "timestamp"}
    | dict.fromkeys(("message_count", "id_count", "anchored_ids"), "bigint"),
    ("session_end", "session_start", "account"),
    updatable=True,
)
# Both tables have a time column as their leading key, so compaction clusters files by time range.
_MULTI_SLOT_IDS = Layout(
    "stray_ids",
    {"slot": "bigint", "account": "string", "id": "string", "is_anchor": "boolean"},
    ("slot", "account", "id", "is_anchor"),
    updatable=True,
)
_ID_KEYS = ("account", "id")
_MAX_DAY_RANGES = 32


def start_sessions(
    topic: Topic, store: Store, run: Run, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain a table of sessions per account, grouping events at most ``gap_minutes`` apart.

    Late events are never dropped. They can extend a stored session or merge two, replacing the old
    rows. Each batch reads only the sessions and multi-slot ids for its own accounts and days.
    """
    gap_seconds = gap_minutes * MINUTE
    sessions_table = store.table(SESSIONS).journaled(run.checkpoint)
    multi_slot_table = FolderStore(run.checkpoint).table(_MULTI_SLOT_IDS)

    def upsert_sessions(occurrences: DataFrame, metrics: dict, batch_id: str) -> None:
        if metrics["strays"]:
            multi_slot_table.upsert(
                occurrences.where("is_stray").select(*_MULTI_SLOT_IDS.keys).distinct(),
                batch_id,
            )
        partial_sessions = _build_partial_sessions(occurrences)
        existing = sessions_table.read(
            without=batch_id, matching=occurrences.select("account").distinct()
        )
        candidates = existing.where(
            _is_within_gap(_covering_day_ranges(metrics["days"]), gap_seconds)
        )
        with temporary_workspace(occurrences.sparkSession) as workspace:
            merged, metrics = materialize_measured(
                _merge_sessions(partial_sessions, candidates, gap_seconds),
                workspace,
                days=_distinct_day_bounds(),
            )
            slot_predicates = (
                f"slot BETWEEN {start // gap_seconds} AND {end // gap_seconds}"
                for start, end in _covering_day_ranges(metrics["days"])
            )
            multi_slot_ids = multi_slot_table.read(
                matching=merged.select("account")
            ).where(" OR ".join(slot_predicates))
            changes = _with_tombstones(
                _with_id_count(merged, multi_slot_ids, gap_seconds)
            )
            sessions_table.upsert(changes, batch_id, remove=F.col("is_replaced"))

    users = parse_messages(topic.stream(), ["id", "email", "event_time"])
    account_events = with_account(users.dropna(subset="event_time"))
    events = shuffle_for_reuse(
        account_events.select(*_ID_KEYS, "event_time", *POSITION)
    ).select(
        *_ID_KEYS, "event_time", period_number("event_time", gap_seconds).alias("slot")
    )
    events_with_history = with_key_history(events, _ID_KEYS, **_slot_sums(F.lit(1)))
    run = run.by_default_every(ONE_MINUTE)
    multi_slot_count = F.count_if("is_stray")
    return start_summarized(
        events_with_history,
        _id_occurrences,
        upsert_sessions,
        run,
        days=_distinct_day_bounds(),
        strays=multi_slot_count,
    )


def _slot_sums(event_count: Column) -> dict[str, Column]:
    slot = F.col("slot").cast("decimal(12,0)")
    return {
        "slots": F.sum(slot * event_count),
        "squares": F.sum(slot * slot * event_count),
    }


def _id_occurrences(batch: DataFrame) -> DataFrame:
    """Return a row per id and slot, plus an anchor row when an id first spans multiple slots.

    Subtracting the batch from the history gives the sum and sum of squares of an id's earlier
    slots. Zero variance means the id has occurred in only one slot, so the mean is its anchor.
    """
    bounds = F.min("event_time").alias("session_start"), F.max("event_time").alias(
        "session_end"
    )
    per_slot = batch.groupBy(*_ID_KEYS, "slot").agg(
        *bounds,
        F.count_if(is_batch_row()).alias("message_count"),
        F.max("history").alias("history"),
    )
    occurrence = F.when(
        is_batch_row(),
        F.struct("slot", "session_start", "session_end", "message_count"),
    )
    batch_totals = {"rows": F.sum("message_count")} | _slot_sums(F.col("message_count"))
    prior_totals = (
        (F.max("history")[name] - total).alias(name)
        for name, total in batch_totals.items()
    )
    per_id = per_slot.groupBy(*_ID_KEYS).agg(
        F.collect_list(occurrence).alias("visits"), *prior_totals
    )

    is_new = F.col("rows") == 0
    mean_slot = F.expr("slots div rows").cast("decimal(12,0)")
    has_zero_variance = (F.col("slots") == mean_slot * F.col("rows")) & (
        F.col("squares") == mean_slot * F.col("slots")
    )
    anchor_slot = F.when(is_new, F.array_min("visits.slot")).when(
        has_zero_variance, mean_slot.cast("bigint")
    )
    is_single_slot = F.forall(
        "visits.slot", lambda slot: slot.eqNullSafe(F.col("anchor"))
    )
    per_id = per_id.withColumn("anchor", anchor_slot).withColumn(
        "is_stray", F.isnotnull("id") & ~is_single_slot
    )
    empty_session_sql = (
        "timestamp(NULL) session_start, timestamp(NULL) session_end, 0L message_count"
    )
    with_anchor = F.array_append(
        "visits", F.expr(f"struct(anchor slot, {empty_session_sql})")
    )
    multi_slot_occurrences = F.when(
        F.col("is_stray") & F.isnotnull("anchor"), with_anchor
    )
    is_anchor = F.col("slot").eqNullSafe(F.col("anchor"))
    is_first_occurrence = (
        is_new & is_anchor & F.isnotnull("id") & (F.col("message_count") > 0)
    )
    return (
        per_id.select("*", F.inline(F.coalesce(multi_slot_occurrences, "visits")))
        .withColumns(
            {"is_anchor": is_anchor, "anchored_ids": is_first_occurrence.cast("int")}
        )
        .drop("visits", "anchor", *batch_totals)
    )


def _build_partial_sessions(occurrences: DataFrame) -> DataFrame:
    """Aggregate the batch into one partial session per account and slot."""
    return (
        occurrences.where("message_count > 0")
        .groupBy("account", "slot")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("message_count", "anchored_ids"),
        )
    )


def _distinct_day_bounds() -> Column:
    """Return an aggregate that collects the sessions' distinct (start day, end day) pairs."""
    day_bounds = F.array(
        period_number("session_start", DAY), period_number("session_end", DAY)
    )
    return F.collect_set(F.when(F.isnotnull("session_start"), day_bounds))


def _covering_day_ranges(day_bounds: list[list[int]]) -> list[tuple[int, int]]:
    """Cover the days with up to `_MAX_DAY_RANGES` epoch-second ranges, split at the widest gaps."""
    days = sorted({day for first, last in day_bounds for day in range(first, last + 1)})
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        nlargest(_MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [days[0], *chain.from_iterable(widest_gaps), days[-1]]
    return [
        (first * DAY, (last + 1) * DAY)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


def _is_within_gap(time_ranges: list[tuple[int, int]], gap_seconds: int) -> Column:
    """Build a file-skipping predicate for sessions within ``gap_seconds`` of any time range."""
    predicates = (
        f"session_end >= timestamp_seconds({start - gap_seconds}) "
        f"AND session_start <= timestamp_seconds({end + gap_seconds})"
        for start, end in time_ranges
    )
    return F.expr(" OR ".join(predicates))


def _merge_sessions(
    partial_sessions: DataFrame, existing: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge partial sessions with existing ones and return those that are new or changed.

    ``absorbed`` lists the bounds of the existing sessions merged into each result.
    """
    bounds = F.struct("session_start", "session_end")
    combined = partial_sessions.unionByName(
        existing.withColumn("stored", bounds), allowMissingColumns=True
    )
    account_window = Window.partitionBy("account").orderBy(
        "session_start", "session_end", "stored"
    )
    max_prior_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = (
        F.unix_micros("session_start") - F.unix_micros(max_prior_end)
        > gap_seconds * MICROS
    )
    return (
        combined.withColumn("opens", starts_session)
        .withColumn("session", F.count_if("opens").over(account_window))
        .groupBy("account", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("message_count", "anchored_ids"),
            F.collect_list("stored").alias("absorbed"),
            F.bool_or(F.isnull("stored")).alias("changed"),
        )
        .where("changed")
    )


def _with_id_count(
    sessions: DataFrame, multi_slot_ids: DataFrame, gap_seconds: int
) -> DataFrame:
    first_slot = period_number("session_start", gap_seconds)
    last_slot = period_number("session_end", gap_seconds)
    unanchored_counts = (
        sessions.select(
            "account",
            "session",
            F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        )
        .join(multi_slot_ids, ["account", "slot"])
        .groupBy("account", "session")
        .agg((F.count_distinct("id") - F.count_if("is_anchor")).alias("stray_ids"))
    )
    id_count = F.col("anchored_ids") + F.coalesce("stray_ids", F.lit(0))
    return sessions.join(unanchored_counts, ["account", "session"], "left").withColumn(
        "id_count", id_count
    )


def _with_tombstones(sessions: DataFrame) -> DataFrame:
    """Add a tombstone row (``is_replaced``) for each existing session merged under a new key."""
    current_bounds = F.array(F.struct("session_start", "session_end"))
    all_bounds = F.concat(current_bounds, F.array_except("absorbed", current_bounds))
    return (
        sessions.select("*", F.posexplode(all_bounds).alias("place", "span"))
        .drop("session_start", "session_end")
        .select("*", "span.*", (F.col("place") > 0).alias("is_replaced"))
    )


def stream_signup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the resulting sessions."""
    return (
        replay(spark, data_dir, start_sessions)
        .table(SESSIONS)
        .read()
        .drop("anchored_ids")
    )
