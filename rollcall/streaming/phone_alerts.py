"""Alerts on phone numbers used by multiple accounts within a lookback window.

A self-join of each use to earlier uses of the same phone would be quadratic for a hot key. Instead,
time is bucketed into slots the length of the lookback window. Two timestamps then determine whether
an account is a recent user at any point: its last use in the previous slot and its first use in the
current one. A running sum over window entries and exits gives the number of recent users.
"""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.people import phone_digits
from rollcall.functions.times import MICROS, MINUTE, period_number
from rollcall.layouts import POSITION, POSITION_COLUMNS, Layout
from rollcall.operators.accounts import with_account
from rollcall.operators.payloads import parse_messages
from rollcall.operators.skew import HotKeys, get_split_count, skew_aware_join
from rollcall.session import cached
from rollcall.sources.stores import FolderStore, Store
from rollcall.sources.topics import Topic
from rollcall.streaming.replay import replay
from rollcall.streaming.runner import Run, start_stateless

ALERTS = Layout(
    "UserData.PhoneAlerts",
    POSITION_COLUMNS
    | {"account": "string", "phone_digits": "string", "other_accounts": "bigint"},
    POSITION,
)
LATE_USES = Layout(
    "UserData.LatePhoneUses",
    POSITION_COLUMNS | {"account": "string", "phone_digits": "string"},
    POSITION,
)
_RECENT_PHONE_USES = Layout(
    "recent_phone_uses",
    {"phone_digits": "string", "account": "string"}
    | dict.fromkeys(("slot", "first_at", "last_at"), "bigint"),
    ("phone_digits", "slot", "account"),
)
_PHONE_TIME_KEYS = ("phone_digits", "slot", "at")


def start_phone_alerts(
    topic: Topic,
    store: Store,
    run: Run,
    look_back_minutes: int = 10,
    grace_minutes: int = 10,
) -> StreamingQuery:
    """Append an alert for each message whose phone number was recently used by another account.

    Each batch reads all available messages, so alerts are exact as long as messages arrive in
    broker order. State is evicted after the lookback window plus ``grace_minutes``, which allows
    for lagging partitions. A use older than one from a previous batch is also written to a side
    table, since alerts for it or triggered by it may be missing.
    """
    look_back_seconds = look_back_minutes * MINUTE
    state_table = FolderStore(run.checkpoint).table(_RECENT_PHONE_USES)

    def process_batch(uses: DataFrame, batch_id: str) -> None:
        previous_state = state_table.read(without=batch_id)
        with cached(uses), cached(_usage_intervals(uses, previous_state)) as intervals:
            max_rows_per_key, batch_min_ts, batch_max_ts, state_max_ts = (
                _collect_usage_stats(uses, previous_state)
            )
            if max_rows_per_key:
                eviction_cutoff = (
                    batch_max_ts - (look_back_seconds + grace_minutes * MINUTE) * MICROS
                )
                # Write state first to populate the cache once; two alert branches read it at once.
                state_table.replace(
                    intervals.where(F.col("last_at") >= eviction_cutoff), batch_id
                )
                if state_max_ts and batch_min_ts < state_max_ts:
                    store.table(LATE_USES).append(
                        uses.where(F.col("at") < state_max_ts), batch_id
                    )
                store.table(ALERTS).append(
                    _build_alerts(uses, max_rows_per_key, intervals, look_back_seconds),
                    batch_id,
                )

    uses = with_account(
        parse_messages(topic.stream(uncut=True), ["email", "phone"])
    ).select(
        *POSITION,
        "account",
        phone_digits(),
        period_number("msg_timestamp", look_back_seconds).alias("slot"),
        F.unix_micros("msg_timestamp").alias("at"),
    )
    return start_stateless(uses.dropna(subset="phone_digits"), process_batch, run)


def _collect_usage_stats(uses: DataFrame, previous_state: DataFrame) -> Row:
    """Return an upper bound on uses per phone and slot, batch min/max time, and max time in state.

    The bound is the size of the largest hash bucket, which can rule out hot keys without counting
    each key.
    """
    bucket = F.pmod(
        F.xxhash64("phone_digits", "slot"), F.lit(get_split_count(uses))
    ).alias("bucket")
    bucket_stats = (
        uses.select(bucket, "at")
        .unionByName(previous_state.select("last_at"), allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.count("at").alias("uses"),
            F.min("at").alias("oldest"),
            F.max("at").alias("now"),
            F.max("last_at").alias("before"),
        )
    )
    return bucket_stats.agg(
        F.max("uses"), F.min("oldest"), F.max("now"), F.max("before")
    ).first()


def _usage_intervals(uses: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return the first, last and previous slot's last use time per phone, slot and account."""
    new_intervals = uses.withColumns({"first_at": F.col("at"), "last_at": F.col("at")})
    is_current_slot = F.col("ahead") == 0
    return (
        previous_state.unionByName(new_intervals.select(*_RECENT_PHONE_USES.columns))
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("slot", F.col("slot") + F.col("ahead"))
        .groupBy(*_RECENT_PHONE_USES.keys)
        .agg(
            F.min(F.when(is_current_slot, F.col("first_at"))).alias("first_at"),
            F.max(F.when(is_current_slot, F.col("last_at"))).alias("last_at"),
            F.max(F.when(~is_current_slot, F.col("last_at"))).alias("earlier_at"),
        )
        .dropna(subset="first_at")
    )


def _activity_bounds(intervals: DataFrame, look_back_seconds: int) -> DataFrame:
    """Add the time bounds within which an account counts as a recent user of a phone.

    Within a slot, it counts before ``leaves`` and from ``enters`` onward. In the next slot, it
    counts from the start of the slot until ``expires``.
    """
    ttl_micros = look_back_seconds * MICROS + 1
    exit_time = F.col("earlier_at") + ttl_micros
    expiry_time = F.col("last_at") + ttl_micros
    # An account that is still active re-enters at its exit time, to avoid double counting.
    entry_time = F.greatest(F.col("first_at") + 1, exit_time)
    return intervals.withColumns(
        {"leaves": exit_time, "enters": entry_time, "expires": expiry_time}
    )


def _count_recent_users(
    uses: DataFrame, bounds: DataFrame, look_back_seconds: int
) -> DataFrame:
    """Count a phone's recent users at each time it was used, omitting zero counts."""
    next_slot = F.col("slot") + 1
    deltas = [
        (F.col("slot"), F.col("enters"), 1),
        (next_slot, next_slot * look_back_seconds * MICROS, 1),
        (next_slot, F.col("expires"), -1),
    ]
    delta_structs = [
        F.struct(slot.alias("slot"), ts.alias("at"), F.lit(delta).alias("step"))
        for slot, ts, delta in deltas
    ]
    # Pre-aggregate equal timestamps so each window partition has at most one row per timestamp.
    running_window = Window.partitionBy("phone_digits", "slot").orderBy("at")
    return (
        bounds.select("phone_digits", F.inline(F.array(*delta_structs)))
        .dropna(subset="at")
        .unionByName(uses.select(*_PHONE_TIME_KEYS), allowMissingColumns=True)
        .groupBy(*_PHONE_TIME_KEYS)
        .agg(F.sum("step").alias("net"), F.bool_or(F.isnull("step")).alias("used"))
        .withColumn("recent_users", F.sum("net").over(running_window))
        .where(F.col("used") & (F.col("recent_users") > 0))
        .select(*_PHONE_TIME_KEYS, "recent_users")
    )


def _build_alerts(
    uses: DataFrame, max_rows_per_key: int, intervals: DataFrame, look_back_seconds: int
) -> DataFrame:
    bounds = _activity_bounds(intervals, look_back_seconds)
    user_counts = _count_recent_users(uses, bounds, look_back_seconds)
    candidates = skew_aware_join(
        uses, user_counts, _PHONE_TIME_KEYS, POSITION, row_count=max_rows_per_key
    )
    # Only an account that reused a phone can be included in the recent user count for its own use.
    repeat_users = bounds.where(
        F.isnotnull("earlier_at") | (F.col("first_at") < F.col("last_at"))
    )
    joined = HotKeys.find(uses, _RECENT_PHONE_USES.keys, max_rows_per_key).join(
        candidates, repeat_users, POSITION, "left"
    )
    includes_self = (F.col("at") < F.col("leaves")) | (F.col("at") >= F.col("enters"))
    other_accounts = F.col("recent_users") - F.when(includes_self, 1).otherwise(0)
    return joined.withColumn("other_accounts", other_accounts).where(
        F.col("other_accounts") > 0
    )


def stream_shared_phone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in ``data_dir`` and return the alert table."""
    return replay(spark, data_dir, start_phone_alerts).table(ALERTS).read()
