"""The user event schema and the table layouts shared across jobs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

TOPIC_NAME = "users_created"

# String fields of a user event, in serialization order.
TEXT_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
)
# The event time is serialized as a string in `timestamp` and stored as `event_time`.
EVENT_KEYS = (*TEXT_FIELDS, "timestamp")
USER_FIELDS = (*TEXT_FIELDS, "event_time")
EVENT_SCHEMA = ", ".join(
    [*(f"{field} string" for field in TEXT_FIELDS), "timestamp timestamp"]
)

POSITION = ("msg_partition", "msg_offset")
COUNTS = ("male_count", "female_count", "total_count")

USER_COLUMNS = dict.fromkeys(TEXT_FIELDS, "string") | {"event_time": "timestamp"}
POSITION_COLUMNS = dict.fromkeys(POSITION, "bigint")
COUNT_COLUMNS = dict.fromkeys(COUNTS, "bigint")
WINDOW_COLUMNS = {
    "time_window": "struct<start:timestamp,end:timestamp>"
} | COUNT_COLUMNS


@dataclass(frozen=True)
class Layout:
    """A table's default name, schema and key columns.

    Rows are upserted by key if the table is ``updatable``, and appended otherwise.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    updatable: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def keeping(self, dtypes: Iterable[tuple[str, str]]) -> "Layout":
        """Return a copy extended with any extra columns in ``dtypes``, so none are dropped."""
        return replace(self, columns=dict(dtypes) | self.columns)

    def renamed(self, mapping: Mapping[str, str]) -> "Layout":
        """Return a copy with columns and keys renamed according to ``mapping``."""
        columns = {
            mapping.get(name, name): dtype for name, dtype in self.columns.items()
        }
        if len(columns) < len(self.columns):
            raise ValueError(f"two columns of {self.name} would have the same name")
        return replace(
            self,
            columns=columns,
            keys=tuple(mapping.get(key, key) for key in self.keys),
        )


MESSAGES = Layout(
    "user_messages",
    POSITION_COLUMNS
    | {
        "topic": "string",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_timestamp": "timestamp",
        "timestamp_type": "int",
        "producer_id": "bigint",
    },
    POSITION,
)
RESPONSES = Layout(
    "profile_responses",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "producer_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    ("response_id",),
)
STORED_USERS = Layout(
    "stored_users",
    {"doc_id": "bigint", "stored_at": "timestamp"} | USER_COLUMNS,
    ("doc_id",),
)
STORED_COUNTS = Layout(
    "stored_counts",
    {"count_id": "bigint", "stored_at": "timestamp"} | WINDOW_COLUMNS,
    ("count_id",),
)
COMMITS = Layout(
    "offset_commits",
    {
        "commit_id": "bigint",
        "consumer_group": "string",
        "msg_partition": "bigint",
        "next_offset": "bigint",
        "committed_at": "timestamp",
    },
    ("commit_id",),
)
REQUESTS = Layout(
    "user_requests",
    {
        "request_id": "bigint",
        "email": "string",
        "request_kind": "string",
        "requested_at": "timestamp",
    },
    ("request_id",),
)
PRODUCERS = Layout(
    "producers",
    {"producer_id": "bigint", "host_name": "string", "clock_offset_minutes": "int"},
    ("producer_id",),
)
