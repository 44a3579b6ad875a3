"""Synthetic edge-case dataset with deliberately malformed records, ties, duplicates and boundary values.

Values have low cardinality, so keys collide. The data is skewed: one account, one phone and one id
each cover about a third of the rows. Broker timestamps are out of order relative to offsets, and
timestamps fall on or next to minute boundaries around a UTC midnight.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    make_document,
    make_event,
    make_message,
    make_profile,
    make_response,
    make_timed_message,
)

_MIDNIGHT = datetime(2025, 3, 29)
_BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff",
    b'{"id": "cut',
    b"[1]",
    b"42",
    b"null",
    b"{}",
    b"{} x",
]
_BAD_BODIES = [
    None,
    "",
    "<html>",
    '{"results": [',
    "[]",
    "{}",
    '{"results": {}}',
    '{"results": 1}',
]
_EDGE_CASE_EMAILS = [None, "", " ", "ÅSA@mail.example", "no-domain", "a@b@"]
_EDGE_CASE_BIRTH_DATES = [None, "2000-02-29", "2001-02-29", "2090-01-01"]
_EDGE_CASE_ADDRESSES = [None, "Ava, North, Utopia", "1 R, , S, "]
_EXTREME_TIMES = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(9999, 12, 30, 0, 0, 0, 1),
]
_BAD_TIMES = [None, "", "soon", 1743163200, "2025-03-29", "2025-02-30T00:00:00"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    events = [_random_event(rng) for _ in range(500)]
    return {
        "user_messages": _random_messages(rng, events)
        + [
            make_timed_message(2**40 + i, time, _MIDNIGHT)
            for i, time in enumerate(_EXTREME_TIMES)
        ],
        "stored_users": _random_documents(rng, events)
        + [
            make_document(2**40 + i, event_time=time, dob=None)
            for i, time in enumerate(_EXTREME_TIMES)
        ],
        "profile_responses": _random_responses(rng),
        "stored_counts": [_random_count_row(rng, count_id) for count_id in range(200)],
        "offset_commits": [_random_commit(rng, commit_id) for commit_id in range(80)],
        "user_requests": [_random_request(rng, request_id) for request_id in range(30)]
        * 2,
        "producers": [
            {
                "producer_id": producer_id,
                "host_name": f"host{producer_id}",
                "clock_offset_minutes": offset,
            }
            for producer_id, offset in enumerate([0, 330, -60, None])
        ],
    }


def _random_time(rng: Random) -> datetime:
    return _MIDNIGHT + timedelta(
        days=rng.choice([0, 0, 0, 1, 2]),
        minutes=rng.randrange(-18, 18) * 5 + rng.choice([0, 0, 1]),
        microseconds=rng.choice([0, 0, 0, -1, 1]),
    )


def _random_email(rng: Random) -> str | None:
    valid_email = f"p{rng.randrange(90)}@mail.example"
    edge_case = rng.choice([*_EDGE_CASE_EMAILS, f" {valid_email.upper()} "])
    return rng.choice(
        [
            "busy@mail.example",
            "busy@mail.example",
            valid_email,
            valid_email,
            valid_email,
            edge_case,
        ]
    )


def _random_event(rng: Random) -> dict:
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    email = _random_email(rng)
    time = _random_time(rng)
    user_number = int("".join(filter(str.isdigit, email or "")) or 0)
    shared_phone = (
        "999 000"
        if user_number < 10
        else f"(999) {(user_number + rng.randrange(2)) * 2 // 3}"
    )
    location = f"C{rng.randrange(7)}, S{rng.randrange(2)}, {rng.choice('ABCDÖ')}"
    ids = ["busy", *(f"e{rng.randrange(200)}" for _ in range(2))]
    return make_event(
        id=maybe_edge_case(rng.choice(ids), None, ""),
        first_name=maybe_edge_case(
            rng.choice(["Ada", "Ida", "Jon"]), None, " ", 'A "q"\\\n', "Ада"
        ),
        last_name=maybe_edge_case("Elm", None, "", "Elms", "Elm 🌿"),
        gender=maybe_edge_case(
            rng.choice(["male", "female"]), None, "Male", "male ", "other"
        ),
        address=maybe_edge_case(
            f"1 Road, {location}", *_EDGE_CASE_ADDRESSES, f"1, 2, {location}"
        ),
        post_code=maybe_edge_case(
            rng.choice([123, "007", "Ab 1"]), None, "", "é-٣", True
        ),
        email=email,
        username=maybe_edge_case(
            rng.choice(["admin", f"u{rng.randrange(60)}"]), None, " ", " ADMIN"
        ),
        dob=maybe_edge_case(f"19{rng.randrange(10)}5-03-29", *_EDGE_CASE_BIRTH_DATES),
        registered_date=maybe_edge_case(
            f"202{rng.randrange(8)}-01-31T00:00:00Z", None, "2020-1-2"
        ),
        phone=maybe_edge_case(shared_phone, None, "000", "n/a"),
        timestamp=maybe_edge_case(
            time.isoformat() + maybe_edge_case("", "Z", "+05:30", "-01:00"), *_BAD_TIMES
        ),
        event_time=maybe_edge_case(
            time, None, datetime(1969, 12, 31, 23, 59, 59, 5), time
        ),
    )


def _random_messages(rng: Random, events: list[dict]) -> list[dict]:
    rows = []
    for i, event in enumerate(events + events[:60]):
        payload = {key: value for key, value in event.items() if rng.random() > 0.02}
        payload.pop("event_time", None)
        payload |= rng.choice(
            [{}, {}, {"_id": 5}, {"Gender": "male", "tags": [{"id": 1}]}]
        )
        value = rng.choice(_BAD_PAYLOADS) if rng.random() < 0.08 else payload
        delay = timedelta(seconds=rng.choice([0, 0, 0, 60, -60, 61, 120, 3600]))
        arrival_time = (
            max(event["event_time"] or _MIDNIGHT, _MIDNIGHT - timedelta(hours=2))
            + delay
        )
        partition = min(i // 120, 3)
        offset = 2**16 * partition - 180 + i + i // 40 + 2**18 * (i > 500)
        producer_id = rng.choice([0, 1, 2, 3, 9, None])
        rows.append(make_message(offset, value, arrival_time, partition, producer_id))
    return rows


def _random_documents(rng: Random, events: list[dict]) -> list[dict]:
    stored_events = (
        events[200:] + events[200:260] + [_random_event(rng) for _ in range(100)]
    )
    null_fields = dict.fromkeys(["id", "username", "dob"])
    rows = [
        event | rng.choice([{}, {}, {}, null_fields, {"id": None}])
        for event in stored_events
    ]
    rows = [
        row | {"post_code": row["post_code"] and str(row["post_code"])} for row in rows
    ]
    rows += [dict.fromkeys(events[0])] * 5
    rng.shuffle(rows)
    return [
        make_document(
            doc_id,
            stored_at=min(_random_time(rng), _MIDNIGHT + timedelta(days=1)),
            **event,
        )
        for doc_id, event in enumerate(rows)
    ]


def _random_responses(rng: Random) -> list[dict]:
    location = make_profile()["location"]
    results = [
        *(
            make_profile(gender=gender)
            for gender in ("male", "female", "", "Male", None)
        ),
        make_profile(name={"first": 'Åsa "Q"\n🌿', "last": 7}),
        make_profile(name=None),
        make_profile(name={"First": "Ada", "last": None}),
        make_profile(location=location | {"street": "12 Elm Road"}),
        make_profile(location=location | {"city": None, "postcode": "007"}),
        None,
        "text",
        [make_profile()],
    ]
    rows = [
        make_response(
            response_id,
            rng.choice(
                [rng.choice(_BAD_BODIES), *(rng.sample(results, n) for n in range(4))]
            ),
            run_id=rng.randrange(8),
            producer_id=rng.randrange(2),
            fetched_at=_random_time(rng),
            http_status=rng.choice([200, 200, 299, 300, 500, None]),
        )
        for response_id in range(150)
    ]
    return rows + rows[:20] + [make_response(150, [make_profile()])] * 70


def _random_count_row(rng: Random, count_id: int) -> dict:
    window = {"start": _random_time(rng), "end": None}
    male_count, female_count, total_count = (
        rng.choice([None, 0, 1, 2, 5, 40]) for _ in range(3)
    )
    return {
        "count_id": count_id,
        "stored_at": _random_time(rng),
        "time_window": rng.choice(
            [*[window] * 12, None, {"start": None, "end": _MIDNIGHT}]
        ),
        "male_count": male_count,
        "female_count": female_count,
        "total_count": total_count,
    }


def _random_commit(rng: Random, commit_id: int) -> dict:
    partition = rng.choice([0, 1, 3, 3, 8])
    return {
        "commit_id": commit_id,
        "consumer_group": rng.choice(["user_ingest", "gender_counts", "User_Ingest"]),
        "msg_partition": partition,
        "next_offset": (2**16 + 120) * partition + rng.randrange(-200, -60),
        "committed_at": _random_time(rng).replace(microsecond=0),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "email": _random_email(rng),
        "request_kind": rng.choice(["access", "access", "erase", "Erase", None]),
        "requested_at": _random_time(rng),
    }
