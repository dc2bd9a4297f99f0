"""Small edge-case test tables: hot keys, duplicates, ties, nulls, limits and boundary values.

All rows are synthetic, including the intentionally malformed messages.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from actiontally.sources.tables import SCHEMAS

# Times are microseconds since the epoch. START is 2024-02-26 00:00 UTC, a Monday.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 3600 * SECOND
DAY = 86400 * SECOND
START = 1_708_905_600 * SECOND
END = START + 36 * DAY

HOT_USER = 7
USERS = [0, -1, -21, 2**31 - 1, -(2**31), *range(1, 30)]
TYPES = ["view"] * 6 + ["like"] * 4 + ["comment"] * 3
EDGE_CASE_TYPES = [
    None,
    "",
    "View",
    " like",
    '"hi"\\',
    "a\tb\r\n",
    "\x01\x1f\x7f",
    "é😀",
    "\uffff",
]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, 2**63 - 1, -(2**63)]

# Maps each raw message to its expected parsed event, or to its rejection reason if invalid.
MESSAGES = {
    '{"userId":1,"eventId":"view","timestamp":1490159332314}': (
        1,
        "view",
        1490159332314,
    ),
    '{"userId":-5,"eventId":"a,b:c}","timestamp":-1}': (-5, "a,b:c}", -1),
    '{"userId":0,"eventId":"","timestamp":0}': (0, "", 0),
    '{"userId":2147483647,"timestamp":9223372036854775807}': (
        2**31 - 1,
        None,
        2**63 - 1,
    ),
    '{"userId":-2147483648,"timestamp":-9223372036854775808}': (
        -(2**31),
        None,
        -(2**63),
    ),
    ' \t{ "timestamp" : 5 ,\r\n "eventId" : " Like " , "userId" : 2 }\n': (
        2,
        " Like ",
        5,
    ),
    '{"userId":3,"eventId":null,"timestamp":null}': (3, None, None),
    r'{"userId":3,"eventId":"q\"\\\u00e9\n"}': (3, 'q"\\é\n', None),
    r'{"\u0075serId":4,"eventId":":colon"}': (4, ":colon", None),
    '{"userId":4,"eventId":17}': (4, "17", None),
    '{"userId":4,"eventId":true}': (4, "true", None),
    '{"userId":4,"eventId":{"a":"b","c":["d",1]}}': (4, '{"a":"b","c":["d",1]}', None),
    '{"userId":"x","userId":5,"timestamp":1.5,"timestamp":2}': (5, None, 2),
    '{"target":{"userId":9,"timestamp":"x"},"userId":6,"tags":[],"f":1e3}': (
        6,
        None,
        None,
    ),
    '{"userId":6,"_seal":"end","_corrupt":"x","":0}': (6, None, None),
    '{"userId":8,"note":"' + 'long \\" ' * 12_000 + '"}': (8, None, None),
    "": "not_object",
    "  ": "not_object",
    "not json": "not_object",
    "null": "not_object",
    "7": "not_object",
    "7.5": "not_object",
    '"{\\"userId\\":1}"': "not_object",
    '[{"userId":1}]': "not_object",
    '{"userId":1,"eventId":"vi': "not_object",
    '{"userId":1,"a":{"b":2}': "not_object",
    "{'userId':1}": "not_object",
    "{userId:1}": "not_object",
    '{"userId":1,}': "not_object",
    '{"userId":01}': "not_object",
    '{"userId":+1}': "not_object",
    '{"userId":1,"x":NaN}': "not_object",
    '{"userId":1,"x":"raw\ttab"}': "not_object",
    '{"userId":1,"x":"bad \\q"}': "not_object",
    '{"userId":1} trailing': "not_object",
    '{"userId":1}{"userId":2}': "not_object",
    '{"userId":1}}': "not_object",
    '{"userId":1,"_seal":"end"} }': "not_object",
    '{"userId":1} /* note */': "not_object",
    "{}": "no_user",
    '{"userid":1}': "no_user",
    '{"userId":null,"timestamp":"x"}': "no_user",
    '{"userId":1,"userId":null}': "no_user",
    '{"target":{"userId":1}}': "no_user",
    '{"userId":"7"}': "bad_user",
    '{"userId":""}': "bad_user",
    '{"userId":7.0}': "bad_user",
    '{"userId":7e0}': "bad_user",
    '{"userId":true}': "bad_user",
    '{"userId":[7]}': "bad_user",
    '{"userId":2147483648,"eventId":"view","timestamp":1}': "bad_user",
    '{"userId":1,"timestamp":"5"}': "bad_timestamp",
    '{"userId":1,"timestamp":5.0}': "bad_timestamp",
    '{"userId":1,"eventId":"view","timestamp":9223372036854775808}': "bad_timestamp",
}
EDGE_CASE_PAYLOADS = [
    None,
    b"a\xffb",
    b"\xe2\x82",
    b'{"userId":9,"eventId":"vi\xffew","timestamp":1}',
    b'{"userId":9\xff}',
]

_TABLE_SCHEMAS = SCHEMAS | {
    "user_entities": (
        "user_id BIGINT, key_project STRING, key_namespace STRING, key_kind STRING, "
        "num_actions BIGINT, updated TIMESTAMP, display_name STRING, locale STRING, tier STRING, "
        "tags ARRAY<STRING>, about STRING"
    ),
    "events": "event_id BIGINT, user_id BIGINT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder path.

    Tables missing from ``rows_by_table`` are written empty.
    """
    for table, ddl in _TABLE_SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def generate_all_rows() -> dict[str, list[tuple]]:
    """Generate the rows for every table, shuffled deterministically."""
    rng = random.Random(1)
    deliveries, receipts = _generate_deliveries_and_receipts(rng)
    tables = {
        "action_log": _generate_actions(rng),
        "queue_deliveries": deliveries,
        "publish_receipts": receipts,
        "receiver_pulls": _generate_pulls(rng),
        "spool_lines": _generate_spool_lines(rng),
        "user_entities": _entities(rng),
        "state_log": _generate_states(rng),
        "job_settings": [
            (1, "main", "app", None, None, None, None, None),
            (2, "a/b", "app", "", "Other", 1, 2, 60),
            (3, "main", "silent", None, None, 2, 1, 1),
            (4, None, "app", None, None, None, None, None),
            (5, "main", None, None, None, None, None, None),
            (6, "main", "App", None, None, None, -1, None),
        ],
        "events": [(n // 2, rng.choice([None, 1, 1, 2, 2**40])) for n in range(40)],
        "customer": [
            (1, "one", 3, 1.5, "A"),
            (2, None, None, None, None),
            (3, "x", 0, 0.0, "B"),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_user(rng: random.Random) -> int:
    return HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)


def _random_message(rng: random.Random) -> str:
    event_type = rng.choice(TYPES + EDGE_CASE_TYPES)
    event = {
        "userId": _random_user(rng),
        "eventId": event_type,
        "timestamp": START // 1000,
    }
    return json.dumps(event, separators=(",", ":"), ensure_ascii=False)


def _generate_actions(rng: random.Random) -> list[tuple]:
    def make_action(
        user_id: int, arrived_at: int, event_type: str = "view", delay_ms: int = 0
    ) -> tuple:
        return user_id, event_type, arrived_at // 1000 - delay_ms, arrived_at

    rows = []
    for _ in range(250):
        user_id = rng.choice([_random_user(rng)] * 20 + [None, 2**31, -(2**63)])
        arrived_at = rng.randrange(START, END - DAY)
        for _ in range(rng.randint(1, 8)):
            arrived_at += rng.choice([0, 1, 999, 4 * SECOND, 29 * MINUTE, 31 * MINUTE])
            delays_ms = [0] * 12 + [11_000, 70_000, 7_200_000, 90_000_000, -5_000]
            event_times = [
                arrived_at // 1000 - rng.choice(delays_ms)
            ] * 25 + EDGE_CASE_TIMESTAMPS
            rows.append(
                (
                    user_id,
                    rng.choice(TYPES * 4 + EDGE_CASE_TYPES),
                    rng.choice(event_times),
                    arrived_at,
                )
            )
    rows += rng.sample(rows, 30) + [make_action(HOT_USER, START + DAY, "like")] * 700

    # For each threshold, add one user exactly at the boundary and one just past it.
    for offset in (0, 1):
        rows += [
            make_action(100 + offset, START + n * (30 * MINUTE + offset * 1000))
            for n in range(3)
        ]
        rows += [
            make_action(110 + offset, END - n * (168 * HOUR + offset)) for n in range(3)
        ]
        rows += [make_action(120 + offset, END - 168 * HOUR - offset)]
        for limit_ms in (600_000 + offset, -600_000 - offset, 86_400_000 + offset):
            rows += [
                make_action(130 + offset, START + 3 * DAY + 999, delay_ms=limit_ms)
            ]
        rows += [make_action(140 + offset, START + 30 * SECOND)] * 15
        rows += [make_action(140 + offset, START + 90 * SECOND - 1 + offset)] * 15
        for hour in range(3):
            concurrent_users = range(200 + 50 * offset, 220 + 51 * offset)
            rows += [
                make_action(user_id, START + (5 + offset) * DAY + hour * HOUR)
                for user_id in concurrent_users
            ]
        for hour in range(3 - offset):
            pair = (150 + offset, 160 + offset)
            rows += [
                make_action(user_id, START + (7 + offset) * DAY + hour * HOUR)
                for user_id in pair
            ]

    user_chain = rng.sample(range(300, 312), 12)
    for edge_index, pair in enumerate(zip(user_chain, user_chain[1:])):
        timestamps = [
            START + 9 * DAY + edge_index * HOUR + n * SECOND for n in range(3)
        ]
        rows += [
            make_action(user_id, timestamp, "like")
            for user_id in pair
            for timestamp in timestamps
        ]
    return rows


def _generate_deliveries_and_receipts(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    messages = [*MESSAGES, *(_random_message(rng) for _ in range(700))]
    lags = [SECOND] * 8 + [
        0,
        -SECOND,
        MINUTE,
        MINUTE + 1,
        -MINUTE,
        -MINUTE - 1,
        2 * HOUR,
    ]
    month_end = START + 4 * DAY
    envelopes, receipts = [("app", month_end, None, None, None)], []
    envelopes += [("app", month_end + 2 * DAY, None, None, b'{"userId":1}')] * 2
    for index, payload in enumerate(
        [*EDGE_CASE_PAYLOADS, *(message.encode() for message in messages)]
    ):
        message_id, topic = 2**53 + index, rng.choice(["app"] * 6 + ["App", "wéb"])
        published_at = month_end + rng.randrange(-30, 30) * rng.choice(
            [SECOND, 5 * MINUTE]
        )
        receipts += [(message_id, topic, published_at)] * rng.choice([0, 1, 1, 1, 1, 2])
        num_deliveries = (
            1
            if index < 100
            else 400 if index == 100 else rng.choice([0, 1, 1, 1, 2, 3])
        )
        for _ in range(num_deliveries):
            envelopes.append(
                (
                    topic,
                    published_at + rng.choice(lags),
                    message_id,
                    published_at,
                    payload,
                )
            )
    # Reuse one message ID for two different users.
    envelopes.append(("App", month_end, 2**53 + 100, month_end, b'{"userId":77}'))
    # The last two characters sort in opposite order in UTF-8 and UTF-16.
    ack_id_prefixes = "aZé\uffff😀"
    deliveries = [
        (
            f"{rng.choice(ack_id_prefixes)}{index}",
            rng.randrange(320),
            topic,
            rng.randint(1, 4),
            *rest,
        )
        for index, (topic, *rest) in enumerate(envelopes)
    ]
    return deliveries, receipts


def _generate_pulls(rng: random.Random) -> list[tuple]:
    rows = []
    for pull_id in range(300):
        topic, receiver = rng.choice([("app", 1)] * 4 + [("app", 2), ("App", 1)])
        pulled_at = START + rng.randrange(100) * SECOND
        status = rng.choice([200, 200, 200, 429, 429, 503, None])
        rows.append(
            (
                pull_id,
                topic,
                receiver,
                pulled_at,
                status,
                rng.choice([None, pulled_at + 1]),
            )
        )
    return rows + rng.sample(rows, 20) + [(999, "down", 1, START, 500, None)] * 300


def _generate_spool_lines(rng: random.Random) -> list[tuple]:
    files = [
        [message, _random_message(rng)][:: rng.choice([1, -1])] for message in MESSAGES
    ]
    files += [[_random_message(rng) for _ in range(size)] for size in (1, 5, 200)] + [
        list(MESSAGES)
    ]
    return [
        (file_id, line_no, START + file_id * HOUR + 999, body)
        for file_id, lines in enumerate(files)
        for line_no, body in enumerate(lines, 1)
    ]


def _entities(rng: random.Random) -> list[tuple]:
    default_scope = ("main", "example", "ExampleUserStats")
    other_scopes = [
        ("main", "", default_scope[2]),
        ("main", "example", default_scope[2].lower()),
        ("side", *default_scope[1:]),
    ]
    keys = [
        (user_id, *default_scope)
        for user_id in [*USERS[::2], HOT_USER, *range(1000, 1150)]
    ]
    keys += [
        (user_id, *scope)
        for scope in other_scopes
        for user_id in rng.sample([*USERS, 1000], 12)
    ]
    totals = [None, 0, 0, 0, 1, 3, -4, 40, 2**31 - 2, 2**40]
    timestamps = [
        None,
        END - 90 * DAY,
        END - 90 * DAY - 1,
        START - DAY,
        START + DAY,
        END,
    ]
    texts = [None, "", " padded ", 'line\nbreak "é"']
    return [
        (
            *key,
            *map(
                rng.choice,
                (
                    totals,
                    timestamps,
                    texts,
                    [None, "", "en", "EN"],
                    [None, "free", "pro"],
                ),
            ),
            *map(rng.choice, ([None, [], ["a", "a", None]], texts)),
        )
        for key in dict.fromkeys(keys)
    ]


def _generate_states(rng: random.Random) -> list[tuple]:
    totals = [0, 1, 2, 5, 40, -3, 2**31 - 1, -(2**31)]
    rows = [
        (
            _random_user(rng),
            rng.choice([3, 1, 2]),
            START - rng.randint(1, 40) * DAY,
            rng.choice(totals),
        )
        for _ in range(400)
    ]
    return (
        rows
        + rng.sample(rows, 20)
        + [(HOT_USER, 2, START - 20 * DAY - 1, -(2**31))] * 300
    )
