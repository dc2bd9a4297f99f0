"""Test plans on small edge-case datasets against hand-computed expected results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from actiontally.catalog import PLANS
from actiontally.functions.clock import DAY, HOUR
from tests.awkward import SECOND, START, write_tables
from tests.running import timestamp_at, side_by_side

OWN_SCOPE = ("main", "example", "ExampleUserStats")
OTHER_SCOPE = ("main", "example", "exampleuserstats")
MICROSECOND_IN_SECS = 0.000001


def epoch_micros_at(secs):
    return None if secs is None else START + round(secs * SECOND)


def date_at(day_offset):
    return dt.date(2024, 2, 26) + dt.timedelta(day_offset)


def make_actions(user_id, *arrival_secs, kind="view", happened=None):
    event_ms = None if happened is None else epoch_micros_at(happened) // 1000
    return [(user_id, kind, event_ms, epoch_micros_at(secs)) for secs in arrival_secs]


def path(user_id, **times_by_type):
    return [
        row
        for event_type, times in times_by_type.items()
        for row in make_actions(user_id, *times, kind=event_type)
    ]


def make_entity(user_id, total, updated_secs=None, scope=OWN_SCOPE):
    return (
        user_id,
        *scope,
        total,
        epoch_micros_at(updated_secs),
        f"user {user_id}",
        None,
        "pro",
        None,
        None,
    )


def make_delivery(
    ack_id, secs, message_id=None, payload=None, pull_id=0, receiver=1, topic="t"
):
    return (
        ack_id,
        pull_id,
        topic,
        receiver,
        epoch_micros_at(secs),
        message_id,
        None,
        payload,
    )


def make_payload(user_id):
    return b'{"userId":%d}' % user_id


def make_saved_states(user_id, *states):
    return [
        (user_id, run_id, epoch_micros_at(secs), total)
        for run_id, secs, total in states
    ]


COUNTING_TABLES = {
    "action_log": make_actions(1, 0, 0, 10 - MICROSECOND_IN_SECS, 10, 35)
    + make_actions(2, -MICROSECOND_IN_SECS)
    + make_actions(3, 20)
    + make_actions(None, 0),
    "user_entities": [
        make_entity(1, 3, 10),
        make_entity(2, 9, scope=OTHER_SCOPE),
        make_entity(3, None),
        make_entity(4, 7),
    ],
}
RANKING_TABLES = {
    "user_entities": [
        make_entity(user_id, total) for user_id, total in enumerate([5, -1, 5, None, 0])
    ]
    + [make_entity(1, 2, scope=OTHER_SCOPE)]
}
PUBLISHING_TABLES = {
    "publish_receipts": [
        (message_id, "t", epoch_micros_at(secs))
        for message_id, secs in [(1, 0), (2, 9), (2, 9), (3, 12), (4, 60)]
    ],
    "queue_deliveries": [
        make_delivery("b", 10, 1, make_payload(1), pull_id=2),
        make_delivery("a", 10, 1, make_payload(1), pull_id=1, receiver=2),
        make_delivery("c", 55, 4, b"junk"),
        make_delivery("d", 70, 9, make_payload(2), pull_id=3),
        make_delivery("e", 80, 9, make_payload(2)),
        make_delivery("f", 80),
    ],
    "receiver_pulls": [(1, "t", 2, START, 200, None), (2, "t", 1, START, 200, START)],
}

# Plan name -> (input tables, expected rows).
EXAMPLES = {
    "running_user_state": (
        COUNTING_TABLES,
        [
            (timestamp_at(0), 1, 3, 3),
            (timestamp_at(10), 1, 1, 4),
            (timestamp_at(30), 1, 1, 5),
        ]
        + [(timestamp_at(-10), 2, 1, 1), (timestamp_at(20), 3, 1, 1)],
    ),
    "entity_lookup_or_default": (
        COUNTING_TABLES,
        [
            (
                1,
                "main/example/ExampleUserStats/1",
                True,
                5,
                3,
                timestamp_at(10),
                "user 1",
                "pro",
            ),
            (2, "main/example/ExampleUserStats/2", False, 1, 1, None, None, None),
            (
                3,
                "main/example/ExampleUserStats/3",
                True,
                1,
                None,
                None,
                "user 3",
                "pro",
            ),
        ],
    ),
    "store_change_feed": (
        COUNTING_TABLES,
        [
            (timestamp_at(0), 1, "update", 3, 3),
            (timestamp_at(10), 1, "update", 3, 4),
            (timestamp_at(30), 1, "update", 4, 5),
            (timestamp_at(-10), 2, "insert", None, 1),
            (timestamp_at(20), 3, "update", None, 1),
        ],
    ),
    "stale_entities": (
        COUNTING_TABLES,
        [
            (1, timestamp_at(10), 1, timestamp_at(35), timestamp_at(35)),
            (3, None, 1, timestamp_at(20), timestamp_at(20)),
        ],
    ),
    "window_length_tradeoff": (
        COUNTING_TABLES,
        [
            (10, 5, 5, 1, 7 / 5),
            (60, 2, 3, 2, 7 / 3),
            (300, 2, 3, 2, 7 / 3),
            (3600, 2, 3, 2, 7 / 3),
        ],
    ),
    "reconcile_store": (
        {
            "action_log": COUNTING_TABLES["action_log"]
            + make_actions(5, 0)
            + make_actions(6, 0),
            "user_entities": [
                *COUNTING_TABLES["user_entities"],
                make_entity(5, 1),
                make_entity(6, 2),
            ],
        },
        [
            (1, 5, 3, 2, "behind"),
            (2, 1, None, None, "missing"),
            (3, 1, None, None, "unset"),
            (4, 0, 7, -7, "idle"),
            (5, 1, 1, 0, "equal"),
            (6, 1, 2, -1, "ahead"),
        ],
    ),
    "merge_run_states": (
        {
            "state_log": make_saved_states(
                1, (9, 0, 50), (9, 1, 4), (9, 1, 6), (9, 1, 6), (2, 5, 2**31 - 1)
            )
            + make_saved_states(2, (9, 0, 8), (9, 1, -3))
        },
        [(1, 2**31 + 5, 2, timestamp_at(5)), (2, -3, 1, timestamp_at(1))],
    ),
    "counter_reset_audit": (
        {
            "state_log": make_saved_states(
                1, (1, 0, 9), (2, 0, 4), (2, 0, 4), (2, 1, 4), (2, 2, 3)
            )
            + make_saved_states(2, (1, 0, 2**31 - 1), (1, 1, -(2**31)))
        },
        [
            (1, 2, timestamp_at(0), 4, 9, 5, "restart"),
            (1, 2, timestamp_at(2), 3, 4, 1, "other"),
            (2, 1, timestamp_at(1), -(2**31), 2**31 - 1, 2**32 - 1, "overflow"),
        ],
    ),
    "top_users_in_store": (
        {
            "user_entities": RANKING_TABLES["user_entities"]
            + [make_entity(user_id, 1) for user_id in range(100, 197)]
        },
        [
            (*OWN_SCOPE, 1, 0, 5, "user 0"),
            (*OWN_SCOPE, 2, 2, 5, "user 2"),
            *(
                (*OWN_SCOPE, user_id - 97, user_id, 1, f"user {user_id}")
                for user_id in range(100, 197)
            ),
            (*OWN_SCOPE, 100, 4, 0, "user 4"),
            (*OTHER_SCOPE, 1, 1, 2, "user 1"),
        ],
    ),
    "user_rank_in_store": (
        RANKING_TABLES,
        [
            (*OWN_SCOPE, 0, 5, 1, 1.0),
            (*OWN_SCOPE, 2, 5, 1, 1.0),
            (*OWN_SCOPE, 4, 0, 3, 0.5),
            (*OWN_SCOPE, 1, -1, 4, 0.25),
            (*OTHER_SCOPE, 1, 2, 1, 1.0),
        ],
    ),
    "window_update_preview": (
        {
            "queue_deliveries": [
                make_delivery(f"a{n}", 0, payload=make_payload(n % 12 - 1))
                for n in range(13)
            ]
            + [
                make_delivery("b", 10, payload=make_payload(99)),
                make_delivery("c", 10, payload=b"{}"),
            ]
        },
        [
            (timestamp_at(0), 1, -1, 2, 2),
            *((timestamp_at(0), n + 2, n, 1, 2) for n in range(9)),
            (timestamp_at(10), 1, 99, 1, 0),
        ],
    ),
    "stream_burst_alerts": (
        {
            "action_log": make_actions(1, *[30, 80 - MICROSECOND_IN_SECS] * 15)
            + make_actions(2, *[30, 90] * 15)
            + make_actions(3, *[0] * 29)
        },
        [(timestamp_at(20), 1, 30), (timestamp_at(30), 1, 30)],
    ),
    "stream_hourly_top_users": (
        {
            "action_log": [row for n in range(12) for row in make_actions(n, 0)]
            + make_actions(11, HOUR - MICROSECOND_IN_SECS, HOUR)
        },
        [
            (timestamp_at(0), 1, 11, 2),
            *((timestamp_at(0), n + 2, n, 1) for n in range(9)),
            (timestamp_at(HOUR), 1, 11, 1),
        ],
    ),
    "stream_decayed_activity": (
        {
            "action_log": make_actions(1, 0, DAY, 2 * DAY, 2 * DAY)
            + make_actions(2, -5000 * DAY, 0)
            + make_actions(None, 0)
        },
        [(1, timestamp_at(2 * DAY), 2.75), (2, timestamp_at(0), 1.0)],
    ),
    "salvage_quarantined_messages": (
        {
            "queue_deliveries": [
                make_delivery(text, 0, payload=text.encode())
                for text in [
                    '{"userId":7}',
                    '{"userId":"007"}',
                    '{"userId":7,"timestamp":"now"}',
                    '{"userId":"-2147483648"}',
                    '{"userId":"2147483648"}',
                    '{"userId":" 7"}',
                    '{"userId":"+7"}',
                    '{"userId":"7\\"}"}',
                    '{"userId":7.0}',
                    '{"userId":"7"',
                    '[{"userId":7}]',
                ]
            ]
        },
        [(7, 1, 2, 3), (-(2**31), 0, 1, 1)],
    ),
    "bounded_pull_plan": (
        {
            "queue_deliveries": [
                make_delivery(f"{n:03}", 0, payload=b"xy") for n in range(500)
            ]
            + [make_delivery("early", -1), make_delivery("other", 0, topic="T")]
        },
        [("t", 0, 500, "early", "498", 998), ("t", 1, 1, "499", "499", 2)]
        + [("T", 0, 1, "other", "other", 0)],
    ),
    "redelivered_messages": (
        PUBLISHING_TABLES,
        [
            (1, 2, 2, timestamp_at(10), timestamp_at(10), "not_acknowledged"),
            (9, 2, 1, timestamp_at(70), timestamp_at(80), "unlogged"),
        ],
    ),
    "lost_messages": (PUBLISHING_TABLES, [("t", timestamp_at(0), 3, 2, 2, 3)]),
    "queue_backlog": (
        PUBLISHING_TABLES,
        [
            ("t", timestamp_at(0), 2, 0, 2),
            ("t", timestamp_at(10), 1, 1, 2),
            ("t", timestamp_at(60), 1, 1, 2),
        ],
    ),
    "audit_counter_run": (PUBLISHING_TABLES, [("t", 4, 2, 1, 2, 1, 1, 4, 1)]),
    "republished_events": (
        {
            "queue_deliveries": [
                make_delivery(
                    f"{n}",
                    0,
                    message_id,
                    b'{"userId":%d,"timestamp":%d}' % (user_id, event_ms),
                )
                for n, (user_id, event_ms, message_id) in enumerate(
                    [
                        (1, 5, 1),
                        (1, 5, 1),
                        (1, 5, 2),
                        (1, 5, 3),
                        (1, 5, None),
                        (2, 0, 4),
                        (3, 5, 5),
                    ]
                )
            ]
            + [make_delivery("no clock", 0, 6, make_payload(2))]
        },
        [("t", 1, 1, 2, 1), ("t", 2, 0, 0, 2)],
    ),
    "receiver_outages": (
        {
            "receiver_pulls": [
                (pull_id, "t", 1, epoch_micros_at(pull_id // 2), status, None)
                for pull_id, status in [
                    (0, 429),
                    (1, None),
                    (1, None),
                    (2, 200),
                    (3, 503),
                ]
            ]
        },
        [
            (0, "t", 1, timestamp_at(0), timestamp_at(0), 2, 1, timestamp_at(1)),
            (3, "t", 1, timestamp_at(1), timestamp_at(1), 1, 0, None),
        ],
    ),
    "monthly_usage": (
        {
            "queue_deliveries": [
                make_delivery(f"{secs}", secs, payload=make_payload(1))
                for secs in (0, 9, 10)
            ]
            + [
                make_delivery("february", 4 * DAY - MICROSECOND_IN_SECS, payload=b"?"),
                make_delivery("march", 4 * DAY),
            ]
        },
        [
            ("t", dt.date(2024, 2, 1), 4, 37, 2, 1),
            ("t", dt.date(2024, 3, 1), 1, 0, 0, 0),
        ],
    ),
    "late_event_profile": (
        {
            "action_log": make_actions(1, 0, happened=500)
            + make_actions(1, 5, happened=-9999)
            + [
                row
                for secs in (-10, -10.001, -61)
                for row in make_actions(None, 10, happened=secs)
            ]
        },
        [(date_at(0), 10, 5, 2), (date_at(0), 60, 5, 1)]
        + [(date_at(0), delay, 5, 0) for delay in (600, HOUR, DAY)],
    ),
    "event_type_audit": (
        {
            "action_log": make_actions(1, 0, 0)
            + make_actions(1, 0, kind="View")
            + make_actions(2, 0, kind=None)
            + make_actions(None, 0)
        },
        [
            ("view", True, 2, 1, 0.5),
            ("View", False, 1, 1, 0.25),
            (None, False, 1, 1, 0.25),
        ],
    ),
    "message_field_census": (
        {
            "queue_deliveries": [
                make_delivery("a", 0, payload=b'{"userId":1,"userId":"1","a":{"b":1}}'),
                make_delivery("b", 5, payload=b'{"userId":"x"}'),
                make_delivery("c", 9, payload=b'{"userId":'),
            ]
        },
        [("t", "userId", "string", 2, timestamp_at(0), timestamp_at(5), True)]
        + [("t", "a", "object", 1, timestamp_at(0), timestamp_at(0), False)],
    ),
    "action_count_histogram": (
        {
            "action_log": make_actions(1, 0)
            + make_actions(2, 0, 0)
            + make_actions(3, 0, 0, 0)
            + make_actions(4, 0, 0, 0, 0)
        },
        [(1, 1, 1, 1.0), (2, 2, 5, 0.9), (4, 1, 4, 0.4)],
    ),
    "active_users_by_day": (
        {
            "action_log": make_actions(1, 0, DAY - MICROSECOND_IN_SECS)
            + make_actions(2, 6 * DAY, 7 * DAY)
            + make_actions(3, 28 * DAY)
        },
        [
            (date_at(0), 2, 1, 1, 1),
            (date_at(6), 1, 1, 2, 2),
            (date_at(7), 1, 1, 1, 2),
            (date_at(28), 1, 1, 1, 2),
        ],
    ),
    "weekly_retention": (
        {
            "action_log": make_actions(1, 0, 14 * DAY)
            + make_actions(2, 7 * DAY - MICROSECOND_IN_SECS)
            + make_actions(3, 7 * DAY)
        },
        [
            (date_at(0), 0, 2, 2, 1.0),
            (date_at(0), 2, 2, 1, 0.5),
            (date_at(7), 0, 1, 1, 1.0),
        ],
    ),
    "view_like_comment_funnel": (
        {
            "action_log": path(1, view=[1], like=[0, 2, 4], comment=[3])
            + path(2, view=[1], like=[0, 3], comment=[3])
            + path(3, view=[1], like=[1, DAY], comment=[2])
        },
        [(date_at(0), 3, 2, 1)],
    ),
    "action_transitions": (
        {
            "action_log": path(
                1, view=[0, 0], like=[0], share=[1800], comment=[3600.001]
            )
            + make_actions(2, 1)
        },
        [("like", "view", 1, 1.0), ("view", "view", 1, 0.5), ("view", "other", 1, 0.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp("example") for name in EXAMPLES}

    def run_plan(name):
        return PLANS[name](
            spark, write_tables(input_dirs[name], EXAMPLES[name][0])
        ).collect()

    with side_by_side(request, run_plan) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(request, results, name):
    rows = results[request.node.nodeid].result()
    assert Counter(map(tuple, rows)) == Counter(EXAMPLES[name][1])
