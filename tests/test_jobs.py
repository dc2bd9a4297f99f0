"""Tests for the output and idempotency of batch write jobs."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

from actiontally.functions.clock import DAY
from actiontally.jobs.loading import DailyTotals, backfill, load_valid_files
from actiontally.jobs.maintenance import expire_idle, restore_totals
from actiontally.plans.common import (
    SCOPE,
    create_empty_store,
    create_seeded_store,
    read_stored_totals,
)
from actiontally.sinks.quarantine import Quarantine
from actiontally.sources.synthetic import generate_synthetic_events
from actiontally.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.running import timestamp_at


def test_backfill_replaces_totals_and_is_idempotent(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "archive/2024").mkdir(parents=True)
    (tmp_path / "archive/a.json").write_bytes(
        b'{"userId":1}\r\n{"userId":\n\n{"userId":\r2}\n'
    )
    (tmp_path / "archive/2024/b.json").write_bytes(b'{"userId":1,"eventId":"\xff"}')
    store = create_empty_store(spark)
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    store.put(
        SCOPE,
        spark.createDataFrame([(1, 50), (3, 7)], "user_id BIGINT, num_actions BIGINT"),
    )
    for _ in range(2):
        assert (
            backfill(
                spark, str(tmp_path / "archive"), store, SCOPE, quarantine, "first"
            )
            == 2
        )
    assert collect_sorted_rows(read_stored_totals(store)) == [(1, 2), (2, 1), (3, 7)]
    rejects = quarantine.read().selectExpr("substring_index(file, '/', -1)", "message")
    assert collect_sorted_rows(rejects) == [("a.json", ""), ("a.json", '{"userId":')]

    (tmp_path / "archive/2024/b.json").write_text("junk")
    backfill(spark, str(tmp_path / "archive"), store, SCOPE, quarantine, "second")
    assert quarantine.read().filter("message = 'junk'").count() == 1


def test_strict_load_rejects_entire_file_with_invalid_line(spark, tmp_path):
    lines_by_file = {1: ['{"userId":1}', '{"userId":1}'], 2: ['{"userId":2}', "", "{}"]}
    lines = spark.createDataFrame(
        [
            (file_id, n, timestamp_at(0), text)
            for file_id in lines_by_file
            for n, text in enumerate(lines_by_file[file_id], 1)
        ],
        "file_id BIGINT, line_no INT, landed_at TIMESTAMP, message STRING",
    )
    load_results = load_valid_files(lines, str(tmp_path))
    assert collect_sorted_rows(load_results) == [
        (1, 2, 0, None, True, 1),
        (2, 3, 2, 2, False, 0),
    ]
    events = spark.read.parquet(str(tmp_path / "events"))
    assert collect_sorted_rows(events.select("file_id", "line_no", "user_id")) == [
        (1, 1, 1),
        (1, 2, 1),
    ]


def test_daily_load_skips_already_loaded_days(spark, tmp_path):
    def make_action_log(*actions):
        rows = [(user, timestamp_at(day * DAY)) for user, day in actions]
        return spark.createDataFrame(rows, "user_id BIGINT, arrived_at TIMESTAMP")

    monday = dt.date(2024, 2, 26)
    thursday = dt.date(2024, 2, 29)
    totals = DailyTotals(spark, str(tmp_path))
    totals.load_through(make_action_log((1, 0), (1, 0.5), (2, 0), (1, 1)), monday)
    without_monday = make_action_log((1, 1), (1, 3), (None, 3), (3, 3.5), (3, 4))
    for day in (thursday, thursday, monday):
        totals.load_through(without_monday, day)
    assert collect_sorted_rows(totals.read()) == [
        (1, 4, 3, thursday),
        (2, 1, 1, monday),
        (3, 1, 1, thursday),
    ]
    assert totals.version == 1


def test_restore_and_expire_preserve_properties_and_are_idempotent(spark, awkward_dir):
    store = create_seeded_store(spark, awkward_dir)
    for job, table in [(expire_idle, "action_log"), (restore_totals, "state_log")]:
        assert job(store, SCOPE, read_table(spark, awkward_dir, table)) > 0
        assert job(store, SCOPE, read_table(spark, awkward_dir, table)) == 0
    before = read_table(spark, awkward_dir, "user_entities").drop(
        "num_actions", "updated"
    )
    after = store.read().select(*before.columns)
    assert collect_sorted_rows(
        after.join(before, store.key, "left_semi")
    ) == collect_sorted_rows(before.join(after, store.key, "left_semi"))


def test_synthetic_events_have_known_users_and_types_and_current_timestamps(spark):
    start_ms = int(time.time() * 1000)
    users, event_types, timestamps = map(
        Counter, zip(*generate_synthetic_events(spark).collect())
    )
    assert users.total() == 1000 and set(users) == set(range(1, 11))
    assert set(event_types) == {"view", "like", "comment"}
    assert start_ms <= min(timestamps) and max(timestamps) <= time.time() * 1000


def test_seeded_synthetic_events_are_deterministic(spark):
    first_run, same_seed_run, other_seed_run = (
        generate_synthetic_events(spark, 50, seed=seed).drop("event_ms").collect()
        for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run
