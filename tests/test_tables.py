"""Tests for table sinks: upserts, deletes, idempotent and failed writes, and compaction."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid
from contextlib import contextmanager

import pytest
from pyspark.errors import (
    AnalysisException,
    SparkRuntimeException,
    UnsupportedOperationException,
)
from pyspark.sql.functions import col, lit

from actiontally.files import HadoopFileSystem
from actiontally.functions.keys import EntityScope
from actiontally.operators.counting import sum_by
from actiontally.sinks import tables
from actiontally.sinks.entities import EntityStore, to_entities
from actiontally.sinks.external import ExternalStore, build_write_requests
from actiontally.sinks.merging import MergeTableStore
from actiontally.sinks.tables import AppendTable, KeyedTable, RollupTable
from tests.comparing import collect_sorted_rows
from tests.running import timestamp_at, get_physical_plan

SCOPE = EntityScope("main")
COUNTS_SCHEMA = "id BIGINT, n BIGINT"


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "id", "if(id < 7, id, raise_error('x')) AS n"
    )


@pytest.mark.parametrize(
    "kind, write", [(AppendTable, AppendTable.append), (RollupTable, RollupTable.add)]
)
def test_writes_are_atomic_and_idempotent(spark, tmp_path, kind, write):
    def open_table():
        return kind(spark, str(tmp_path), COUNTS_SCHEMA)

    assert collect_sorted_rows(open_table().read()) == []
    write(open_table(), spark.createDataFrame([(1, 1)], COUNTS_SCHEMA), "first")
    with pytest.raises(SparkRuntimeException):
        write(open_table(), make_failing_df(spark), "second")
    assert collect_sorted_rows(open_table().read()) == [(1, 1)]
    for n in (2, 99):
        stored_df = write(
            open_table(), spark.createDataFrame([(2, n)], COUNTS_SCHEMA), "second"
        )
        assert collect_sorted_rows(stored_df) == [(2, 2)]
    assert collect_sorted_rows(open_table().read()) == [(1, 1), (2, 2)]


def test_keyed_table_upserts_and_deletes_match_dict_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    rng = random.Random(2)
    columns = ["a", "b", "odd name"]
    table, expected = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"]), {}
    for step in range(14):
        keys = rng.sample(range(8), 3)
        if step % 4 == 3:
            table.delete(spark.createDataFrame([(key,) for key in keys], "id BIGINT"))
            expected = {key: row for key, row in expected.items() if key not in keys}
        else:
            name, rows = columns[step % 3], [
                (key, rng.choice([None, step, step])) for key in keys
            ]
            table.upsert(
                spark.createDataFrame(rows, f"id BIGINT, `{name}` INT").coalesce(1)
            )
            for key, value in rows:
                expected.setdefault(key, dict.fromkeys(columns))[name] = value
    actual = {
        row.id: {name: row[name] for name in columns} for row in table.read().collect()
    }
    assert actual == expected


@pytest.mark.parametrize("num_rows, num_kept", [(3, 2), (100_000, 3)])
def test_compaction_keeps_tombstone_only_until_row_is_purged(
    spark, tmp_path, monkeypatch, num_rows, num_kept
):
    # A small base part is compacted with the changes; a large one is not rewritten.
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.replace(spark.range(num_rows, numPartitions=1))
    table.delete(spark.range(1, numPartitions=1))
    table.upsert(spark.range(1, 3, numPartitions=1))
    [compacted_path] = tmp_path.glob("v*-3")
    assert spark.read.parquet(str(compacted_path)).count() == num_kept
    assert table.read().count() == num_rows - 1


def test_writer_cleans_up_only_its_own_superseded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    monkeypatch.setattr(tables, "RETAIN_SECS", 0)
    increment_df = spark.sql("SELECT 1L AS id, 1L AS n")
    old_writer, new_writer = (
        RollupTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by("id")) for _ in range(2)
    )
    old_writer.add(increment_df)
    existing_paths = set(tmp_path.iterdir())
    for _ in range(9):
        new_writer.add(increment_df)
    assert collect_sorted_rows(new_writer.read()) == [(1, 10)]
    assert (
        existing_paths < set(tmp_path.iterdir()) and len(list(tmp_path.iterdir())) <= 5
    )


def test_directory_listing_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a,b {c}"
    names = [" ", "%41", "x,y}"]
    fs = HadoopFileSystem(spark, str(directory))
    assert fs.names(str(directory)) == fs.names(str(tmp_path)) == []
    for name in names:
        fs.make_folder(f"{directory}/{name}")
    assert fs.names(str(directory)) == fs.names(f"file://{directory}/") == names


def test_preexisting_directory_cannot_be_claimed_or_removed(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.claim(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.remove(str(tmp_path))
    assert tmp_path.exists()


def test_upserting_totals_preserves_other_properties_and_scopes(spark, tmp_path):
    store = EntityStore(spark, str(tmp_path))
    initial_df = spark.createDataFrame(
        [(1, 100, timestamp_at(0), ["a", None]), (2, 200, timestamp_at(0), [])],
        "user_id BIGINT, num_actions BIGINT, updated TIMESTAMP, tags ARRAY<STRING>",
    )
    other_scope = EntityScope("main", kind=SCOPE.kind.lower())
    store.put(SCOPE, initial_df)
    store.put(other_scope, initial_df)
    start = dt.datetime.now()
    totals_df = spark.createDataFrame(
        [(1, 5), (3, 2**40)], "user_id BIGINT, num_actions BIGINT"
    )
    assert store.put(SCOPE, totals_df) == 2

    schema = "num_actions BIGINT, updated TIMESTAMP, tags ARRAY<STRING>"
    scoped_df = store.properties(SCOPE, schema).withColumn(
        "updated", col("updated") >= start
    )
    assert collect_sorted_rows(scoped_df) == [
        (1, 5, True, ["a", None]),
        (2, 200, False, []),
        (3, 2**40, True, None),
    ]
    assert collect_sorted_rows(
        store.properties(other_scope, schema)
    ) == collect_sorted_rows(initial_df)


def test_unscoped_store_reads_by_custom_id_without_aggregating_wide_rows(
    spark, tmp_path
):
    store = EntityStore(spark, str(tmp_path), id_column="customer", scoped=False)
    store.replace(spark.sql("SELECT 1L AS customer, 'long' AS about"))
    for total in (4, 5):
        store.put(
            SCOPE,
            spark.range(1, 3).selectExpr("id AS user_id", f"{total}L AS num_actions"),
        )
    entities_df = store.properties(SCOPE, "num_actions BIGINT, about STRING")
    aggregates = [
        line
        for line in get_physical_plan(entities_df).splitlines()
        if "Aggregate" in line
    ]
    assert aggregates and not any("about" in line for line in aggregates)
    assert collect_sorted_rows(entities_df) == [(1, 5, "long"), (2, 5, None)]


@pytest.mark.parametrize(
    "num_users, sizes", [(0, []), (499, [499]), (500, [500]), (1001, [1, 500, 500])]
)
def test_external_store_writes_full_batches_and_remainder(
    spark, tmp_path, num_users, sizes
):
    @contextmanager
    def connect():
        yield lambda batch: (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps(batch, default=str)
        )

    totals_df = spark.range(num_users, numPartitions=1).selectExpr(
        "id AS user_id", "1 AS num_actions"
    )
    assert ExternalStore(connect).put(SCOPE, totals_df) == num_users
    batches = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(map(len, batches)) == sizes
    keys = sorted(
        (entity["user_id"], entity["key_kind"]) for batch in batches for entity in batch
    )
    assert keys == [(user_id, "ExampleUserStats") for user_id in range(num_users)]


def test_write_requests_fill_batches_under_partition_skew(spark):
    user_ids = [-1, 39, *range(0, 20 * 1201, 20)]
    totals_df = spark.createDataFrame(
        [(user_id, 1) for user_id in user_ids], "user_id BIGINT, num_actions INT"
    )
    requests = sorted(build_write_requests(totals_df).collect())
    sizes = [
        (partition, index, len(entities)) for partition, index, entities in requests
    ]
    assert sizes == [(0, 0, 500), (0, 1, 500), (0, 2, 201), (19, 0, 2)]
    assert sorted(
        entity.user_id for row in requests for entity in row.entities
    ) == sorted(user_ids)


def test_merge_rejects_unknown_columns_and_plain_parquet_tables(spark):
    totals_df = spark.sql("SELECT 1L AS user_id, 2L AS num_actions")
    to_entities(SCOPE, totals_df).withColumn("tier", lit("pro")).write.saveAsTable(
        "entities"
    )
    with pytest.raises(AnalysisException, match="unknown"):
        MergeTableStore("entities").put(SCOPE, totals_df.withColumn("unknown", lit(1)))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        MergeTableStore("entities").put(SCOPE, totals_df)
