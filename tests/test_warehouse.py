import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from tests.support import to_sorted_lines, create_df, write_extract
from tillhouse.functions.money import MONEY
from tillhouse.sources.extract import Extract
from tillhouse.sources.folders import LockHeldError
from tillhouse.sources.reports import compute_control_totals
from tillhouse.sources.schemas import RAW_ORDERS
from tillhouse.sources.tables import (
    BOOLEAN,
    TEXT,
    TIMESTAMP,
    SchemaError,
    Table,
    conform_to_schema,
)

NOTES_TABLE = Table(
    "raw.notes", dict(id=TEXT, amount=MONEY), required=("id",), control="amount"
)
KEYED_TABLE = Table("silver.keyed", dict(id=TEXT, amount=MONEY), merge_key=("id",))
HOUR = timedelta(hours=1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id string, amount int", values)


def test_conform_to_schema_reorders_casts_and_fills_defaults(spark):
    table = Table(
        "t",
        dict(
            amount=MONEY, is_active=BOOLEAN, ingested_at=TIMESTAMP, loaded_at=TIMESTAMP
        ),
    )
    input_df = create_df(
        spark,
        "ingested_at timestamp_ntz, extra int, amount int",
        [(None, 0, 1), ("2020-01-01", 0, 2)],
    )
    assert to_sorted_lines(
        conform_to_schema(input_df, table, datetime(2024, 3, 31))
    ) == [
        "1.00 True 2024-03-31 00:00:00 2024-03-31 00:00:00",
        "2.00 True 2020-01-01 00:00:00 2024-03-31 00:00:00",
    ]
    with pytest.raises(SchemaError, match="loaded_at"):
        conform_to_schema(input_df, table)


def test_extract_with_missing_column_raises_schema_error(spark, tmp_path):
    path = Path(write_extract(tmp_path, {})) / "raw_orders.parquet"
    pq.write_table(pq.read_table(path).drop_columns("channel"), path)
    with pytest.raises(SchemaError, match="raw.orders lacks the columns channel"):
        Extract(spark, str(tmp_path)).read(RAW_ORDERS)


def test_replace_can_read_from_target_and_retains_superseded_folders(warehouse, rows):
    with pytest.raises(LookupError):
        warehouse.read(NOTES_TABLE)
    original_df = warehouse.replace(NOTES_TABLE, rows(("a", 1), ("b", 2)))
    old_folders = warehouse.folders(NOTES_TABLE)

    assert to_sorted_lines(
        warehouse.replace(NOTES_TABLE, original_df.filter("id = 'b'"))
    ) == ["b 2.00"]
    assert warehouse.superseded_folders(NOTES_TABLE) == old_folders
    assert original_df.count() == 2


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace(NOTES_TABLE, rows(("a", 1)))
    with pytest.raises(PySparkException, match="raw.notes.id is null"):
        warehouse.replace(NOTES_TABLE, rows(("b", 2), (None, 3)).repartition(2))
    assert to_sorted_lines(warehouse.read(NOTES_TABLE)) == ["a 1.00"]


def test_append_is_idempotent_per_load_id(warehouse, rows):
    for load_id, amount in [("2024/03.a", 1), ("next", 2), ("2024/03.a", 9)]:
        warehouse.append(NOTES_TABLE, rows(("a", amount)), load_id)
    assert to_sorted_lines(warehouse.read(NOTES_TABLE)) == ["a 1.00", "a 2.00"]
    assert to_sorted_lines(warehouse.read_load(NOTES_TABLE, "next")) == ["a 2.00"]
    assert to_sorted_lines(warehouse.read_before(NOTES_TABLE, "next")) == ["a 1.00"]
    assert to_sorted_lines(warehouse.read_before(NOTES_TABLE, "2024/03.a")) == []


def test_upsert_replaces_all_rows_for_matching_keys_across_rewrites(warehouse, rows):
    warehouse.upsert(
        KEYED_TABLE, rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), "start"
    )
    for step in range(5):
        warehouse.upsert(KEYED_TABLE, rows(("a", step), (None, step)), f"step {step}")
        warehouse.upsert(KEYED_TABLE, rows(("b", 99)), "start")
        assert to_sorted_lines(warehouse.read(KEYED_TABLE)) == [
            f"None {step}.00",
            f"a {step}.00",
            "b 3.00",
        ]
        assert len(warehouse.folders(KEYED_TABLE)) <= 3


def test_upsert_rewrites_only_affected_buckets(spark, warehouse, rows):
    warehouse.upsert(
        KEYED_TABLE, spark.range(20_000).selectExpr("id", "id AS amount"), "start"
    )
    for step in range(5):
        before = set(warehouse.folders(KEYED_TABLE))
        warehouse.upsert(
            KEYED_TABLE, rows(("9", -step - 1), (str(step), -1)), f"step {step}"
        )
        after, superseded = set(warehouse.folders(KEYED_TABLE)), set(
            warehouse.superseded_folders(KEYED_TABLE)
        )
        assert 1 <= len(before - after) == len(after - before) <= 2 < len(after)
        assert all({old, os.path.dirname(old)} & superseded for old in before - after)
        assert not any(
            {active, os.path.dirname(active)} & superseded for active in after
        )
    assert spark.read.parquet(*after).count() == 20_000
    assert to_sorted_lines(warehouse.read_load(KEYED_TABLE, "step 1")) == [
        "1 -1.00",
        "9 -2.00",
    ]
    snapshot_df = warehouse.read_before(KEYED_TABLE, "step 1")
    assert to_sorted_lines(snapshot_df.filter("amount < 0")) == ["0 -1.00", "9 -1.00"]
    expected_updates = [f"{step} -1.00" for step in range(5)] + ["9 -5.00"]
    assert (
        to_sorted_lines(warehouse.read(KEYED_TABLE).filter("amount < 0"))
        == expected_updates
    )
    assert warehouse.read(KEYED_TABLE).count() == 20_000


def test_read_rejects_unbucketed_keyed_table(warehouse, rows):
    warehouse.append(Table(KEYED_TABLE.name, KEYED_TABLE.columns), rows(("a", 1)), "1")
    with pytest.raises(ValueError, match="not in key buckets"):
        warehouse.read(KEYED_TABLE)


def test_append_rejects_merge_key_and_upsert_requires_it(warehouse, rows):
    with pytest.raises(ValueError, match="must be upserted"):
        warehouse.append(KEYED_TABLE, rows(), "1")
    with pytest.raises(ValueError, match="no merge key"):
        warehouse.upsert(NOTES_TABLE, rows(), "1")


def test_registered_tables_are_queryable_with_sql(spark, warehouse, rows):
    warehouse.replace(NOTES_TABLE, rows(("a", 1)))
    warehouse.append(NOTES_TABLE, rows(("b", 2)), "more")
    warehouse.register([NOTES_TABLE])
    assert to_sorted_lines(spark.sql("SELECT sum(amount) FROM raw.notes")) == ["3.00"]


def test_control_totals_include_empty_tables(warehouse, rows):
    warehouse.replace(NOTES_TABLE, rows())
    warehouse.replace(KEYED_TABLE, rows(("a", 1)))
    report = compute_control_totals(warehouse, [NOTES_TABLE, KEYED_TABLE])
    assert to_sorted_lines(report) == ["raw.notes 0 0.00", "silver.keyed 1 None"]


def test_lock_is_exclusive_and_released_on_error(warehouse):
    with pytest.raises(LockHeldError), warehouse.folder("_lock").lock(HOUR) as renew:
        renew()
        with warehouse.folder("_lock").lock(HOUR):
            pytest.fail("two holders")
    with warehouse.folder("_lock").lock(HOUR):
        pass


def test_lock_lease_is_renewed_automatically_while_held(warehouse):
    folder = warehouse.folder("_lock")
    lease = timedelta(seconds=3)
    with folder.lock(lease) as renew:
        time.sleep(4)
        with pytest.raises(LockHeldError), folder.lock(lease):
            pytest.fail("two holders")
        renew()


def test_write_is_not_committed_if_lock_expires_mid_write(spark, warehouse):
    with warehouse.locked() as locked_warehouse:
        lock_file = str(
            Path(warehouse.root, "_lock", *warehouse.folder("_lock").names())
        )

        @udf("int")
        def expire_lock(value):
            os.utime(lock_file, (0, 0))
            return value

        with pytest.raises(LockHeldError, match="lapsed"):
            locked_warehouse.replace(
                NOTES_TABLE, spark.range(1).withColumn("amount", expire_lock("id"))
            )
    assert warehouse.missing([NOTES_TABLE]) == ["raw.notes"]


def test_expired_lock_can_be_acquired_and_previous_holder_cannot_renew(warehouse):
    folder = warehouse.folder("_lock")
    with folder.lock(HOUR) as renew_first:
        os.utime(Path(warehouse.root, "_lock", *folder.names()), (0, 0))
        with folder.lock(HOUR), pytest.raises(LockHeldError, match="lapsed"):
            renew_first()
