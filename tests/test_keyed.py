"""Keyed tables: scans, lookups, inserts, confirmed overwrites, change feeds and pushdown."""

import pytest
from pyspark.sql import functions as F

from streamforge.operators.keyed import KeyedTable
from streamforge.plans import keyed
from tests.conftest import assert_same_rows

EXACT = [
    (keyed.keyed_scan, keyed.KEYED_SCAN_SQL),
    (keyed.keyed_insert_literal, keyed.KEYED_INSERT_LITERAL_SQL),
    (keyed.keyed_overwrite, keyed.KEYED_OVERWRITE_SQL),
    (keyed.keyed_upsert_batch, keyed.KEYED_UPSERT_BATCH_SQL),
    (keyed.lookup_key, keyed.LOOKUP_KEY_SQL),
    (keyed.lookup_value, keyed.LOOKUP_VALUE_SQL),
    (keyed.lookup_range_text, keyed.LOOKUP_RANGE_TEXT_SQL),
    (keyed.lookup_in_text, keyed.LOOKUP_IN_TEXT_SQL),
    (keyed.lookup_range_int, keyed.LOOKUP_RANGE_INT_SQL),
    (keyed.lookup_in_int, keyed.LOOKUP_IN_INT_SQL),
    (keyed.lookup_value_after_upsert, keyed.LOOKUP_VALUE_AFTER_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_second_identical_insert_changes_nothing(spark, sf_small, tmp_path):
    work = str(tmp_path / "insert")
    table = keyed.customer_table(spark, sf_small, work)
    row = keyed.literal_customer(spark, "ab" * 16, "Twice Inserted")
    table.upsert(row)
    once = sorted(map(tuple, table.read().collect()), key=str)
    table.upsert(row)
    assert sorted(map(tuple, table.read().collect()), key=str) == once


def test_overwrite_refuses_without_confirmation(spark, sf_small, tmp_path):
    table = keyed.customer_table(spark, sf_small, str(tmp_path / "overwrite"))
    before = table.read().count()
    with pytest.raises(PermissionError):
        table.overwrite(keyed.literal_customer(spark, "cd" * 16, "Only"), confirm_truncate=False)
    assert table.read().count() == before


def test_replayed_update_batch_changes_nothing(spark, sf_small, tmp_path):
    work = str(tmp_path / "replay")
    table = keyed.apply_name_updates(spark, sf_small, work)
    first = sorted(map(tuple, table.read().collect()), key=str)
    updates = spark.read.parquet(f"{sf_small}/name_updates.parquet")
    table.upsert(updates.select("cid", "full_name", "updated_at"), write_id="name-updates", order=keyed.name_update_order())
    assert sorted(map(tuple, table.read().collect()), key=str) == first


def test_superseded_name_does_not_match(spark, tmp_path):
    # Made-up customers for the test.
    base = spark.createDataFrame([("k1", "Old Name"), ("k2", "Other")], "cid string, full_name string")
    table = KeyedTable(spark, str(tmp_path / "names"), ["cid"], base.schema)
    table.upsert(base)
    updates = spark.createDataFrame(
        [("k1", "New Name", "2026-03-02 00:00:00"), ("k1", None, "2026-03-01 00:00:00"), ("k2", None, "2026-03-03 00:00:00"),
         ("k2", "Tied", "2026-03-03 00:00:00")],
        "cid string, full_name string, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    table.upsert(updates, order=keyed.name_update_order())
    current = {r["cid"]: r["full_name"] for r in table.read().collect()}
    assert current == {"k1": "New Name", "k2": None}
    assert table.read().where(F.col("full_name") == "Old Name").count() == 0


def test_key_filters_reach_the_scan(spark, sf_small):
    plans = [
        keyed.lookup_key(spark, sf_small, key="00")._jdf.queryExecution().executedPlan().toString(),
        keyed.lookup_in_text(spark, sf_small, keys=["a", "b"])._jdf.queryExecution().executedPlan().toString(),
        keyed.lookup_in_int(spark, sf_small, keys=[1, 2])._jdf.queryExecution().executedPlan().toString(),
    ]
    assert "PushedFilters: [IsNotNull(cid), EqualTo(cid,00)]" in plans[0]
    assert "In(cid, [a,b])" in plans[1]
    assert "In(user_id, [1,2])" in plans[2]


def test_key_filter_passes_the_latest_row_choice(spark, sf_small, tmp_path):
    table = keyed.customer_table(spark, sf_small, str(tmp_path / "pushdown"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = table.read().where(F.col("cid") == "00")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(cid,00)" in plan


def test_replaying_an_earlier_write_keeps_the_later_one(spark, tmp_path):
    row = lambda name: spark.createDataFrame([("k", name)], "cid string, full_name string")
    table = KeyedTable(spark, str(tmp_path / "names"), ["cid"], row("x").schema)
    table.upsert(row("old"), write_id="a")
    table.upsert(row("new"), write_id="b")
    table.upsert(row("old"), write_id="a")
    assert [tuple(r) for r in table.read().collect()] == [("k", "new")]
