"""Customer figures kept in streaming state: repeats, restarts, files that land twice and folding."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, features
from basketry.schemas import RAW_LINES_SCHEMA
from basketry.streaming import rfm_upsert
from tests.frames import assert_same_rows

JANUARY, MARCH = datetime(2025, 1, 5, 9), datetime(2025, 3, 5, 9)


def line(invoice, day, customer=7.0, country="France", item="mug", quantity=2):
    return (invoice, "S", item, quantity, day, 1.5, customer, country, day, "file")


FILES = [
    [line("1", JANUARY), line("1", JANUARY), line("9", JANUARY, customer=8.0)],
    [line("2", MARCH, country="Spain", item="toy", quantity=5), line("1", JANUARY)],
    [line("2", MARCH, country="Spain", item="toy", quantity=5), line(None, MARCH, item="bag"), line("3", MARCH, customer=None)],
    [line("1", JANUARY, country=None, item=None), line("4", MARCH, quantity=-2), line("5", MARCH, customer=9.0)],
]


def land(spark, landing, files):
    for rows in files:
        spark.createDataFrame(rows, RAW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture
def folders(scratch_dir):
    return [os.path.join(scratch_dir, name) for name in ("landing", "state", "checkpoint")]


def test_merged_files_equal_a_full_recomputation(spark, folders, monkeypatch):
    monkeypatch.setattr(rfm_upsert, "FOLD_EVERY", 3)
    landing, state, _ = folders
    for wave in (FILES[:1], FILES[1:3], FILES[3:], FILES[:2]):
        land(spark, landing, wave)
        merged = rfm_upsert.run_until_caught_up(spark, *folders, files_per_batch=1)
        every_line = cleaning.clean_transactions(spark.read.schema(RAW_LINES_SCHEMA).parquet(landing))
        assert_same_rows(merged.toPandas(), features.rfm(every_line).toPandas())
        assert_same_rows(rfm_upsert.customer_features(spark, state).toPandas(), features.customer_features(every_line).toPandas())
    assert [r.batch for r in spark.read.parquet(f"{state}/folds").orderBy("batch").collect()] == [2, 5]


def test_a_batch_writes_only_the_customers_it_touches(spark, folders):
    landing, state, _ = folders
    for file in FILES:
        land(spark, landing, [file])
        rfm_upsert.run_until_caught_up(spark, *folders)
    changes = spark.read.parquet(f"{state}/changes").groupBy("batch").agg(F.sort_array(F.collect_set("CustomerID")).alias("ids"))
    assert {r.batch: r.ids for r in changes.collect()} == {0: ["7", "8"], 1: ["7"], 2: ["7"], 3: ["7", "9"]}


def test_a_batch_that_runs_again_changes_nothing(spark, folders):
    landing, state, checkpoint = folders
    land(spark, landing, FILES[:3])
    before = rfm_upsert.run_until_caught_up(spark, *folders, files_per_batch=1).toPandas()
    # As if the job had stopped between the last write and its commit.
    os.remove(os.path.join(checkpoint, "commits", "2"))
    os.remove(os.path.join(checkpoint, "commits", ".2.crc"))
    assert_same_rows(rfm_upsert.run_until_caught_up(spark, *folders, files_per_batch=1).toPandas(), before)


def test_small_files_are_merged_together(spark, folders):
    landing, state, _ = folders
    land(spark, landing, [[line(str(number), JANUARY)] for number in range(60)])
    assert rfm_upsert.run_until_caught_up(spark, *folders).first().Frequency == 60
    assert [r.batch for r in spark.read.parquet(f"{state}/changes").select("batch").distinct().collect()] == [0]
