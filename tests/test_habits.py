"""Returns, monthly history, discounts, reorders and placement in stored segments."""

import datetime
import os
import random
from collections import defaultdict

import pytest

from basketry.operators import habits
from basketry.plans import habits as jobs
from basketry.sources.tables import read_customer_segments
from tests.frames import assert_same_rows, duck

DAY = datetime.datetime(2025, 1, 1)
CASES = [(jobs.customer_history, jobs.CUSTOMER_HISTORY_SQL), (jobs.discount_shoppers, jobs.DISCOUNT_SHOPPERS_SQL),
         (jobs.replenishment_reminders, jobs.REPLENISHMENT_REMINDERS_SQL), (jobs.assign_segments, jobs.ASSIGN_SEGMENTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    expected = duck(tables_dir, sql)
    assert len(expected)
    assert_same_rows(job(spark, tables_dir).toPandas(), expected, rel=1e-8, abs_tol=1e-8)


def test_returns_take_units_from_the_latest_purchases(spark):
    rng = random.Random(4)
    events = [(str(rng.randrange(3)), str(rng.randrange(4)), DAY + datetime.timedelta(hours=rng.randrange(40)), rng.choice([-4, -2, -1, 1, 2, 3]))
              for _ in range(400)]
    schema = "CustomerID string, StockCode string, InvoiceDate timestamp_ntz, Quantity long"
    bought = spark.createDataFrame([e for e in events if e[3] > 0], schema).selectExpr("*", "Quantity * 2.0D AS TotalPrice")
    traced = habits.returns_by_purchase(bought, spark.createDataFrame([e for e in events if e[3] < 0], schema)).persist()

    # One entry per unit: the time at which it was bought.
    stacks, returned, unmatched, total = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for customer, code, at, quantity in sorted(events, key=lambda e: (e[2], e[3] < 0)):
        stack = stacks[customer, code]
        if quantity > 0:
            stack += [at] * quantity
            total[customer, code, at] += quantity
        for _ in range(-quantity):
            if stack:
                returned[customer, code, stack.pop()] += 1
            else:
                unmatched[customer, code, at] += 1
    found = {tuple(r[:3]): r for r in habits.purchases_after_returns(traced).collect()}
    assert {key: (r.Quantity, r.Returned) for key, r in found.items()} == {key: (n, returned[key]) for key, n in total.items()}
    assert all(r.NetRevenue == pytest.approx(2.0 * (r.Quantity - r.Returned)) for r in found.values())
    assert {tuple(r[:3]): r.Unmatched for r in habits.unmatched_returns(traced).collect()} == dict(unmatched)


def test_returns_sent_again_change_nothing(spark, data_root, scratch_dir):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "invoice_lines.parquet"))
    once = jobs.trace_returns(lines, f"{scratch_dir}/once").toPandas()
    twice = jobs.trace_returns(lines.union(lines), f"{scratch_dir}/twice").toPandas()
    assert len(once) and once.Returned.sum() > 0
    assert_same_rows(twice, once)


def test_customers_without_stored_segments_have_none(spark, data_root):
    stored = read_customer_segments(spark, os.path.join(data_root, "odd"))
    placed = jobs.place_in_segments(stored, stored.limit(0)).collect()
    assert placed and all(row.Segment is None and row.Distance is None for row in placed)
