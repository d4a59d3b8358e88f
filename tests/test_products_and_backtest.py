"""Product companions, recommendations, the forecast backtest, and fits with two peaks or no rows."""

import datetime
import os

import numpy as np
import pyarrow as pa
import pytest

from basketry.operators import products
from basketry.plans import lines

DAY = datetime.datetime(2025, 1, 1)
CLEAN = "CustomerID string, InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz, TotalPrice double"


def clean_lines(spark, rows):
    return spark.createDataFrame([(c, i, s, DAY + datetime.timedelta(days=d), p) for c, i, s, d, p in rows], CLEAN)


@pytest.fixture
def baskets(spark):
    return clean_lines(spark, [
        ("1", "A", "10", 0, 1.0), ("1", "A", "20", 0, 1.0), ("1", "A", "20", 0, 2.0), ("1", "A", "SHIP", 0, 5.0),
        ("2", "B", "10", 0, 1.0), ("2", "B", "20", 0, 1.0), ("2", "B", "30", 0, 1.0),
        ("3", "C", "10", 0, 1.0),
        ("4", "D", "40", 0, 1.0),
    ])


def test_companions_count_baskets_not_lines(baskets):
    rows = {(r.StockCode, r.rank): (r.AlsoBought, r.BasketsTogether) for r in products.also_bought(baskets).collect()}
    assert rows == {("10", 1): ("20", 2), ("10", 2): ("30", 1), ("20", 1): ("10", 2), ("20", 2): ("30", 1),
                    ("30", 1): ("10", 1), ("30", 2): ("20", 1)}


def test_recommendations_leave_out_what_was_bought(baskets):
    rows = {(r.CustomerID, r.rank): (r.StockCode, r.Score) for r in products.recommend_products(baskets).collect()}
    ten_twenty, ten_thirty, twenty_thirty = 2 / np.sqrt(6), 1 / np.sqrt(3), 1 / np.sqrt(2)
    assert rows == {("1", 1): ("30", round(ten_thirty + twenty_thirty, 6)),
                    ("3", 1): ("20", round(ten_twenty, 6)), ("3", 2): ("30", round(ten_thirty, 6))}


def test_recommendations_do_not_depend_on_the_blocks(spark, monkeypatch):
    random = np.random.default_rng(2)
    many = clean_lines(spark, [(str(c), str(i), str(s), 0, 1.0) for c, i, s in random.integers(0, [40, 3, 60], (900, 3)).tolist()])
    whole = sorted(products.recommend_products(many).collect())
    monkeypatch.setattr(products, "GROUP_CUSTOMERS", 15)
    monkeypatch.setattr(products, "BLOCK_ENTRIES", 1500)
    assert sorted(products.recommend_products(many).collect()) == whole


def test_scores_do_not_depend_on_products_multiplied_at_a_time(monkeypatch):
    random = np.random.default_rng(3)
    pairs = sorted({(a, b) for a, b in random.integers(0, 50, (600, 2)).tolist() if a != b})
    bought = pa.table({"CustomerID": [str(c) for c, _ in pairs[::7]], "StockCode": [str(p) for _, p in pairs[::7]]})
    likeness = pa.table({"StockCode": [str(a) for a, _ in pairs], "AlsoBought": [str(b) for _, b in pairs],
                         "likeness": random.random(len(pairs))})
    whole = products.score_products(bought, likeness, 5)
    monkeypatch.setattr(products, "PRODUCT_STEP", 7)
    assert products.score_products(bought, likeness, 5).equals(whole)


def test_likeness_is_arranged_once_for_all_groups_of_customers(monkeypatch):
    class Held:
        value = pa.table({"StockCode": [str(a) for a in range(30) for _ in range(30)], "AlsoBought": [str(b) for _ in range(30) for b in range(30)],
                          "likeness": np.arange(900) / 900})

    long_columns, numbered = [], products._numbered
    monkeypatch.setattr(products, "GROUP_CUSTOMERS", 2)
    monkeypatch.setattr(products, "_numbered", lambda column: long_columns.append(len(column) >= 900) or numbered(column))
    batch = pa.record_batch({"CustomerID": [str(c) for c in range(20)], "codes": [[str(c), str(c + 1)] for c in range(20)]})
    scored = pa.Table.from_batches([*products._scorer(Held, 3)(iter([batch, batch]))])
    assert len(scored) == 2 * 20 * 3
    assert sum(long_columns) == 2


def test_products_of_an_empty_table(baskets):
    assert products.also_bought(baskets.limit(0)).collect() == []
    assert products.recommend_products(baskets.limit(0)).collect() == []
