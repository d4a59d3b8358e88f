"""The stored cube answers every choice of countries like the customers themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import cube, reports
from basketry.plans import segments
from basketry.sources.tables import read_customer_segments


def assert_quartiles(row, values):
    """Each quartile is one of the values, at most one rank or 1% of them from its place."""
    values = np.sort(np.array(values))
    for name, share in cube.QUARTILES.items():
        if not len(values):
            assert row[name] is None
            continue
        first, last = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right") - 1
        target = share * (len(values) - 1)
        assert first <= last
        assert max(first - target, target - last, 0) <= max(1, 0.01 * len(values))


@pytest.mark.parametrize("countries", [None, ["Germany"], ["United Kingdom", "France", "Nowhere"], []])
def test_any_countries_equal_the_summary_of_their_customers(spark, data_root, scratch_dir, countries):
    customers = read_customer_segments(spark, f"{data_root}/sf0.1")
    stored = cube.store_cube(customers, f"{scratch_dir}/cube")
    chosen = customers if countries is None else customers.where(F.col("PrimaryCountry").isin(countries))
    expected = [row.asDict() for row in reports.segment_summary(chosen).collect()]
    got = cube.report_countries(stored, countries).collect()
    assert [{name: row[name] for name in summary} for row, summary in zip(got, expected, strict=True)] == [
        pytest.approx(summary) for summary in expected]
    values = chosen.where("CLV_6m is not null").groupBy("Cluster_KMeans").agg(F.collect_list("CLV_6m").alias("values")).collect()
    values = {row.Cluster_KMeans: row["values"] for row in values}
    for row in got:
        assert_quartiles(row, values.get(row.Segment, []))


def test_cube_rows(spark, data_root):
    table = f"{data_root}/sf0.01"
    rows = segments.dashboard_cube(spark, table).collect()
    customers = read_customer_segments(spark, table).toPandas()
    groups = customers.groupby(["PrimaryCountry", "Cluster_KMeans"], dropna=False)
    assert len(rows) == groups.ngroups
    assert sum(row.Customers for row in rows) == len(customers)
    assert sum(row.TotalRevenue for row in rows) == pytest.approx(customers.Monetary.sum())
    for row in rows:
        own = customers[(customers.Cluster_KMeans == row.Segment) & (
            customers.PrimaryCountry.isna() if row.PrimaryCountry is None else customers.PrimaryCountry == row.PrimaryCountry)]
        assert row.CLVCustomers == own.CLV_6m.notna().sum()
        assert row.AvgRecency == pytest.approx(own.Recency.mean())
        assert_quartiles(row, own.CLV_6m.dropna())
    assert cube.figures(cube.build_cube(read_customer_segments(spark, table).limit(0))).collect() == []
