"""Equal-sized rank groups, feature profiles and their quantiles, on rows made up for the tests."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import drift, metrics, ranking
from churnkit.plans import drift as drift_plans
from churnkit.plans import feature_tables
from churnkit.sources import tables


@pytest.mark.parametrize("n_rows", [0, 1, 7, 10, 23, 400])
def test_lift_groups(spark, n_rows):
    draw = random.Random(n_rows)
    rows = [(i, float(draw.random() < 0.3), draw.choice([0.1, 0.2, 0.9, draw.random()])) for i in range(n_rows)]
    scored = spark.createDataFrame(rows, "customer_id long, label double, churn_probability double").repartition(5)
    found = {r.group: r for r in metrics.lift_table(scored).collect()}
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    size, larger = divmod(n_rows, 10)
    churners, start, captured = sum(r[1] for r in rows), 0, 0
    for group in range(1, 11):
        own = ordered[start:start + size + (group <= larger)]
        start += len(own)
        if not own:
            assert group not in found
            continue
        row, hits = found[group], sum(r[1] for r in own)
        captured += hits
        assert (row.customers, row.churners, row.min_probability, row.max_probability) == (len(own), hits, own[-1][2], own[0][2])
        assert row.churn_rate == pytest.approx(hits / len(own))
        assert row.lift == (pytest.approx(hits / len(own) / (churners / n_rows)) if churners else None)
        assert row.captured_share == (pytest.approx(captured / churners) if churners else None)


def test_ranks_over_many_partitions(spark):
    rows = spark.range(5000).select((F.xxhash64("id") % 700).alias("value"), "id").repartition(9)
    ranked = ranking.with_rank(rows, F.asc("value"), F.asc("id")).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(5000))
    assert [(r["value"], r["id"]) for r in ranked] == sorted((r["value"], r["id"]) for r in ranked)


def within_error(values, found, p):
    error = 0.01 + 1 / len(values)
    below, up_to = (sum(test(v) for v in values) / len(values) for test in (lambda v: v < found, lambda v: v <= found))
    return below <= p + error and up_to >= p - error


def test_quantiles_of_skewed_features(spark):
    draw = random.Random(4)
    rows = [(int(math.exp(draw.gauss(0, 4))), draw.choice([None, math.nan, 0.0, draw.gauss(0, 1)]), None) for _ in range(20_000)]
    table = spark.createDataFrame(rows, "skewed long, sparse double, empty int").repartition(13)
    profile = {r.feature: r for r in drift.feature_profile(table, table.columns).collect()}
    for i, name in enumerate(table.columns):
        values = [r[i] for r in rows if r[i] is not None and r[i] == r[i]]
        row = profile[name]
        assert (row.position, row.rows) == (i + 1, len(rows)) and row.null_share == pytest.approx(1 - len(values) / len(rows))
        assert row.mean == (pytest.approx(sum(values) / len(values)) if values else None)
        for quantile, p in drift.QUANTILES.items():
            assert within_error(values, row[quantile], p) if values else row[quantile] is None


def test_profile_of_an_empty_table(spark):
    rows = drift.feature_profile(spark.createDataFrame([], "a int, b double"), ["a", "b"]).collect()
    assert [(r.position, r.feature, r.rows, r.null_share, r.mean, r.q50) for r in rows] == [(1, "a", 0, None, None, None), (2, "b", 0, None, None, None)]


def test_drift_between_two_loads(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = {r.feature: r for r in drift_plans.feature_drift(spark, data_dir).collect()}
    assert list(sorted(found, key=lambda f: found[f].position)) == schemas.ORDER_TABLE_COLUMNS[2:] and len(found) == 32
    before = F.col("signal_date") < F.lit("2016-01-01").cast("timestamp_ntz")
    receipts, returns = (read(spark, data_dir).where(before) for read in (tables.receipt_lines, tables.return_lines))
    earlier = feature_tables.build_order_feature_table(tables.shoppers(spark, data_dir), receipts, returns, "2016-01-01 00:00:00").toPandas()
    for name, row in found.items():
        values = earlier[name].dropna().astype(float)
        assert row.previous_rows == row.current_rows == len(earlier)
        assert row.previous_mean == pytest.approx(values.mean()) and within_error(list(values), row.previous_q75, 0.75)
    assert found["tenure_days"].current_mean == pytest.approx(found["tenure_days"].previous_mean + 366)
