"""Hand-sized cases for NULLs, orphans, unknown codes and zero denominators.

All rows below are made up for the test. Cut-off: 2016-07-01.
"""

import datetime as dt

import pytest

from churnkit import schemas
from churnkit.operators import sessions
from churnkit.operators.customers import customer_keys
from churnkit.plans.feature_tables import build_order_feature_table, build_session_feature_table
from churnkit.operators.training import drop_incomplete_rows, fill_incomplete_rows, joined_feature_tables

AS_OF = "2016-07-01 00:00:00"
T0 = dt.datetime(2016, 1, 1)


@pytest.fixture(scope="module")
def frames(spark):
    shoppers = spark.createDataFrame(
        [
            (1, 1, "F", "GB", "2015-07-01 00:00:00", 1990, 1),
            (2, 2, "M", "GB", "2016-06-30 18:00:00", 1980, 6),
            (3, 1, None, "GB", "2016-01-01 00:00:00", None, 7),
            (4, 2, "F", "GB", "2014-07-01 00:00:00", 2000, 2),
            (4, 2, "F", "GB", "2014-07-01 00:00:00", 2000, 2),
        ],
        schemas.SHOPPERS,
    )
    receipts = spark.createDataFrame(
        [
            (1, 100, 4, 1, 2, T0, 10, 20.0),
            (1, 101, 5, 1, 1, T0, 10, 10.0),
            (1, 100, 4, 2, 4, T0, 11, 60.0),
            (1, 102, 8, 5, 1, T0, None, 5.0),
            (2, 103, 7, 4, 1, T0, 12, 40.0),
            (4, 104, 6, 3, 1, T0, 13, 0.0),
            (9, 100, 4, 1, 1, T0, 14, 7.0),
            (None, 100, 4, 1, 1, T0, 14, 7.0),
        ],
        schemas.RECEIPT_LINES,
    )
    returns = spark.createDataFrame(
        [
            (1, 100, 4, 10, 1, T0, 10, 3, "refund", None),
            (1, 101, 5, 11, 1, T0, 10, 4, "refund", None),
            (1, 999, 5, 10, 1, T0, 11, 7, "refund", None),
            (3, 100, 4, 10, 1, T0, 99, 5, "refund", None),
        ],
        schemas.RETURN_LINES,
    )

    def visit(cid, x):
        return (cid, "UK", "2016-01-01 00:00:00", "web", x, x, None, None, None, x, x, x, x, x, x, x)

    web = spark.createDataFrame(
        [visit(1, 4), visit(1, 0), visit(1, None), visit(2, None), visit(4, 5), visit(9, 1), visit(None, 3)],
        schemas.WEB_SESSIONS,
    )
    return shoppers, receipts, returns, web


@pytest.fixture(scope="module")
def order_rows(frames):
    shoppers, receipts, returns, _ = frames
    df = build_order_feature_table(shoppers, receipts, returns, as_of=AS_OF)
    return {r["customer_id"]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def counted_rows(frames):
    shoppers, receipts, returns, _ = frames
    df = build_order_feature_table(shoppers, receipts, returns, as_of=AS_OF, count_returns=True)
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_one_row_per_known_customer(order_rows):
    assert sorted(order_rows) == [1, 2, 3, 4]


def test_profile(order_rows):
    assert [order_rows[1][f"premier_{i}"] for i in range(1, 7)] == [1, 0, 0, 0, 0, 0]
    assert [order_rows[2][f"premier_{i}"] for i in range(1, 7)] == [0, 0, 0, 0, 0, 1]
    assert [order_rows[3][f"premier_{i}"] for i in range(1, 7)] == [0] * 6
    assert (order_rows[1]["age"], order_rows[1]["tenure_days"]) == (26, 366)
    assert (order_rows[2]["age"], order_rows[2]["tenure_days"]) == (36, 0)
    assert (order_rows[3]["age"], order_rows[3]["tenure_days"]) == (None, 182)
    assert (order_rows[4]["age"], order_rows[4]["tenure_days"]) == (16, 731)
    assert (order_rows[1]["male"], order_rows[1]["female"]) == (0, 1)
    assert (order_rows[2]["male"], order_rows[2]["female"]) == (1, 0)
    assert (order_rows[3]["male"], order_rows[3]["female"]) == (0, 0)


def test_orders(order_rows):
    c1 = order_rows[1]
    assert (c1["sum_orders"], c1["count_orders"]) == (95.0, 2)
    assert (c1["min_order"], c1["mean_order"], c1["max_order"]) == (30.0, 45.0, 60.0)
    assert (c1["sum_item_qty"], c1["min_item_qty"], c1["mean_item_qty"], c1["max_item_qty"]) == (8, 3, 3.5, 4)
    assert [c1[f"division_id_{d}"] for d in (4, 5, 6, 7)] == [2, 1, 0, 0]
    assert [c1[f"source_id_{s}"] for s in (1, 2, 3, 4)] == [2, 1, 0, 0]
    c3 = order_rows[3]
    assert all(c3[c] is None for c in schemas.ORDER_COLUMNS)
    c4 = order_rows[4]
    assert (c4["sum_orders"], c4["count_orders"], c4["min_order"], c4["max_order"]) == (0.0, 1, 0.0, 0.0)


def test_returns(order_rows, counted_rows):
    expected = {
        1: (2, 14, 8 / 14, 1, 95.0),
        2: (0, 0, 0.0, 0, 0.0),
        3: (1, 5, 0.0, 0, None),
        4: (0, 0, 0.0, 0, None),
    }
    for cid, (src10, total, ratio_items, rwr, ratio_orders) in expected.items():
        row = order_rows[cid]
        assert row["source_id_10"] == src10
        assert row["sum_returns"] == total
        assert row["ratio_items_returns"] == pytest.approx(ratio_items)
        assert row["receipts_with_returns"] == rwr
        assert row["ratio_orders_returns"] == ratio_orders
    counted = {1: (3, 2.0), 2: (0, 0.0), 3: (1, None), 4: (0, 0.0)}
    for cid, (total, ratio_orders) in counted.items():
        assert counted_rows[cid]["sum_returns"] == total
        assert counted_rows[cid]["ratio_orders_returns"] == ratio_orders


def test_sessions(frames):
    shoppers, _, _, web = frames
    rows = {r["customer_id"]: r.asDict() for r in build_session_feature_table(shoppers, web).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["nb_sessions"] == 3
    for counter in schemas.SESSION_COUNTERS:
        assert (rows[1][f"min_{counter}"], rows[1][f"mean_{counter}"], rows[1][f"max_{counter}"]) == (0, 2.0, 4)
        assert rows[1][f"p_not0_{counter}"] == pytest.approx(1 / 3)
        assert rows[2][f"mean_{counter}"] is None and rows[2][f"p_not0_{counter}"] == 0.0
        assert (rows[4][f"min_{counter}"], rows[4][f"p_not0_{counter}"]) == (5, 1.0)


def test_known_sessions_are_not_multiplied_by_repeated_customers(frames):
    shoppers, _, _, web = frames
    kept = sessions.known_customer_sessions(customer_keys(shoppers), web)
    assert sorted(r["customer_id"] for r in kept.collect()) == [1, 1, 1, 2, 4]


def test_training_rows_need_both_tables_and_complete_features(frames):
    shoppers, receipts, returns, web = frames
    order_table = build_order_feature_table(shoppers, receipts, returns, as_of=AS_OF)
    session_table = build_session_feature_table(shoppers, web)
    joined = joined_feature_tables(order_table, session_table)
    assert sorted(r["customer_id"] for r in joined.collect()) == [1, 2, 4]
    assert [r["customer_id"] for r in drop_incomplete_rows(joined).collect()] == [1]
    filled = fill_incomplete_rows(joined)
    assert filled.dtypes == joined.dtypes
    assert sorted(r["customer_id"] for r in drop_incomplete_rows(filled).collect()) == [1, 2, 4]
    assert {r["customer_id"]: r["mean_" + schemas.SESSION_COUNTERS[0]] for r in filled.collect()}[2] == 0.0

def test_conflicting_customer_rows_are_rejected(spark, frames):
    from churnkit.operators.customers import ConflictingCustomerRows, require_consistent_keys, shopper_key_report

    shoppers = frames[0]
    require_consistent_keys(shoppers)
    report = {r["customer_id"]: (r["rows"], r["versions"]) for r in shopper_key_report(shoppers).collect()}
    assert report == {4: (2, 1)}
    # Made-up second version of customer 1 with another birth year.
    changed = shoppers.unionByName(
        spark.createDataFrame([(1, 1, "F", "GB", "2015-07-01 00:00:00", 1991, 1)], schemas.SHOPPERS)
    )
    with pytest.raises(ConflictingCustomerRows):
        require_consistent_keys(changed)


def test_profile_jobs_reject_conflicting_customer_rows(spark, frames, scratch_dir):
    from churnkit.operators.customers import ConflictingCustomerRows
    from churnkit.plans import features

    # Made-up second version of customer 1 with another birth year.
    changed = spark.createDataFrame([(1, 1, "F", "GB", "2015-07-01 00:00:00", 1991, 1)], schemas.SHOPPERS)
    frames[0].unionByName(changed).write.parquet(f"{scratch_dir}/shoppers.parquet")
    for job in (features.customer_profile_features, features.customer_age, features.binary_label):
        with pytest.raises(ConflictingCustomerRows):
            job(spark, scratch_dir)
