"""Physical plans of the feature jobs: no Python, no Cartesian product, pruned scans."""

import contextlib
import io
import os
import re

import pytest

from churnkit.plans import feature_tables
from churnkit.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return (
        tables.shoppers(spark, d),
        tables.receipt_lines(spark, d),
        tables.return_lines(spark, d),
        tables.web_sessions(spark, d),
    )


def _scans(plan: str, table: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if re.search(r"Scan parquet", b) and f"{table}.parquet" in b]


def test_order_table_plan(inputs):
    shoppers, receipts, returns, _ = inputs
    plan = plan_text(feature_tables.build_order_feature_table(shoppers, receipts, returns))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    receipt_scans = _scans(plan, "receipt_lines")
    assert len(receipt_scans) == 1
    assert "signal_date" not in receipt_scans[0].split("ReadSchema")[1]
    assert "IsNotNull(customer_id)" in receipt_scans[0]
    assert len(_scans(plan, "return_lines")) == 1
    returns_schema = _scans(plan, "return_lines")[0].split("ReadSchema")[1]
    assert "return_reason" not in returns_schema and "return_action" not in returns_schema
    # The first shuffle of the lines is keyed by customer, receipt and product,
    # so one customer's history is spread over many tasks.
    assert re.search(r"hashpartitioning\(customer_id#\d+L, receipt_id#\d+L, product_id#\d+L", plan)


def test_session_table_plan(inputs):
    shoppers, _, _, web = inputs
    plan = plan_text(feature_tables.build_session_feature_table(shoppers, web))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    scans = _scans(plan, "web_sessions")
    assert len(scans) == 1
    read_schema = scans[0].split("ReadSchema")[1]
    for unused in ("user_agent", "start_time", "screen_resolution", "country"):
        assert unused not in read_schema
