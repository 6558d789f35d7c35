"""The sketch-based receipts-with-returns count stays within its error bound."""

import os

from churnkit.plans import features


def test_approx_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in features.receipts_with_returns(spark, data_dir).collect()}
    approx_df = features.approx_receipts_with_returns(spark, data_dir)
    approx = {r[0]: r[1] for r in approx_df.collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        estimate = approx[key]
        assert estimate >= 0
        assert (estimate == 0) == (n == 0)
        assert abs(estimate - n) <= 0.05 * n + 1
    again = {r[0]: r[1] for r in features.approx_receipts_with_returns(spark, data_dir).collect()}
    assert again == approx
