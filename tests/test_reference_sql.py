"""Jobs against their DuckDB reference SQL on the small and the odd test folders."""

import os

import pytest

from churnkit import reference_sql
from churnkit.plans import feature_tables, features, feeds, quality, reports, training
from helpers import assert_same_rows, duck

JOBS = {}
for module in (features, quality, feeds, feature_tables, training, reports):
    for name in reference_sql.statements():
        if hasattr(module, name):
            JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scratch_dir, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    job = JOBS[name]
    if name in ("order_feature_table", "session_feature_table", "training_table", "assemble_features"):
        df = job(spark, data_dir, out_dir=scratch_dir)
    else:
        df = job(spark, data_dir)
    assert_same_rows(df.toPandas(), duck(data_dir, reference_sql.statements()[name]))


def test_every_reference_statement_has_a_job():
    assert set(reference_sql.statements()) <= set(JOBS)
