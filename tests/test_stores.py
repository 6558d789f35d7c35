"""Stored tables: export round trip, reruns, batch upserts and restartable streams."""

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.plans import feature_tables, refresh
from churnkit.sources import tables
from churnkit.streaming import features as streams
from helpers import assert_same_rows

CUT = "2016-07-01 00:00:00"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return (
        tables.shoppers(spark, data_dir),
        tables.receipt_lines(spark, data_dir),
        tables.return_lines(spark, data_dir),
        tables.web_sessions(spark, data_dir),
    )


@pytest.fixture(scope="module")
def full_tables(inputs):
    shoppers, receipts, returns, web = inputs
    return (
        feature_tables.build_order_feature_table(shoppers, receipts, returns).toPandas(),
        feature_tables.build_session_feature_table(shoppers, web).toPandas(),
    )


def test_rerun_replaces_and_export_reads_back(spark, data_dir, scratch_dir):
    first = feature_tables.order_feature_table(spark, data_dir, scratch_dir).toPandas()
    second = feature_tables.order_feature_table(spark, data_dir, scratch_dir).toPandas()
    assert_same_rows(second, first)
    assert len(second) == second["customer_id"].nunique()
    parts = sorted(glob.glob(os.path.join(feature_tables.export_dir(scratch_dir, "order_features"), "part-*")))
    exported = pd.concat(
        [pd.read_csv(p, sep="\t", keep_default_na=False, na_values=[""], dtype=str) for p in parts]
    )
    assert list(exported.columns) == schemas.ORDER_TABLE_COLUMNS
    ids = exported["customer_id"].astype("int64").tolist()
    assert ids == sorted(ids) and len(ids) == len(first)


def test_text_files_and_numbered_lines_of_an_export_agree(spark, data_dir, scratch_dir):
    lines = feature_tables.export_feature_tsv(spark, data_dir, scratch_dir).orderBy("line_no").toPandas()["line"].tolist()
    parts = sorted(glob.glob(os.path.join(feature_tables.export_dir(scratch_dir, "order_features"), "part-*")))
    written = [line for p in parts for line in open(p).read().splitlines() if line != lines[0]]
    assert written == lines[1:]


def test_export_lines_round_trip(spark, data_dir, scratch_dir):
    table = feature_tables.order_feature_table(spark, data_dir, scratch_dir)
    lines = feature_tables.numbered_lines(feature_tables.in_key_order(table)).toPandas().sort_values("line_no")
    assert lines["line_no"].tolist() == list(range(1, len(lines) + 1))
    assert lines["line"].iloc[0].split("\t") == schemas.ORDER_TABLE_COLUMNS
    expected = table.toPandas().set_index("customer_id")
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    previous = None
    for line in lines["line"].iloc[1:]:
        fields = line.split("\t")
        assert len(fields) == len(schemas.ORDER_TABLE_COLUMNS)
        key = int(fields[0])
        assert previous is None or key > previous
        previous = key
        for name, text in zip(schemas.ORDER_TABLE_COLUMNS[1:], fields[1:]):
            want = expected.at[key, name]
            if text == "":
                assert pd.isna(want)
            elif types[name] == "double":
                assert float(text) == want
            else:
                assert int(text) == want


def test_refresh_equals_full_build_and_is_idempotent(spark, inputs, full_tables, scratch_dir):
    shoppers, receipts, returns, _ = inputs
    early = F.col("signal_date") < F.lit(CUT).cast("timestamp_ntz")
    store = os.path.join(scratch_dir, "orders")
    refresh.create_order_store(spark, store, shoppers, receipts.where(early), returns.where(early), buckets=8)
    before = refresh.read_order_store(spark, store).toPandas()
    touched = refresh.refresh_order_store(
        spark, store, shoppers, receipts.where(~early), returns.where(~early), "late"
    )
    assert touched
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full_tables[0])
    refresh.refresh_order_store(spark, store, shoppers, receipts.where(~early), returns.where(~early), "late")
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full_tables[0])
    assert len(before) == len(full_tables[0])


def test_refresh_only_rewrites_touched_buckets(spark, inputs, scratch_dir):
    shoppers, receipts, returns, _ = inputs
    store = os.path.join(scratch_dir, "orders_touch")
    refresh.create_order_store(spark, store, shoppers, receipts, returns, buckets=8)
    one = receipts.where(F.col("customer_id").isNotNull()).limit(1)
    bucket = one.select(refresh.bucket_of("customer_id", 8).alias("b")).collect()[0]["b"]
    files_before = {
        b: sorted(glob.glob(os.path.join(store, "order_features", f"bucket={b}", "*.parquet"))) for b in range(8)
    }
    touched = refresh.refresh_order_store(spark, store, shoppers, one, None, "one-line")
    assert touched == [bucket]
    for b in range(8):
        now = sorted(glob.glob(os.path.join(store, "order_features", f"bucket={b}", "*.parquet")))
        assert (now == files_before[b]) == (b != bucket)


def _land(df, folder, parts):
    df.repartition(parts, F.xxhash64(*df.columns)).write.mode("append").parquet(folder)


def test_order_stream_survives_restart(spark, inputs, full_tables, scratch_dir):
    shoppers, receipts, returns, _ = inputs
    landing_r, landing_t = os.path.join(scratch_dir, "in_r"), os.path.join(scratch_dir, "in_t")
    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ckpt")
    half = F.xxhash64("receipt_id") % 2 == 0

    def run():
        q = streams.order_features_stream(
            spark,
            shoppers,
            streams.read_table_stream(spark, landing_r, "receipt_lines", files_per_batch=1),
            streams.read_table_stream(spark, landing_t, "return_lines", files_per_batch=1),
            store,
            checkpoint,
            buckets=8,
        )
        q.awaitTermination()

    _land(receipts.where(half), landing_r, 2)
    _land(returns.where(~F.coalesce(half, F.lit(False))), landing_t, 2)
    run()
    _land(receipts.where(~F.coalesce(half, F.lit(False))), landing_r, 2)
    _land(returns.where(half), landing_t, 2)
    run()
    run()
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full_tables[0])


def test_session_stream(spark, inputs, full_tables, scratch_dir):
    shoppers, _, _, web = inputs
    landing = os.path.join(scratch_dir, "in_s")
    _land(web, landing, 3)
    q = streams.session_features_stream(
        spark,
        shoppers,
        streams.read_table_stream(spark, landing, "web_sessions", files_per_batch=1),
        os.path.join(scratch_dir, "s_store"),
        os.path.join(scratch_dir, "s_ckpt"),
        buckets=8,
    )
    q.awaitTermination()
    assert_same_rows(refresh.read_session_store(spark, os.path.join(scratch_dir, "s_store")).toPandas(), full_tables[1])


def test_receipt_feed_stream_loads_and_quarantines(spark, data_dir, scratch_dir):
    from churnkit.sources import feeds

    lines = tables.feed_lines(spark, data_dir).where(F.col("feed") == "receipts")
    landing = os.path.join(scratch_dir, "feed_landing")
    lines.repartition(3, "file_name").write.mode("append").parquet(landing)
    target = os.path.join(scratch_dir, "feed_tables")
    for _ in range(2):
        q = streams.receipt_feed_stream(
            spark,
            streams.read_table_stream(spark, landing, "feed_lines", files_per_batch=1),
            target,
            os.path.join(scratch_dir, "feed_ckpt"),
        )
        q.awaitTermination()
    assert_same_rows(streams.read_receipt_feed(spark, target).toPandas(), feeds.load_feed(lines, "receipts").toPandas())
    assert_same_rows(streams.read_quarantine(spark, target).toPandas(), feeds.quarantine(lines, ["receipts"]).toPandas())


def test_refresh_changes_only_the_batch_customers(spark, inputs, scratch_dir):
    shoppers, receipts, returns, _ = inputs
    store = os.path.join(scratch_dir, "orders_literal")
    refresh.create_order_store(spark, store, shoppers, receipts, returns, buckets=4, as_of="2017-01-01 00:00:00")
    before = {r["customer_id"]: r["tenure_days"] for r in refresh.read_order_store(spark, store).collect()}
    one = receipts.where(F.col("customer_id").isNotNull()).orderBy("customer_id").limit(1)
    cid = one.collect()[0]["customer_id"]
    # A later cut-off for the merge makes recomputed rows recognisable.
    refresh.refresh_order_store(spark, store, shoppers, one, None, "later", as_of="2018-01-01 00:00:00")
    after = {r["customer_id"]: r["tenure_days"] for r in refresh.read_order_store(spark, store).collect()}
    assert after.keys() == before.keys()
    changed = {k for k in after if after[k] != before[k]}
    assert changed <= {cid}
    if before[cid] is not None:
        assert after[cid] == before[cid] + 365


def test_a_corrected_load_replaces_the_first_one(spark, inputs, scratch_dir):
    shoppers, receipts, returns, web = inputs
    store = os.path.join(scratch_dir, "corrected")
    early = F.col("signal_date") < F.lit(CUT).cast("timestamp_ntz")
    late = receipts.where(~early)
    refresh.create_order_store(spark, store, shoppers, receipts.where(early), returns, buckets=4)
    refresh.refresh_order_store(spark, store, shoppers, late, None, "late")
    one = late.where(F.col("customer_id").isNotNull()).agg(F.min("customer_id")).first()[0]
    corrected = late.where(F.col("customer_id") == one)
    refresh.refresh_order_store(spark, store, shoppers, corrected, None, "late")
    full = feature_tables.build_order_feature_table(shoppers, receipts.where(early).union(corrected), returns)
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full.toPandas())

    # Sessions of customers that the corrected load lacks go, and so do their rows.
    refresh.create_session_store(spark, store, shoppers, web.limit(0), buckets=3)
    refresh.refresh_session_store(spark, store, shoppers, web, "all")
    half = web.where(F.col("customer_id") % 2 == 0)
    refresh.refresh_session_store(spark, store, shoppers, half, "all")
    full = feature_tables.build_session_feature_table(shoppers, half)
    assert_same_rows(refresh.read_session_store(spark, store).toPandas(), full.toPandas())


def test_results_of_earlier_runs_stay_readable(spark, data_dir):
    from churnkit.plans import training

    first = training.training_table(spark, data_dir)
    training.training_table(spark, data_dir)
    assert first.count() > 0


def test_a_correction_that_stops_half_way_is_finished_later(spark, inputs, scratch_dir, monkeypatch):
    shoppers, receipts, returns, _ = inputs
    early = F.col("signal_date") < F.lit("2016-07-01").cast("timestamp_ntz")
    late = receipts.where(~early)
    corrected = late.where(F.col("customer_id") % 2 == 0)
    expected = feature_tables.build_order_feature_table(shoppers, receipts.where(early).union(corrected), returns).toPandas()
    for last_load in ("late", "another"):
        store = os.path.join(scratch_dir, f"stopped_{last_load}")
        refresh.create_order_store(spark, store, shoppers, receipts.where(early), returns, buckets=4)
        refresh.refresh_order_store(spark, store, shoppers, late, None, "late")
        with monkeypatch.context() as stopped:
            # The job is made to stop between landing the corrected lines and storing the features.
            stopped.setattr(refresh, "_write_features", lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh.refresh_order_store(spark, store, shoppers, corrected, None, "late")
        again = corrected if last_load == "late" else corrected.limit(0)
        refresh.refresh_order_store(spark, store, shoppers, again, None, last_load)
        assert_same_rows(refresh.read_order_store(spark, store).toPandas(), expected)
        assert refresh._listed(spark, store, refresh.ORDER_FEATURES).count() == 0


def test_a_compacted_store_gives_the_same_features(spark, inputs, scratch_dir):
    shoppers, receipts, returns, _ = inputs
    part = F.month("signal_date") % 3
    store = os.path.join(scratch_dir, "compacted")
    refresh.create_order_store(spark, store, shoppers, receipts.where(part == 0), returns.where(part == 0), buckets=4)
    refresh.refresh_order_store(spark, store, shoppers, receipts.where(part == 1), returns.where(part != 0), "second")
    unread = refresh.compact_order_store(spark, store, keep_loads=["second"])
    assert all(os.path.exists(folder) for folder in unread) and len(unread) == 2
    # The kept load can still be replaced, here by one that holds the missing lines too.
    refresh.refresh_order_store(spark, store, shoppers, receipts.where(part != 0), None, "second")
    full = feature_tables.build_order_feature_table(shoppers, receipts, returns).toPandas()
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full)
    with pytest.raises(refresh.ClosedLoad):
        refresh.refresh_order_store(spark, store, shoppers, receipts, None, "initial")
    refresh.compact_order_store(spark, store, keep_loads=[])
    refresh.refresh_order_store(spark, store, shoppers, receipts.limit(0), None, "empty")
    refresh.rebuild_order_features(spark, store, shoppers, None, 4)
    assert_same_rows(refresh.read_order_store(spark, store).toPandas(), full)
