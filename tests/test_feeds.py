"""Feed parsing: field rules, acceptance, quarantine reasons and the file inventory.

Every feed line below is made up for the test.
"""

import datetime as dt

import pytest

from churnkit import schemas
from churnkit.sources import feeds

CUSTOMER_LINES = [
    ("customer", "000000_0", 1, "10\t1\tF\tGB\t2015-01-01 00:00:00\t1980\t3"),
    ("customer", "000000_0", 2, "11\t\\N\t\tGB\t\\N\t\t2\r"),
    ("customer", "000000_0", 3, ""),
    ("customer", "000000_0", 4, "\r"),
    ("customer", "000000_0", 5, "12\t1\tF\tGB\t2015-01-01"),
    ("customer", "000000_0", 6, "13\t1\tF\tGB\t2015-01-01\t1980\t3\textra"),
    ("customer", "000000_0", 7, "x14\t1\tF\tGB\t2015-01-01\t1980\t3"),
    ("customer", "000000_0", 8, "15\t1\tF\tGB\t2015-01-01\t 1980\t3"),
    ("customer", "000000_0", 9, "16\t99999999999\tF\tGB\t2015-01-01\t1980\t3"),
    ("customer", "000000_0", 0, "customer_id\tchurn_label\tgender\tshipping_country\tdate_created\tyear_of_birth\tpremier"),
    ("customer", "000000_0", 10, "-17\t2\t M \tgb \tN/A\t-5\t0"),
    ("customer", "README_000.txt", 1, "not\ta\tdata\tfile"),
    ("customer", ".000000_0.crc", 1, "checksum\tabc"),
    ("customer", "part-00000", 1, "18\t1\tF\tGB\t2015-01-01\t1980\t3"),
]

RECEIPT_LINES = [
    ("receipts", "000001_0", 1, "1\t100\t4\t1\t2\t2015-03-01 10:00:00\t55\t12.50"),
    ("receipts", "000001_0", 2, "1\t100\t4\t1\t2\t2015-03-01 10:00:00.123\t55\t-3"),
    ("receipts", "000001_0", 3, "1\t100\t4\t1\t2\t2015-03-01\t55\t12.50"),
    ("receipts", "000001_0", 4, "1\t100\t4\t1\t2\t2015-03-01 10:00:00\t55\t1e3"),
    ("receipts", "000001_0", 5, "1\t100\t4\t1\t2\t2015-02-30 10:00:00\t55\t1.0"),
    ("receipts", "000001_0", 6, "\\N\t100\t\\N\t\t\\N\t2015-03-01 10:00:00\t\\N\t\\N"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(CUSTOMER_LINES + RECEIPT_LINES, schemas.FEED_LINES)


def test_customer_loader(lines):
    rows = {r["line_no"]: r.asDict() for r in feeds.load_feed(lines, "customer").collect()}
    assert sorted(rows) == [1, 2, 10]
    assert rows[1]["customer_id"] == 10 and rows[1]["year_of_birth"] == 1980
    assert rows[2]["churn_label"] is None and rows[2]["gender"] is None
    assert rows[2]["year_of_birth"] is None and rows[2]["premier"] == 2
    assert rows[10]["customer_id"] == -17 and rows[10]["gender"] == " M "
    assert rows[10]["date_created"] == "N/A"


def test_receipt_loader(lines):
    rows = {r["line_no"]: r.asDict() for r in feeds.load_feed(lines, "receipts").collect()}
    assert sorted(rows) == [1, 2, 6]
    assert rows[1]["price"] == 12.5
    assert rows[1]["signal_date"] == dt.datetime(2015, 3, 1, 10, 0)
    assert rows[2]["price"] == -3.0
    assert rows[2]["signal_date"] == dt.datetime(2015, 3, 1, 10, 0, 0, 123000)
    assert rows[6]["customer_id"] is None and rows[6]["source_id"] is None


def test_quarantine_reasons(lines):
    got = {(r["feed"], r["line_no"]): r["reason"] for r in feeds.quarantine(lines).collect()}
    assert got == {
        ("customer", 5): "field_count",
        ("customer", 6): "field_count",
        ("customer", 7): "bad_value",
        ("customer", 8): "bad_value",
        ("customer", 9): "bad_value",
        ("customer", 0): "bad_value",
        ("receipts", 3): "bad_value",
        ("receipts", 4): "bad_value",
        ("receipts", 5): "bad_value",
    }


def test_quarantine_keeps_the_original_line(lines):
    row = [r for r in feeds.quarantine(lines).collect() if r["line_no"] == 0][0]
    assert row["line"].startswith("customer_id\tchurn_label")


def test_inventory_balances(lines):
    rows = {(r["feed"], r["file_name"]): r.asDict() for r in feeds.inventory(lines).collect()}
    data = rows[("customer", "000000_0")]
    assert data["is_data"] and data["lines"] == 11
    assert (data["accepted"], data["rejected"], data["blank"]) == (3, 6, 2)
    for other in ("README_000.txt", ".000000_0.crc", "part-00000"):
        row = rows[("customer", other)]
        assert not row["is_data"] and row["lines"] == 1
        assert (row["accepted"], row["rejected"], row["blank"]) == (0, 0, 0)
    receipts = rows[("receipts", "000001_0")]
    assert (receipts["accepted"], receipts["rejected"], receipts["blank"]) == (3, 3, 0)


def test_every_nonempty_data_line_is_loaded_or_quarantined(spark, data_root):
    import os

    from churnkit.sources import tables

    data_dir = os.path.join(data_root, "sf0.001")
    all_lines = tables.feed_lines(spark, data_dir)
    inv = feeds.inventory(all_lines).collect()
    for feed in schemas.FEED_SCHEMAS:
        loaded = feeds.load_feed(all_lines, feed).count()
        accepted = sum(r["accepted"] for r in inv if r["feed"] == feed)
        assert loaded == accepted
    for r in inv:
        assert r["accepted"] + r["rejected"] + r["blank"] == (r["lines"] if r["is_data"] else 0)


def test_feed_directory_reader_takes_only_data_files(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "customer")
    os.makedirs(folder)
    # Made-up feed files: two data files and three files that are not data.
    files = {
        "000000_0": "1\t2\tF\tGB\t2015-01-01 00:00:00\t1980\t3\n2\t\\N\t\\N\tGB\t\\N\t\\N\t1\n",
        "000001_0": "3\t1\tM\t\t2016-01-01\t1990\t6\n",
        "README_000.txt": "this\tis\tnot\tdata\n",
        ".000000_0.crc": "checksum\tabc\n",
        "part-00000": "9\t1\tF\tGB\t2015-01-01\t1980\t3\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    rows = {r["customer_id"]: r.asDict() for r in feeds.read_feed_directory(spark, folder, "customer").collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["churn_label"] is None and rows[2]["gender"] is None and rows[2]["premier"] == 1
    assert rows[3]["shipping_country"] is None


def test_drop_columns_with_nulls(spark):
    from churnkit.operators import quality

    # Made-up rows: column b has a NULL, column c a NaN.
    df = spark.createDataFrame([(1, 2, 1.0), (2, None, float("nan"))], "a long, b int, c double")
    assert quality.drop_columns_with_nulls(df).columns == ["a"]
    report = {r["column_name"]: (r["position"], r["nulls"], r["kept"]) for r in quality.null_column_report(df).collect()}
    assert report == {"a": (1, 0, True), "b": (2, 1, False), "c": (3, 1, False)}


def test_receipt_directory_reader(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "receipts")
    os.makedirs(folder)
    # Made-up receipt lines: two good ones, one with a bad number, one short.
    text = (
        "1\t100\t4\t1\t2\t2015-03-01 10:00:00\t55\t12.50\n"
        "2\t101\t\\N\t1\t2\t2015-03-01 10:00:00.25\t56\t-3\n"
        "3\tx\t4\t1\t2\t2015-03-01 10:00:00\t57\t1.0\n"
        "4\t100\t4\n"
    )
    with open(os.path.join(folder, "000000_0"), "w") as fh:
        fh.write(text)
    rows = {r["customer_id"]: r.asDict() for r in feeds.read_feed_directory(spark, folder, "receipts").collect()}
    assert sorted(rows) == [1, 2]
    assert rows[2]["division_id"] is None and rows[2]["price"] == -3.0
    assert rows[2]["signal_date"] == dt.datetime(2015, 3, 1, 10, 0, 0, 250000)


def test_ingest_routes_rejects_to_quarantine(spark, data_root, scratch_dir):
    import os

    from churnkit.plans import feeds as feed_jobs
    from churnkit.sources import tables
    from helpers import assert_same_rows

    data_dir = os.path.join(data_root, "sf0.001")
    all_lines = tables.feed_lines(spark, data_dir)
    for feed in schemas.FEED_SCHEMAS:
        accepted, rejected = feed_jobs.ingest_feed(spark, data_dir, feed, scratch_dir)
        assert_same_rows(accepted.toPandas(), feeds.load_feed(all_lines, feed).toPandas())
        assert_same_rows(rejected.toPandas(), feeds.quarantine(all_lines, [feed]).toPandas())
    stored = feed_jobs.quarantine_feed_lines(spark, data_dir, scratch_dir)
    assert_same_rows(stored.toPandas(), feeds.quarantine(all_lines).toPandas())


def test_feed_directories_become_tables(spark, data_root, scratch_dir):
    import os

    from churnkit.plans import feature_tables
    from churnkit.plans import feeds as feed_jobs
    from churnkit.sources import tables
    from churnkit.streaming import features as streams
    from helpers import assert_same_rows

    lines = tables.feed_lines(spark, os.path.join(data_root, "sf0.001"))
    raw, made = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "tables")
    for (feed, name), rows in lines.toPandas().sort_values("line_no").groupby(["feed", "file_name"]):
        os.makedirs(os.path.join(raw, feed), exist_ok=True)
        with open(os.path.join(raw, feed, name), "w", newline="") as fh:
            fh.writelines(line + "\n" for line in rows["line"])
    # A made-up line with an open quote, which is text like any other.
    with open(os.path.join(raw, "customer", "0_quote"), "w") as fh:
        fh.write('"too big\n')
    rejected = feed_jobs.load_feed_directories(spark, raw, made)
    assert rejected.where("line = '\"too big' AND reason = 'field_count'").count() == 1
    assert rejected.count() == feeds.quarantine(lines).count() + 1
    for feed, table in schemas.FEED_TABLES.items():
        expected = feeds.load_feed(lines, feed).drop("file_name", "line_no")
        assert_same_rows(tables.read_table(spark, made, table).toPandas(), expected.toPandas())
    shoppers, receipts, returns = (feeds.load_feed(lines, f) for f in ("customer", "receipts", "returns"))
    built = feature_tables.build_order_feature_table(shoppers, receipts, returns)
    stored = feature_tables.order_feature_table(spark, made, os.path.join(scratch_dir, "out"), check_keys=False)
    assert_same_rows(stored.toPandas(), built.toPandas())

    target = os.path.join(scratch_dir, "streamed")
    assert streams.read_quarantine(spark, target).count() == 0
    arriving = streams.read_feed_stream(spark, os.path.join(raw, "receipts"), "receipts")
    streams.receipt_feed_stream(spark, arriving, target, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    assert streams.read_receipt_feed(spark, target).count() == receipts.count()


def test_lines_are_classified_in_one_scan(spark, data_root):
    import os

    from churnkit.sources import tables

    plan = feeds.inventory(tables.feed_lines(spark, os.path.join(data_root, "sf0.01")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
