"""A customer holding a third of all lines: results stay whole and exact.

The tables are made up for the test: 90,000 receipt lines of which 30,000
belong to one customer, and returns for every tenth line.
"""

import os

from pyspark.sql import functions as F

from churnkit import reference_sql, schemas
from churnkit.plans import feature_tables
from churnkit.sources import tables
from helpers import assert_same_rows, duck

HOT = 777


def _write(df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_hot_customer(spark, scratch_dir):
    ids = spark.range(0, 90000)
    customer = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id") % 997).cast("long")
    receipts = ids.select(
        customer.alias("customer_id"),
        (F.col("id") % 50).alias("product_id"),
        (4 + F.col("id") % 5).cast("int").alias("division_id"),
        (1 + F.col("id") % 5).cast("int").alias("source_id"),
        (F.col("id") % 7 - 1).cast("int").alias("item_qty"),
        F.lit("2016-01-01 00:00:00").cast("timestamp_ntz").alias("signal_date"),
        (F.col("id") / 4).cast("long").alias("receipt_id"),
        ((F.col("id") % 1000) / 100.0 - 1.0).alias("price"),
    )
    returns = receipts.where(F.col("receipt_id") % 10 == 0).select(
        "customer_id", "product_id", "division_id",
        F.lit(10).cast("int").alias("source_id"), "item_qty", "signal_date", "receipt_id",
        (F.col("receipt_id") * 10 + F.col("product_id")).alias("return_id"),
        F.lit("refund").alias("return_action"), F.lit(None).cast("string").alias("return_reason"),
    )
    shoppers = spark.range(0, 1000).select(
        F.col("id").alias("customer_id"), F.lit(1).alias("churn_label"), F.lit("F").alias("gender"),
        F.lit("GB").alias("shipping_country"), F.lit("2015-01-01").alias("date_created"),
        F.lit(1980).alias("year_of_birth"), F.lit(2).alias("premier"),
    )
    folder = os.path.join(scratch_dir, "skewed")
    for name, df in (("shoppers", shoppers), ("receipt_lines", receipts), ("return_lines", returns)):
        _write(tables.conform(df, schemas.TABLE_SCHEMAS[name]), folder, name)
    got = feature_tables.order_feature_table(spark, folder, os.path.join(scratch_dir, "out"))
    assert_same_rows(got.toPandas(), duck(folder, reference_sql.load("order_feature_table")))
    hot = got.where(F.col("customer_id") == HOT).collect()[0]
    assert hot["division_id_4"] + hot["division_id_5"] + hot["division_id_6"] + hot["division_id_7"] <= 30000
    assert hot["receipts_with_returns"] > 0
