"""Purchase features from receipt lines, one feature group at a time.

These serve the single-feature jobs; the stored order feature table computes
the same columns together with the return features in
:mod:`churnkit.operators.activity`. Plan shape: one scan of ``receipt_lines``, one aggregate per
``(customer_id, receipt_id)`` and one per ``customer_id``, one join to the
customers. Both aggregates combine map-side, and the first level spreads a hot
customer over its receipts, so a reseller holding a large share of all lines
never reaches one task uncombined. Lines without ``receipt_id`` form their own
group: they count in the totals and line counts but are masked out of every
per-receipt statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.functions.columns import count_equal, exact_sum, flags, money_cents, money_subcents, money_value

K = schemas.KEY


def line_indicators(receipt_lines: DataFrame) -> DataFrame:
    """Each receipt line with 0/1 flags for divisions 4-7 and sales channels 1-4."""
    return receipt_lines.select(
        K,
        "receipt_id",
        "product_id",
        "division_id",
        "source_id",
        *flags("division_id", schemas.DIVISIONS),
        *flags("source_id", schemas.SALES_CHANNELS),
    )


def receipt_totals(receipt_lines: DataFrame) -> DataFrame:
    """Spend, units and line count of every ``(customer_id, receipt_id)`` with both set."""
    return (
        receipt_lines.where(F.col(K).isNotNull() & F.col("receipt_id").isNotNull())
        .groupBy(K, "receipt_id")
        .agg(
            exact_sum(F.col("price")).alias("spend"),
            F.sum(F.col("item_qty").cast("long")).alias("items"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def customer_line_totals(receipt_lines: DataFrame) -> DataFrame:
    """Per customer id with lines: total spend and units over all its lines.

    Lines without ``receipt_id`` count; price is never multiplied by quantity.
    """
    return (
        receipt_lines.where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(
            exact_sum(F.col("price")).alias("sum_orders"),
            F.sum(F.col("item_qty").cast("long")).alias("sum_item_qty"),
        )
    )


def per_receipt(receipt_lines: DataFrame) -> DataFrame:
    """First aggregation level: one row per customer and receipt (NULL receipt kept)."""
    return (
        receipt_lines.where(F.col(K).isNotNull())
        .groupBy(K, "receipt_id")
        .agg(
            F.sum(money_cents(F.col("price"))).alias("cents"),
            F.sum(money_subcents(F.col("price"))).alias("subcents"),
            F.sum(F.col("item_qty").cast("long")).alias("items"),
            *[count_equal(F.col("division_id"), d).alias(f"division_id_{d}") for d in schemas.DIVISIONS],
            *[count_equal(F.col("source_id"), s).alias(f"source_id_{s}") for s in schemas.SALES_CHANNELS],
        )
    )


def mean_money(in_scope: Column) -> Column:
    """Mean receipt spend over in-scope receipts with a spend, from exact sums.

    Expects per-receipt ``cents`` and ``subcents`` columns.
    """
    cents = F.when(in_scope, F.col("cents"))
    subcents = F.when(in_scope, F.col("subcents"))
    return money_value(F.sum(cents), F.sum(subcents)) / F.count(cents)


def order_aggregates(receipt_lines: DataFrame) -> DataFrame:
    """The 17 purchase features for every customer id that has lines.

    Customers are not consulted here; :func:`order_features` attaches the
    result to the customer master.
    """
    receipts = per_receipt(receipt_lines)
    is_receipt = F.col("receipt_id").isNotNull()
    spend = F.when(is_receipt, money_value(F.col("cents"), F.col("subcents")))
    items = F.when(is_receipt, F.col("items"))
    return receipts.groupBy(K).agg(
        money_value(F.sum("cents"), F.sum("subcents")).alias("sum_orders"),
        F.min(spend).alias("min_order"),
        mean_money(is_receipt).alias("mean_order"),
        F.max(spend).alias("max_order"),
        F.when(F.count_if(is_receipt) > 0, F.count(spend)).alias("count_orders"),
        F.sum("items").alias("sum_item_qty"),
        F.min(items).alias("min_item_qty"),
        F.avg(items).alias("mean_item_qty"),
        F.max(items).alias("max_item_qty"),
        *[F.sum(f"division_id_{d}").alias(f"division_id_{d}") for d in schemas.DIVISIONS],
        *[F.sum(f"source_id_{s}").alias(f"source_id_{s}") for s in schemas.SALES_CHANNELS],
    )


__all__ = [
    "customer_line_totals",
    "line_indicators",
    "order_aggregates",
    "per_receipt",
    "receipt_totals",
]
