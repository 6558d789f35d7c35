"""Purchase and return features of every customer in one aggregation chain.

Receipt lines and return lines are tagged and unioned, then reduced in three
map-side-combined levels:

1. ``(customer_id, receipt_id, product_id)``: line sums and counts, return
   counts and id sums, and whether the key triple was both bought and
   returned (only when all three keys are set, since NULL never matches);
2. ``(customer_id, receipt_id)``: a receipt's spend and size, and whether one
   of its lines was returned;
3. ``customer_id``: totals, per-receipt statistics, line counts per code,
   return counts and the number of receipts with returns.

Each input is scanned once and shuffled once at full size; the later levels
move already reduced rows. The first two levels spread a customer with a huge
history over many tasks, and the last combines map-side, so no single task
ever holds a hot customer's raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.functions.columns import money_cents, money_subcents, money_value
from churnkit.operators.orders import mean_money

K = schemas.KEY
R = "receipt_id"
P = "product_id"


SALES_COUNTS = [f"division_id_{d}" for d in schemas.DIVISIONS] + [f"source_id_{s}" for s in schemas.SALES_CHANNELS]

#: What :func:`line_sums` adds up, all of them 64-bit integers.
SUMS = [
    "lines", "returns", "cents", "subcents", "items", *SALES_COUNTS, "source_id_10", "sum_returns", "counted_returns"
]


def line_parts(receipt_lines: DataFrame, return_lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """What each line with a customer adds to the ``SUMS`` of its ``(customer_id, receipt_id, product_id)``."""
    one = lambda holds: F.coalesce(holds.cast("long"), F.lit(0).cast("long"))

    def parts(table: DataFrame, **columns: Column) -> DataFrame:
        absent = {c: F.lit(None if c in ("cents", "subcents", "items", "sum_returns") else 0).cast("long") for c in SUMS}
        return table.where(F.col(K).isNotNull()).select(K, R, P, *by, *((absent | columns)[c].alias(c) for c in SUMS))

    lines = parts(
        receipt_lines,
        lines=F.lit(1).cast("long"),
        cents=money_cents(F.col("price")),
        subcents=money_subcents(F.col("price")),
        items=F.col("item_qty").cast("long"),
        **{f"division_id_{d}": one(F.col("division_id") == d) for d in schemas.DIVISIONS},
        **{f"source_id_{s}": one(F.col("source_id") == s) for s in schemas.SALES_CHANNELS},
    )
    return lines.unionByName(parts(
        return_lines,
        returns=F.lit(1).cast("long"),
        source_id_10=one(F.col("source_id") == schemas.RETURN_CHANNEL),
        sum_returns=F.col("return_id"),
        counted_returns=one(F.col("return_id").isNotNull()),
    ))


def line_sums(
    receipt_lines: DataFrame, return_lines: DataFrame, by: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """Sums and counts over the lines of each ``(customer_id, receipt_id, product_id)``.

    They add up: sums over parts of the lines give those over all lines. With
    ``by``, columns of both inputs, there is a row for each of their values. With
    ``tasks``, the lines are dealt out to so many tasks by receipt, so that further steps
    on whole receipts need no shuffle.
    """
    parts = line_parts(receipt_lines, return_lines, by)
    return merged_sums(parts.repartition(tasks, K, R) if tasks else parts, by)


def merged_sums(sums: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row for each ``(customer_id, receipt_id, product_id)`` from :func:`line_parts` or the :func:`line_sums` of several parts."""
    return sums.groupBy(K, R, P, *by).agg(*(F.sum(c).alias(c) for c in SUMS))


def activity_aggregates(receipt_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per customer id with any activity: the 17 purchase and the return aggregates.

    Purchase columns are NULL for a customer with return lines only. Return
    columns (``source_id_10``, ``sum_returns``, ``counted_returns``,
    ``receipts_with_returns``) are NULL or 0 without returns; the feature
    expressions of :mod:`churnkit.operators.returns` turn them into features.
    """
    return activity_of_sums(line_sums(receipt_lines, return_lines))


def activity_of_sums(by_triple: DataFrame) -> DataFrame:
    """The columns of :func:`activity_aggregates` from the sums of each ``(customer_id, receipt_id, product_id)``."""
    matched = (F.col("lines") > 0) & (F.col("returns") > 0) & F.col(R).isNotNull() & F.col(P).isNotNull()
    by_receipt = by_triple.groupBy(K, R).agg(
        F.sum("lines").alias("lines"),
        F.sum("cents").alias("cents"),
        F.sum("subcents").alias("subcents"),
        F.sum("items").alias("items"),
        *[F.sum(c).alias(c) for c in SALES_COUNTS],
        F.sum("source_id_10").alias("source_id_10"),
        F.sum("sum_returns").alias("sum_returns"),
        F.sum("counted_returns").alias("counted_returns"),
        F.max(matched).alias("returned"),
    )
    has_lines = F.sum("lines") > 0
    receipt = F.col(R).isNotNull() & (F.col("lines") > 0)
    spend = F.when(receipt, money_value(F.col("cents"), F.col("subcents")))
    items = F.when(receipt, F.col("items"))
    return by_receipt.groupBy(K).agg(
        money_value(F.sum("cents"), F.sum("subcents")).alias("sum_orders"),
        F.min(spend).alias("min_order"),
        mean_money(receipt).alias("mean_order"),
        F.max(spend).alias("max_order"),
        F.when(F.count_if(receipt) > 0, F.count(spend)).alias("count_orders"),
        F.sum("items").alias("sum_item_qty"),
        F.min(items).alias("min_item_qty"),
        F.avg(items).alias("mean_item_qty"),
        F.max(items).alias("max_item_qty"),
        *[F.when(has_lines, F.sum(c)).alias(c) for c in SALES_COUNTS],
        F.sum("source_id_10").alias("source_id_10"),
        F.sum("sum_returns").alias("sum_returns"),
        F.sum("counted_returns").alias("counted_returns"),
        F.count_if(F.col("returned") & F.col(R).isNotNull()).alias("receipts_with_returns"),
    )
