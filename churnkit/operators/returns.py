"""Return features: channel-10 returns, return total, ratios, receipts with returns.

A return is matched to purchased lines on ``(customer_id, receipt_id,
product_id)``; a NULL in any of the three never matches. The match that feeds
``receipts_with_returns`` is a semi join between the *distinct* key triples of
both sides: each side is reduced (and combined map-side) before the shuffle,
and the join reuses the partitioning of those aggregates. The distinct
``(customer_id, receipt_id)`` pairs are then counted per customer with a
map-side combined count, so a customer with very many receipts is spread over
tasks until the last, already reduced, step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.functions.columns import count_equal, ratio_or_zero, ratio_zero_when_nothing_returned

K = schemas.KEY
MATCH_KEYS = [K, "receipt_id", "product_id"]


def _with_keys(df: DataFrame) -> DataFrame:
    return df.where(F.col(K).isNotNull() & F.col("receipt_id").isNotNull() & F.col("product_id").isNotNull())


def return_aggregates(return_lines: DataFrame) -> DataFrame:
    """Per customer: ``source_id_10``, ``sum_returns`` (sum of ids) and ``counted_returns``."""
    return (
        return_lines.where(F.col(K).isNotNull())
        .groupBy(K)
        .agg(
            count_equal(F.col("source_id"), schemas.RETURN_CHANNEL).alias("source_id_10"),
            F.sum("return_id").alias("sum_returns"),
            F.count("return_id").alias("counted_returns"),
        )
    )


def returned_receipts(receipt_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, receipt_id)`` having a purchased line that was returned."""
    bought = _with_keys(receipt_lines).select(*MATCH_KEYS).distinct()
    returned = _with_keys(return_lines).select(*MATCH_KEYS).distinct()
    return bought.join(returned, MATCH_KEYS, "left_semi").select(K, "receipt_id").distinct()


def receipts_with_returns_counts(receipt_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per customer with at least one, the number of receipts with a returned line."""
    return (
        returned_receipts(receipt_lines, return_lines)
        .groupBy(K)
        .agg(F.count(F.lit(1)).alias("receipts_with_returns"))
    )


def approx_receipts_with_returns_counts(
    receipt_lines: DataFrame, return_lines: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimated receipts with returns per customer, without a distinct step.

    The matched lines go straight into a HyperLogLog sketch per customer. A
    sketch starts as a short list of values, so a customer with few receipts
    costs a few bytes in the shuffle. With 2**14 registers the standard error
    is below 1%: an estimate that is 5% off is over six of them away.
    """
    bought = _with_keys(receipt_lines).select(*MATCH_KEYS)
    returned = _with_keys(return_lines).select(*MATCH_KEYS).distinct()
    matched = bought.join(returned, MATCH_KEYS, "left_semi")
    sketch = F.hll_sketch_agg("receipt_id", log2_registers)
    return matched.groupBy(K).agg(F.hll_sketch_estimate(sketch).alias("receipts_with_returns"))


def match_returns_to_lines(receipt_lines: DataFrame, return_lines: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Every (purchased line of a known customer, return line) pair with equal keys.

    Many-to-many by definition: a line present twice and returned twice gives
    four rows. The pair join runs on the full key triple, which spreads a
    customer with a huge history over many tasks; only the matched pairs,
    far fewer than the lines, are then checked against the known customers.
    Adaptive execution splits a skewed triple across tasks.
    """
    lines = _with_keys(receipt_lines).select(*MATCH_KEYS, "price", "item_qty")
    rets = _with_keys(return_lines).select(*MATCH_KEYS, "return_id", "source_id")
    pairs = lines.join(rets, MATCH_KEYS, "inner")
    return pairs.join(customer_keys, K, "left_semi").select(
        *MATCH_KEYS, "price", "item_qty", "return_id", "source_id"
    )


def unmatched_returns(receipt_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return lines (repeats kept) that match no purchased line on the three keys."""
    bought = _with_keys(receipt_lines).select(*MATCH_KEYS).distinct()
    cond = [return_lines[c] == bought[c] for c in MATCH_KEYS]
    return return_lines.join(bought, cond, "left_anti")


def return_columns(count_returns: bool = False) -> list[Column]:
    """The five return-feature expressions, in table order."""
    return list(return_column_map(count_returns).values())


def return_column_map(count_returns: bool = False) -> dict[str, Column]:
    """The five return-feature expressions over a per-customer joined frame, by name.

    The frame carries ``sum_orders``, ``sum_item_qty`` and ``count_orders``
    (purchase features) and the columns of :func:`return_aggregates` and
    :func:`receipts_with_returns_counts`, NULL where a customer has none.
    By default ``sum_returns`` sums return ids and the order ratio divides
    spend; with ``count_returns`` it counts return lines and divides the
    receipt count.
    """
    returns_total = "counted_returns" if count_returns else "sum_returns"
    orders_value = "count_orders" if count_returns else "sum_orders"
    sum_returns = F.coalesce(F.col(returns_total), F.lit(0)).cast("long")
    rwr = F.coalesce(F.col("receipts_with_returns"), F.lit(0)).cast("long")
    return {
        "source_id_10": F.coalesce(F.col("source_id_10"), F.lit(0)).cast("long").alias("source_id_10"),
        "sum_returns": sum_returns.alias("sum_returns"),
        "ratio_items_returns": ratio_or_zero(F.col("sum_item_qty"), sum_returns).alias(
            "ratio_items_returns"
        ),
        "receipts_with_returns": rwr.alias("receipts_with_returns"),
        "ratio_orders_returns": ratio_zero_when_nothing_returned(F.col(orders_value), rwr).alias(
            "ratio_orders_returns"
        ),
    }
