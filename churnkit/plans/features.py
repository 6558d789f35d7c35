"""Single-feature jobs over the input folder.

Each job reads the tables it needs from ``data_dir`` and returns one frame
keyed by customer (or by line), built from the same operators as the stored
feature tables, so a single feature can be computed, inspected or tested on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import reference_sql, schemas
from churnkit.functions.timeparse import parse_time_text
from churnkit.operators import customers as cust
from churnkit.operators import orders, returns, sessions
from churnkit.operators.activity import activity_aggregates
from churnkit.sources import tables

K = schemas.KEY


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_keys(tables.shoppers(spark, data_dir))


def _order_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    lines = tables.receipt_lines(spark, data_dir)
    return (
        _known(spark, data_dir)
        .join(orders.order_aggregates(lines), K, "left")
        .select(K, *columns)
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and units bought per known customer; NULL without lines."""
    lines = tables.receipt_lines(spark, data_dir)
    return _known(spark, data_dir).join(orders.customer_line_totals(lines), K, "left").select(
        K, "sum_orders", "sum_item_qty"
    )


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, units and lines per (customer, receipt); unknown customers included."""
    return orders.receipt_totals(tables.receipt_lines(spark, data_dir))


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, mean and largest receipt spend per known customer."""
    return _order_columns(spark, data_dir, ["min_order", "mean_order", "max_order"])


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with a known total per known customer; NULL without any receipt."""
    return _order_columns(spark, data_dir, ["count_orders"])


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, mean and largest units per receipt per known customer."""
    return _order_columns(spark, data_dir, ["min_item_qty", "mean_item_qty", "max_item_qty"])


def division_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased lines per known customer in each of divisions 4 to 7."""
    return _order_columns(spark, data_dir, [f"division_id_{d}" for d in schemas.DIVISIONS])


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased lines per known customer through each of sales channels 1 to 4."""
    return _order_columns(spark, data_dir, [f"source_id_{s}" for s in schemas.SALES_CHANNELS])


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 purchase features per known customer."""
    return _order_columns(spark, data_dir, schemas.ORDER_COLUMNS)


def line_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt line with division and channel 0/1 flags."""
    return orders.line_indicators(tables.receipt_lines(spark, data_dir))


def _checked_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master; fails if some customer id has rows that differ."""
    shoppers = tables.shoppers(spark, data_dir)
    cust.require_consistent_keys(shoppers)
    return shoppers


def _per_customer(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """Columns derived from each shoppers row, one row per customer id.

    Copies of a customer are identical, so their derived values are too; the
    de-duplication runs on the small derived row.
    """
    shoppers = _checked_shoppers(spark, data_dir).where(F.col(K).isNotNull())
    return shoppers.select(K, *columns).dropDuplicates([K])


def customer_profile_features(
    spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF
) -> DataFrame:
    """Tier flags, age, gender flags and tenure per customer at ``as_of``."""
    return cust.distinct_profiles(_checked_shoppers(spark, data_dir), as_of).drop("churn_label")


def premier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty tier as six 0/1 columns."""
    return _per_customer(spark, data_dir, *cust.premier_flags())


def gender_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female 0/1 flags from the exact gender text."""
    return _per_customer(spark, data_dir, *cust.gender_flags())


def customer_age(spark: SparkSession, data_dir: str, as_of: str = "2017-01-01") -> DataFrame:
    """Age in years at ``as_of`` from the birth year."""
    return _per_customer(spark, data_dir, cust.age(as_of))


def customer_tenure(
    spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_AS_OF
) -> DataFrame:
    """Parsed sign-up time and whole days of membership at ``as_of``."""
    return _per_customer(spark, data_dir, cust.created_at(), cust.tenure_days(as_of))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sign-up and visit-start text with its parsed time."""
    texts = (
        tables.shoppers(spark, data_dir).select(F.col("date_created").alias("raw"))
        .unionByName(tables.web_sessions(spark, data_dir).select(F.col("start_time").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select("raw", parse_time_text(F.col("raw")).alias("parsed"))


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn code copied beside the 0/1 training label."""
    return _per_customer(spark, data_dir, "churn_label", cust.binary_label().alias("label"))


def _return_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers with purchase totals and return aggregates attached; each line table is read once."""
    lines = tables.receipt_lines(spark, data_dir)
    rets = tables.return_lines(spark, data_dir)
    return _known(spark, data_dir).join(activity_aggregates(lines, rets), K, "left")


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five return features per known customer."""
    return _return_frame(spark, data_dir).select(K, *returns.return_columns(False))


def return_features_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that count returns and divide the receipt count."""
    return _return_frame(spark, data_dir).select(K, *returns.return_columns(True))


def _return_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _return_frame(spark, data_dir).select(K, returns.return_column_map(False)[name])


def return_source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines through channel 10 per known customer; 0 without returns."""
    rets = tables.return_lines(spark, data_dir)
    return _known(spark, data_dir).join(returns.return_aggregates(rets), K, "left").select(
        K, F.coalesce(F.col("source_id_10"), F.lit(0)).cast("long").alias("source_id_10")
    )


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of return ids per known customer; 0 without returns."""
    rets = tables.return_lines(spark, data_dir)
    return _known(spark, data_dir).join(returns.return_aggregates(rets), K, "left").select(
        K, F.coalesce(F.col("sum_returns"), F.lit(0)).cast("long").alias("sum_returns")
    )


def ratio_items_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units bought per summed return id; 0 when undefined."""
    return _return_feature(spark, data_dir, "ratio_items_returns")


def ratio_orders_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per receipt with returns; 0 for no returns, NULL when undefined."""
    return _return_feature(spark, data_dir, "ratio_orders_returns")


def receipts_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receipts with a returned purchased line, per known customer."""
    lines = tables.receipt_lines(spark, data_dir)
    rets = tables.return_lines(spark, data_dir)
    return _known(spark, data_dir).join(
        returns.receipts_with_returns_counts(lines, rets), K, "left"
    ).select(K, F.coalesce(F.col("receipts_with_returns"), F.lit(0)).cast("long").alias("receipts_with_returns"))


def approx_receipts_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of receipts with returns per known customer."""
    lines = tables.receipt_lines(spark, data_dir)
    rets = tables.return_lines(spark, data_dir)
    return _known(spark, data_dir).join(
        returns.approx_receipts_with_returns_counts(lines, rets), K, "left"
    ).select(K, F.coalesce(F.col("receipts_with_returns"), F.lit(0)).cast("long").alias("receipts_with_returns"))


def match_returns_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased lines of known customers paired with their matching return lines."""
    return returns.match_returns_to_lines(
        tables.receipt_lines(spark, data_dir),
        tables.return_lines(spark, data_dir),
        _known(spark, data_dir),
    )


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per known customer with sessions."""
    return sessions.session_features(
        _known(spark, data_dir), tables.web_sessions(spark, data_dir), stats=()
    ).select(K, "nb_sessions")


def session_counter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean and max of the nine visit counters per known customer with sessions."""
    return sessions.session_features(
        _known(spark, data_dir), tables.web_sessions(spark, data_dir), stats=("min", "mean", "max")
    ).drop("nb_sessions")


def session_nonzero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions with each counter non-zero, per known customer with sessions."""
    return sessions.session_features(
        _known(spark, data_dir), tables.web_sessions(spark, data_dir), stats=("p_not0",)
    ).drop("nb_sessions")


def known_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows of known customers, unchanged."""
    return sessions.known_customer_sessions(_known(spark, data_dir), tables.web_sessions(spark, data_dir))


# Reference SQL (DuckDB) of the single-feature jobs. Most are projections of
# the order feature table's reference statement, which defines every column
# from the input tables directly.
ORDER_FEATURE_SQL = reference_sql.load("order_feature_table")


def _order_table_columns_sql(columns: list[str]) -> str:
    return f"SELECT customer_id, {', '.join(columns)} FROM ({ORDER_FEATURE_SQL}) AS order_table"


RETURN_FEATURES_COUNTED_SQL = f"""
SELECT t.customer_id, t.source_id_10,
       CAST(coalesce(c.counted, 0) AS BIGINT) AS sum_returns,
       CASE WHEN t.sum_item_qty IS NULL OR coalesce(c.counted, 0) = 0 THEN 0.0
            ELSE t.sum_item_qty / c.counted END AS ratio_items_returns,
       t.receipts_with_returns,
       CASE WHEN t.count_orders IS NULL THEN NULL
            WHEN t.receipts_with_returns <> 0 THEN t.count_orders / t.receipts_with_returns
            WHEN t.count_orders <> 0 THEN 0.0
            ELSE NULL END AS ratio_orders_returns
FROM ({ORDER_FEATURE_SQL}) AS t
LEFT JOIN (SELECT customer_id, count(return_id) AS counted FROM return_lines GROUP BY customer_id) AS c
USING (customer_id)
"""

CUSTOMER_TENURE_SQL = r"""
SELECT customer_id, created_at,
       CAST(floor((epoch_us(TIMESTAMP '2017-01-01 00:00:00') - epoch_us(created_at)) / 86400000000.0) AS INTEGER)
           AS tenure_days
FROM (
    SELECT customer_id,
           CASE WHEN regexp_matches(trim(date_created), '^\d{4}-\d{2}-\d{2}$')
                  OR regexp_matches(trim(date_created), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
                THEN TRY_CAST(regexp_replace(replace(trim(date_created), 'T', ' '), 'Z$', '') AS TIMESTAMP)
           END AS created_at
    FROM (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL)
)
"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT raw,
       CASE WHEN regexp_matches(trim(raw), '^\d{4}-\d{2}-\d{2}$')
              OR regexp_matches(trim(raw), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
            THEN TRY_CAST(regexp_replace(replace(trim(raw), 'T', ' '), 'Z$', '') AS TIMESTAMP)
       END AS parsed
FROM (SELECT date_created AS raw FROM shoppers UNION SELECT start_time FROM web_sessions)
WHERE raw IS NOT NULL
"""

BINARY_LABEL_SQL = """
SELECT DISTINCT customer_id, churn_label, CASE WHEN churn_label = 2 THEN 1.0 ELSE 0.0 END AS label
FROM shoppers WHERE customer_id IS NOT NULL
"""

RECEIPT_TOTALS_SQL = """
SELECT customer_id, receipt_id, sum(price) AS spend, CAST(sum(item_qty) AS BIGINT) AS items,
       CAST(count(*) AS BIGINT) AS lines
FROM receipt_lines WHERE customer_id IS NOT NULL AND receipt_id IS NOT NULL
GROUP BY customer_id, receipt_id
"""

LINE_INDICATORS_SQL = """
SELECT customer_id, receipt_id, product_id, division_id, source_id,
       CASE WHEN division_id = 4 THEN 1 ELSE 0 END AS division_id_4,
       CASE WHEN division_id = 5 THEN 1 ELSE 0 END AS division_id_5,
       CASE WHEN division_id = 6 THEN 1 ELSE 0 END AS division_id_6,
       CASE WHEN division_id = 7 THEN 1 ELSE 0 END AS division_id_7,
       CASE WHEN source_id = 1 THEN 1 ELSE 0 END AS source_id_1,
       CASE WHEN source_id = 2 THEN 1 ELSE 0 END AS source_id_2,
       CASE WHEN source_id = 3 THEN 1 ELSE 0 END AS source_id_3,
       CASE WHEN source_id = 4 THEN 1 ELSE 0 END AS source_id_4
FROM receipt_lines
"""

MATCH_RETURNS_TO_LINES_SQL = """
SELECT l.customer_id, l.receipt_id, l.product_id, l.price, l.item_qty, r.return_id, r.source_id
FROM receipt_lines l
JOIN return_lines r
  ON r.customer_id = l.customer_id AND r.receipt_id = l.receipt_id AND r.product_id = l.product_id
WHERE l.customer_id IN (SELECT customer_id FROM shoppers)
"""

KNOWN_CUSTOMER_SESSIONS_SQL = """
SELECT * FROM web_sessions WHERE customer_id IN (SELECT customer_id FROM shoppers)
"""

REFERENCE_SQL = {
    "customer_totals": _order_table_columns_sql(["sum_orders", "sum_item_qty"]),
    "order_value_stats": _order_table_columns_sql(["min_order", "mean_order", "max_order"]),
    "order_count": _order_table_columns_sql(["count_orders"]),
    "basket_size_stats": _order_table_columns_sql(["min_item_qty", "mean_item_qty", "max_item_qty"]),
    "division_counts": _order_table_columns_sql([f"division_id_{d}" for d in schemas.DIVISIONS]),
    "source_counts": _order_table_columns_sql([f"source_id_{s}" for s in schemas.SALES_CHANNELS]),
    "order_features": _order_table_columns_sql(schemas.ORDER_COLUMNS),
    "customer_profile_features": _order_table_columns_sql(schemas.PROFILE_COLUMNS),
    "premier_one_hot": _order_table_columns_sql([f"premier_{i}" for i in schemas.PREMIER_TIERS]),
    "gender_flags": _order_table_columns_sql(["male", "female"]),
    "customer_age": _order_table_columns_sql(["age"]),
    "customer_tenure": CUSTOMER_TENURE_SQL,
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "binary_label": BINARY_LABEL_SQL,
    "return_features": _order_table_columns_sql(schemas.RETURN_COLUMNS),
    "return_features_counted": RETURN_FEATURES_COUNTED_SQL,
    "return_source_count": _order_table_columns_sql(["source_id_10"]),
    "return_totals": _order_table_columns_sql(["sum_returns"]),
    "receipts_with_returns": _order_table_columns_sql(["receipts_with_returns"]),
    "ratio_items_returns": _order_table_columns_sql(["ratio_items_returns"]),
    "ratio_orders_returns": _order_table_columns_sql(["ratio_orders_returns"]),
    "receipt_totals": RECEIPT_TOTALS_SQL,
    "line_indicators": LINE_INDICATORS_SQL,
    "match_returns_to_lines": MATCH_RETURNS_TO_LINES_SQL,
    "known_customer_sessions": KNOWN_CUSTOMER_SESSIONS_SQL,
}
