"""Declared schemas, column orders and category domains of the churn tables.

Every loader selects and casts to these schemas, so a job never depends on
schema inference or on the physical column order of its input files.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customer_id"

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("churn_label", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("shipping_country", T.StringType()),
    T.StructField("date_created", T.StringType()),
    T.StructField("year_of_birth", T.IntegerType()),
    T.StructField("premier", T.IntegerType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("division_id", T.IntegerType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("item_qty", T.IntegerType()),
    T.StructField("signal_date", T.TimestampNTZType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

RETURN_LINES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("division_id", T.IntegerType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("item_qty", T.IntegerType()),
    T.StructField("signal_date", T.TimestampNTZType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("return_id", T.LongType()),
    T.StructField("return_action", T.StringType()),
    T.StructField("return_reason", T.StringType()),
])

# The nine per-visit activity counters, in web_sessions column order.
SESSION_COUNTERS = [
    "page_view_count",
    "non_page_view_events_count",
    "product_view_count",
    "product_views_distinct_count",
    "products_added_to_bag_count",
    "products_saved_for_later_from_product_page_count",
    "products_saved_for_later_from_category_page_count",
    "products_purchased_distinct_count",
    "products_purchased_total_count",
]

WEB_SESSIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("page_view_count", T.IntegerType()),
    T.StructField("non_page_view_events_count", T.IntegerType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("screen_resolution", T.StringType()),
    T.StructField("browser_size", T.StringType()),
    T.StructField("product_view_count", T.IntegerType()),
    T.StructField("product_views_distinct_count", T.IntegerType()),
    T.StructField("products_added_to_bag_count", T.IntegerType()),
    T.StructField("products_saved_for_later_from_product_page_count", T.IntegerType()),
    T.StructField("products_saved_for_later_from_category_page_count", T.IntegerType()),
    T.StructField("products_purchased_distinct_count", T.IntegerType()),
    T.StructField("products_purchased_total_count", T.IntegerType()),
])

FEED_LINES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "shoppers": SHOPPERS,
    "receipt_lines": RECEIPT_LINES,
    "return_lines": RETURN_LINES,
    "web_sessions": WEB_SESSIONS,
    "feed_lines": FEED_LINES,
}

# Raw feed directory name -> typed schema of its lines.
FEED_SCHEMAS = {
    "customer": SHOPPERS,
    "receipts": RECEIPT_LINES,
    "returns": RETURN_LINES,
    "websessions": WEB_SESSIONS,
}
# Raw feed directory name -> table that its accepted lines form.
FEED_TABLES = {
    "customer": "shoppers",
    "receipts": "receipt_lines",
    "returns": "return_lines",
    "websessions": "web_sessions",
}

# Category domains that become one 0/1 flag or one count each.
PREMIER_TIERS = [1, 2, 3, 4, 5, 6]
DIVISIONS = [4, 5, 6, 7]
SALES_CHANNELS = [1, 2, 3, 4]
RETURN_CHANNEL = 10
CHURN_CODE = 2

DEFAULT_AS_OF = "2017-01-01 00:00:00"

PROFILE_COLUMNS = (
    [f"premier_{i}" for i in PREMIER_TIERS] + ["age", "male", "female", "tenure_days"]
)
ORDER_COLUMNS = (
    ["sum_orders", "min_order", "mean_order", "max_order", "count_orders",
     "sum_item_qty", "min_item_qty", "mean_item_qty", "max_item_qty"]
    + [f"division_id_{i}" for i in DIVISIONS]
    + [f"source_id_{i}" for i in SALES_CHANNELS]
)
RETURN_COLUMNS = [
    "source_id_10", "sum_returns", "ratio_items_returns",
    "receipts_with_returns", "ratio_orders_returns",
]
ORDER_TABLE_COLUMNS = [KEY, "churn_label"] + PROFILE_COLUMNS + ORDER_COLUMNS + RETURN_COLUMNS

SESSION_STAT_COLUMNS = [
    f"{stat}_{counter}"
    for counter in SESSION_COUNTERS
    for stat in ("min", "mean", "max", "p_not0")
]
SESSION_TABLE_COLUMNS = [KEY, "nb_sessions"] + SESSION_STAT_COLUMNS

# The 69 model inputs, in vector order.
FEATURE_COLUMNS = ORDER_TABLE_COLUMNS[2:] + SESSION_TABLE_COLUMNS[1:]


def _order_table_type(column: str) -> T.DataType:
    if column == KEY:
        return T.LongType()
    if column in PROFILE_COLUMNS or column == "churn_label":
        return T.IntegerType()
    if column.startswith(("sum_orders", "min_order", "mean_order", "max_order", "mean_item", "ratio_")):
        return T.DoubleType()
    return T.LongType()


def _session_table_type(column: str) -> T.DataType:
    if column in (KEY, "nb_sessions"):
        return T.LongType()
    if column.startswith(("mean_", "p_not0_")):
        return T.DoubleType()
    return T.IntegerType()


ORDER_TABLE = T.StructType([T.StructField(c, _order_table_type(c)) for c in ORDER_TABLE_COLUMNS])
SESSION_TABLE = T.StructType([T.StructField(c, _session_table_type(c)) for c in SESSION_TABLE_COLUMNS])
