"""Input checks: key usability, repeated lines, orphan activity, unmatched returns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnkit import reference_sql, schemas
from churnkit.operators import customers as cust
from churnkit.operators import quality, returns
from churnkit.plans import feature_tables
from churnkit.sources import storage, tables


def validate_shopper_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on several rows, with row and distinct-version counts."""
    return cust.shopper_key_report(tables.shoppers(spark, data_dir))


def repeated_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines delivered more than once, with their number of copies."""
    return quality.repeated_rows(tables.receipt_lines(spark, data_dir), "copies")


def orphan_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity table, rows that cannot be attached to a known customer."""
    keys = cust.customer_keys(tables.shoppers(spark, data_dir))
    parts = [
        quality.orphan_counts(name, tables.read_table(spark, data_dir, name).select(schemas.KEY), keys)
        for name in ("receipt_lines", "return_lines", "web_sessions")
    ]
    return reduce(DataFrame.unionByName, parts)


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines matching no purchased line on customer, receipt and product."""
    return returns.unmatched_returns(
        tables.receipt_lines(spark, data_dir), tables.return_lines(spark, data_dir)
    )


def drop_null_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-value count per column of the stored order feature table, and whether it is kept."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "drop_null_columns")
    table = feature_tables.order_feature_table(spark, data_dir, out_dir)
    return quality.null_column_report(table)


# Reference SQL (DuckDB) of the checks.
VALIDATE_SHOPPER_KEYS_SQL = """
WITH versions AS (
    SELECT customer_id, churn_label, gender, shipping_country, date_created, year_of_birth, premier,
           count(*) AS n
    FROM shoppers GROUP BY ALL
)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY customer_id HAVING sum(n) > 1
"""

REPEATED_RECEIPT_LINES_SQL = """
SELECT customer_id, product_id, division_id, source_id, item_qty, signal_date, receipt_id, price,
       CAST(count(*) AS BIGINT) AS copies
FROM receipt_lines GROUP BY ALL HAVING count(*) >= 2
"""

_ORPHAN_PART = """
SELECT '{t}' AS source,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL
                              AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS BIGINT)
           AS unknown_customer_rows,
       CAST(count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL
                              AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS BIGINT)
           AS unknown_customers
FROM {t}
"""

ORPHAN_ACTIVITY_REPORT_SQL = " UNION ALL ".join(
    _ORPHAN_PART.format(t=t) for t in ("receipt_lines", "return_lines", "web_sessions")
)

UNMATCHED_RETURNS_SQL = """
SELECT * FROM return_lines r
WHERE NOT EXISTS (
    SELECT 1 FROM receipt_lines l
    WHERE l.customer_id = r.customer_id AND l.receipt_id = r.receipt_id AND l.product_id = r.product_id
)
"""

def _null_report_sql() -> str:
    order_sql = reference_sql.load("order_feature_table")
    parts = []
    for i, field in enumerate(schemas.ORDER_TABLE.fields, start=1):
        missing = f"{field.name} IS NULL"
        if field.dataType.simpleString() == "double":
            missing += f" OR isnan({field.name})"
        parts.append(
            f"SELECT {i} AS position, '{field.name}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS nulls FROM order_table"
        )
    return f"""
        WITH order_table AS ({order_sql})
        SELECT position, column_name, nulls, nulls = 0 AS kept FROM ({" UNION ALL ".join(parts)})
    """


DROP_NULL_COLUMNS_SQL = _null_report_sql()

REFERENCE_SQL = {
    "drop_null_columns": DROP_NULL_COLUMNS_SQL,
    "validate_shopper_keys": VALIDATE_SHOPPER_KEYS_SQL,
    "repeated_receipt_lines": REPEATED_RECEIPT_LINES_SQL,
    "orphan_activity_report": ORPHAN_ACTIVITY_REPORT_SQL,
    "unmatched_returns": UNMATCHED_RETURNS_SQL,
}
