"""Training-set jobs: labelled examples, split, balancing, label and slot indexing.

The examples are built from the two *stored* feature tables and stored
themselves, so every later step (split, fit, score) reads a short, fixed
lineage instead of re-running the feature jobs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from churnkit import reference_sql, schemas
from churnkit.operators import customers as cust
from churnkit.operators import models, training
from churnkit.plans import feature_tables
from churnkit.sources import storage, tables

K = schemas.KEY
EXAMPLES = "training_examples"
DEFAULT_SEED = 42


def build_feature_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = schemas.DEFAULT_AS_OF
) -> str:
    """Build and store both feature tables of ``data_dir``; return the folder holding them.

    The customer key is checked once for both tables, and no text export is
    written: training reads the Parquet tables. The two tables are
    independent, so their jobs are submitted together from two threads and
    share the cluster.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "feature_tables")
    cust.require_consistent_keys(tables.shoppers(spark, data_dir))
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(
                feature_tables.order_feature_table,
                spark, data_dir, out_dir, as_of=as_of, check_keys=False, export=False,
            ),
            pool.submit(feature_tables.session_feature_table, spark, data_dir, out_dir, check_keys=False, export=False),
        ]
        for job in jobs:
            job.result()
    return out_dir


def examples_from_tables(spark: SparkSession, out_dir: str, fill_missing: bool = False) -> DataFrame:
    """Labelled examples from the stored feature tables in ``out_dir``."""
    return training.training_examples(
        feature_tables.read_order_feature_table(spark, out_dir),
        feature_tables.read_session_feature_table(spark, out_dir),
        fill_missing,
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = schemas.DEFAULT_AS_OF,
    fill_missing: bool = False,
) -> DataFrame:
    """Build both feature tables, then store and return the labelled examples.

    Customers with a missing feature are left out, or kept with 0 in its place if ``fill_missing``.
    """
    out_dir = out_dir or storage.work_dir(spark, data_dir, "training_table")
    build_feature_tables(spark, data_dir, out_dir, as_of)
    path = os.path.join(out_dir, EXAMPLES)
    storage.write_parquet(examples_from_tables(spark, out_dir, fill_missing), path)
    return spark.read.parquet(path)


def training_table_zero_filled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled examples of all customers with sessions; missing features are 0."""
    return training_table(
        spark, data_dir, out_dir or storage.work_dir(spark, data_dir, "training_table_zero_filled"), fill_missing=True
    )


def examples_of_load(
    spark: SparkSession, load: tuple[DataFrame, DataFrame, DataFrame, DataFrame], out_dir: str, as_of: str = schemas.DEFAULT_AS_OF
) -> DataFrame:
    """Labelled examples of one load: customers, receipt lines, return lines and sessions.

    Both feature tables and the examples are stored in ``out_dir``.
    """
    shoppers, receipt_lines, return_lines, web_sessions = load
    cust.require_consistent_keys(shoppers)
    orders = feature_tables.build_order_feature_table(shoppers, receipt_lines, return_lines, as_of)
    sessions = feature_tables.build_session_feature_table(shoppers, web_sessions)
    feature_tables.store_table(spark, orders, out_dir, feature_tables.ORDER_TABLE, export=False)
    feature_tables.store_table(spark, sessions, out_dir, feature_tables.SESSION_TABLE, export=False)
    path = os.path.join(out_dir, EXAMPLES)
    storage.write_parquet(examples_from_tables(spark, out_dir), path)
    return spark.read.parquet(path)


def examples_for(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The stored examples of ``data_dir``, built in ``job``'s own work folder."""
    return training_table(spark, data_dir, storage.work_dir(spark, data_dir, job))


def assemble_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key and 69-value feature vector of every complete row of the joined feature tables."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "assemble_features")
    build_feature_tables(spark, data_dir, out_dir)
    joined = training.joined_feature_tables(
        feature_tables.read_order_feature_table(spark, out_dir),
        feature_tables.read_session_feature_table(spark, out_dir),
    )
    return training.assemble_features(training.drop_incomplete_rows(joined))


def label_constant(
    spark: SparkSession, data_dir: str, column: str = "sum_orders", cls: float = 1.0, out_dir: str | None = None
) -> DataFrame:
    """One-value examples of one order-table column, all labelled ``cls``."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "label_constant")
    table = feature_tables.order_feature_table(spark, data_dir, out_dir)
    return training.label_constant(table, column, cls)


def class_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Examples per label in the whole training table and on its training side."""
    return training.class_counts(examples_for(spark, data_dir, "class_counts"), seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Key, label and side ('train' or 'test') of every example."""
    return training.split_sides(examples_for(spark, data_dir, "train_test_split").select(K, "label"), seed)


def balance_classes(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training rows after under-sampling the larger class."""
    train = training.train_rows(examples_for(spark, data_dir, "balance_classes").select(K, "label"), seed)
    return training.balance_classes(train, seed)


def index_labels(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class index of each label, by falling frequency among training rows."""
    return training.index_labels(training.train_rows(examples_for(spark, data_dir, "index_labels").select(K, "label"), seed))


def index_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Slots with at most two distinct training values, with each value's category."""
    train = training.train_rows(examples_for(spark, data_dir, "index_features"), seed)
    fitted = models.feature_indexer().fit(models.with_vectors(train))
    return models.category_maps(spark, fitted)


def training_sides(
    examples: DataFrame, seed: int = DEFAULT_SEED, balanced: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` examples; the training side balanced when asked."""
    train = training.train_rows(examples, seed)
    if balanced:
        train = training.balance_classes(train, seed)
    return train, training.test_rows(examples, seed)


__all__ = [
    "assemble_features",
    "balance_classes",
    "build_feature_tables",
    "class_counts",
    "examples_for",
    "examples_from_tables",
    "examples_of_load",
    "index_features",
    "index_labels",
    "label_constant",
    "train_test_split",
    "training_sides",
    "training_table",
    "training_table_zero_filled",
]


# Reference SQL (DuckDB) of the training-set jobs, over the feature tables'
# reference statements.
def _examples_sql(select: str, complete_only: bool = True) -> str:
    complete = "true" if not complete_only else " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in schemas.FEATURE_COLUMNS
    )
    return f"""
        WITH order_table AS ({reference_sql.load("order_feature_table")}),
             session_table AS ({reference_sql.load("session_feature_table")})
        SELECT {select}
        FROM order_table JOIN session_table USING (customer_id)
        WHERE {complete}
    """


_FEATURE_LIST = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in schemas.FEATURE_COLUMNS) + "]"

TRAINING_TABLE_SQL = _examples_sql(
    f"customer_id, CASE WHEN churn_label = 2 THEN 1.0 ELSE 0.0 END AS label, {_FEATURE_LIST} AS features"
)
_FILLED_LIST = "[" + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END" for c in schemas.FEATURE_COLUMNS
) + "]"
ZERO_FILLED_SQL = _examples_sql(
    f"customer_id, CASE WHEN churn_label = 2 THEN 1.0 ELSE 0.0 END AS label, {_FILLED_LIST} AS features", complete_only=False
)
ASSEMBLE_FEATURES_SQL = _examples_sql(f"customer_id, {_FEATURE_LIST} AS features")
LABEL_CONSTANT_SQL = f"""
    SELECT customer_id, 1.0 AS label, [CAST(sum_orders AS DOUBLE)] AS features
    FROM ({reference_sql.load("order_feature_table")}) WHERE sum_orders IS NOT NULL
"""

def _draw_sql(salt: str, seed: int = DEFAULT_SEED) -> str:
    digits = training.DRAW_HEX_DIGITS
    return (
        f"CAST(('0x' || substr(md5('{salt}:{seed}:' || CAST(customer_id AS VARCHAR)), 1, {digits})) AS BIGINT)"
        f" / {float(16**digits)}"
    )


_SIDED_SQL = f"""
    SELECT customer_id, label,
           CASE WHEN {_draw_sql(training.SPLIT_SALT)} < {training.TRAIN_SHARE} THEN 'train' ELSE 'test' END AS side
    FROM ({TRAINING_TABLE_SQL})
"""
_TRAIN_SQL = f"SELECT customer_id, label FROM ({_SIDED_SQL}) WHERE side = 'train'"

TRAIN_TEST_SPLIT_SQL = _SIDED_SQL
CLASS_COUNTS_SQL = f"""
    SELECT 'all' AS scope, label, CAST(count(*) AS BIGINT) AS rows FROM ({_SIDED_SQL}) GROUP BY label
    UNION ALL
    SELECT 'train', label, CAST(count(*) AS BIGINT) FROM ({_TRAIN_SQL}) GROUP BY label
"""
BALANCE_CLASSES_SQL = f"""
    WITH train AS ({_TRAIN_SQL}),
         sizes AS (SELECT label, count(*) AS n FROM train GROUP BY label),
         small AS (SELECT label, n FROM sizes ORDER BY n, label LIMIT 1),
         big AS (SELECT label, n FROM sizes ORDER BY n DESC, label DESC LIMIT 1)
    SELECT customer_id, label FROM train
    WHERE label = (SELECT label FROM small)
       OR {_draw_sql(training.BALANCE_SALT)} < (SELECT n FROM small) / (SELECT n FROM big)
"""
INDEX_LABELS_SQL = f"""
    SELECT label,
           CAST(row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1 AS DOUBLE) AS label_index,
           CAST(count(*) AS BIGINT) AS rows
    FROM ({_TRAIN_SQL}) GROUP BY label
"""

REFERENCE_SQL = {
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "balance_classes": BALANCE_CLASSES_SQL,
    "index_labels": INDEX_LABELS_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "training_table_zero_filled": ZERO_FILLED_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "label_constant": LABEL_CONSTANT_SQL,
}
