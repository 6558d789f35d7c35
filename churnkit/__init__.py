"""Customer-churn analytics on Spark.

Turns customer, receipt, return and web-session tables into per-customer
feature tables, builds labelled training sets, trains and evaluates churn
classifiers, and keeps the feature tables current from streams and batches.
"""

__version__ = "0.1.0"
