"""Command-line runs of the churn jobs.

    python -m churnkit load-feeds --feeds DIR --data DIR
    python -m churnkit order-features --data DIR [--out DIR] [--as-of TS]
    python -m churnkit session-features --data DIR [--out DIR]
    python -m churnkit evaluate --data DIR --model logistic|tree|gbt [--balanced] [--seed N]
    python -m churnkit compare --data DIR [--balanced] [--seed N]
    python -m churnkit score --data DIR --model logistic|tree|gbt [--out DIR]

``--data`` is a folder with the Parquet tables (shoppers, receipt_lines,
return_lines, web_sessions); ``load-feeds`` makes it from the raw feed
directories customer, receipts, returns and websessions. Stored tables go to ``--out``, by default a
folder under the session's ``spark.checkpoint.dir``. Submit with
``spark-submit -m churnkit ...`` or run locally with ``--master local[*]``.
"""

from __future__ import annotations

import argparse

from churnkit import schemas
from churnkit.plans import evaluation, feature_tables, feeds
from churnkit.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnkit", description="Customer-churn jobs on Spark")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = parser.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load-feeds")
    load.add_argument("--feeds", required=True)
    load.add_argument("--data", required=True)
    for name in ("order-features", "session-features", "evaluate", "compare", "score"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", default=None)
        p.add_argument("--as-of", default=schemas.DEFAULT_AS_OF)
        p.add_argument("--model", default="logistic", choices=["logistic", "tree", "gbt"])
        p.add_argument("--balanced", action="store_true")
        p.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = get_session("churnkit", master=args.master)
    if args.job == "load-feeds":
        rejected = feeds.load_feed_directories(spark, args.feeds, args.data)
        print(f"rejected lines: {rejected.count()}")
    elif args.job == "order-features":
        df = feature_tables.order_feature_table(spark, args.data, args.out, as_of=args.as_of)
        print(f"order feature table: {df.count()} customers")
    elif args.job == "session-features":
        df = feature_tables.session_feature_table(spark, args.data, args.out)
        print(f"session feature table: {df.count()} customers")
    elif args.job == "evaluate":
        ev = evaluation.evaluate(spark, args.data, args.model, args.balanced, args.seed, args.out, args.as_of)
        ev.report.show(truncate=False, vertical=True)
        ev.details.show(100, truncate=False)
    elif args.job == "compare":
        evaluation.compare_models(spark, args.data, args.balanced, args.seed).show(truncate=False)
    elif args.job == "score":
        df = evaluation.score_customers(spark, args.data, args.model, args.balanced, args.seed, args.out)
        print(f"scored {df.count()} customers")
    spark.stop()


if __name__ == "__main__":
    main()
