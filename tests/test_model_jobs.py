"""Model jobs over an input folder, saved models and the choice of a penalty."""

import os

import pytest
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.plans import evaluation, scoring, tuning
from churnkit.plans import training as training_plans

COUNT_ORDERS = schemas.FEATURE_COLUMNS.index("count_orders")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return training_plans.training_table(spark, data_dir).cache()


@pytest.fixture(scope="module")
def planted(examples):
    label = F.when(F.get("features", F.lit(COUNT_ORDERS)) <= 6, F.lit(1.0)).otherwise(F.lit(0.0))
    return examples.withColumn("label", label).cache()


def by_customer(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_score_jobs(spark, data_dir, examples):
    everyone = by_customer(evaluation.score_customers(spark, data_dir))
    held_out = by_customer(evaluation.score_held_out(spark, data_dir))
    assert everyone.keys() == by_customer(examples).keys()
    assert held_out.keys() == by_customer(training_plans.training_sides(examples)[1]).keys()
    for customer, row in held_out.items():
        assert row["churn_probability"] == pytest.approx(everyone[customer]["churn_probability"], abs=1e-6)
        assert row["prediction"] == (row["churn_probability"] > 0.5)


def test_whole_job_returns_the_evaluation(spark, data_dir, scratch_dir):
    report = evaluation.churn_end_to_end(spark, data_dir, "tree", out_dir=scratch_dir).collect()
    assert report == evaluation.evaluate_tree(spark, data_dir).collect()
    assert report == evaluation.churn_end_to_end(spark, data_dir, "tree", out_dir=scratch_dir).collect()
    assert {"order_features", "session_features", "training_examples"} <= set(os.listdir(scratch_dir))


def test_training_jobs_describe_their_models(spark, data_dir):
    weights = evaluation.train_logistic(spark, data_dir).orderBy("position").collect()
    assert [r["feature"] for r in weights] == [*schemas.FEATURE_COLUMNS, "intercept"]
    shapes = {r["model"]: r for r in evaluation.tree_summary(spark, data_dir).collect()}
    assert shapes["tree"] == evaluation.train_tree(spark, data_dir).first() and shapes["tree"]["depth"] <= 5
    assert shapes["gbt"] == evaluation.train_gbt(spark, data_dir).first() and shapes["gbt"]["trees"] == 10


def test_later_load_is_scored_by_the_saved_model(spark, planted, scratch_dir):
    earlier = planted.where(F.col("customer_id") % 3 != 0)
    # Made-up customers of the later load, with the features of known ones.
    copies = planted.withColumn("customer_id", -F.col("customer_id"))
    found = by_customer(scoring.score_later_load(spark, earlier, planted.union(copies), scratch_dir))
    known = by_customer(earlier)
    for customer, row in found.items():
        assert row["earlier_probability"] == (row["churn_probability"] if customer in known else None)
        assert row["churn_probability"] == found[abs(customer)]["churn_probability"]
    scores = spark.createDataFrame([(r["label"], r["churn_probability"]) for r in found.values()], "label double, churn_probability double")
    assert tuning.area_under_roc(scores) >= 0.9


def test_saved_models_find_features_by_name(spark, planted, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    fitted = evaluation.models.fit("logistic", planted)
    scoring.save_model(spark, fitted, path)
    turned = planted.withColumn("features", F.reverse("features"))
    names = schemas.FEATURE_COLUMNS[::-1]
    assert by_customer(scoring.score_with_saved(spark, path, turned, names)) == by_customer(evaluation.models.score(fitted, planted))
    with pytest.raises(scoring.MissingFeatures, match="age"):
        scoring.score_with_saved(spark, path, planted, [n for n in names if n != "age"])


def test_area_counts_equal_probabilities_half(spark):
    rows = [(1.0, 0.9), (0.0, 0.5), (1.0, 0.5), (0.0, 0.1), (1.0, 0.1)]
    wins = [(p > q) + (p == q) / 2 for a, p in rows if a for b, q in rows if not b]
    scored = spark.createDataFrame(rows, "label double, churn_probability double")
    assert tuning.area_under_roc(scored) == pytest.approx(sum(wins) / len(wins))
    assert tuning.area_under_roc(scored.where("label = 1")) is None


def test_penalty_with_the_greatest_mean_area_is_chosen(spark, planted, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    train, test = training_plans.training_sides(planted)
    rows = tuning.tune_penalty(spark, train, test, path, penalties=(0.01, 0.5), folds=3).collect()
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["mean_auc"] == max(r["mean_auc"] for r in rows) >= 0.85
    assert all(r["folds"] == 3 and r["min_auc"] <= r["mean_auc"] for r in rows)
    assert chosen["test_auc"] == pytest.approx(tuning.area_under_roc(scoring.score_with_saved(spark, path, test)))
    assert [r["test_auc"] for r in rows if not r["chosen"]] == [None]


def test_no_penalty_is_chosen_without_both_labels(spark, planted, scratch_dir):
    stayed = planted.where("label = 0")
    rows = tuning.tune_penalty(spark, stayed, stayed, os.path.join(scratch_dir, "none"), penalties=(0.1,)).collect()
    assert [tuple(r) for r in rows] == [(0.1, 0, None, None, False, None)]


def test_missing_features_are_filled_with_zero(spark, data_dir, examples):
    complete = by_customer(examples)
    filled = by_customer(training_plans.training_table_zero_filled(spark, data_dir))
    assert complete.keys() < filled.keys() and all(filled[c] == row for c, row in complete.items())
    assert all(len(r["features"]) == 69 and None not in r["features"] for r in filled.values())
