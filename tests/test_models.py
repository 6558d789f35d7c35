"""Models learn a planted label; metrics agree with hand counts and Spark's evaluators."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import metrics, models, training
from churnkit.plans import evaluation, training as training_plans

COUNT_ORDERS = schemas.FEATURE_COLUMNS.index("count_orders")


@pytest.fixture(scope="module")
def planted(spark, data_root, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("features"))
    examples = training_plans.training_table(spark, os.path.join(data_root, "sf0.01"), out_dir)
    label = F.when(F.get(F.col("features"), COUNT_ORDERS) <= 6, F.lit(1.0)).otherwise(F.lit(0.0))
    return examples.select("customer_id", label.alias("label"), "features").cache()


def _auc(scored):
    return BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)


@pytest.mark.parametrize("model", ["tree", "gbt"])
def test_trees_learn_planted_label(spark, planted, model):
    ev = evaluation.evaluate_on(spark, planted, model)
    row = ev.report.collect()[0]
    assert row["accuracy"] >= 0.95
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_rows"]


def test_logistic_ranks_positives_higher(spark, planted):
    train, test = training_plans.training_sides(planted)
    fitted = models.fit("logistic", train)
    assert _auc(models.score(fitted, test)) >= 0.8


def test_logistic_weights_reproduce_predictions(spark, planted):
    train, test = training_plans.training_sides(planted)
    fitted = models.fit("logistic", train)
    weights = models.logistic_weights(spark, fitted).orderBy("position").collect()
    assert len(weights) == 70 and weights[-1]["feature"] == "intercept"
    w = np.array([r["weight"] for r in weights[:-1]])
    b = weights[-1]["weight"]
    rows = models.score(fitted, test).join(test.select("customer_id", "features"), "customer_id").collect()
    for r in rows:
        margin = b + float(np.dot(w, np.array(r["features"])))
        assert (margin > 0) == (r["prediction"] == 1.0)


def test_balanced_training_and_positive_majority(spark, planted):
    flipped = planted.select("customer_id", (F.lit(1.0) - F.col("label")).alias("label"), "features")
    ev = evaluation.evaluate_on(spark, flipped, "tree", balanced=True)
    row = ev.report.collect()[0]
    assert row["balanced"] is True
    assert row["accuracy"] >= 0.9
    scored = models.score(ev.fitted, training.test_rows(flipped))
    acc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    assert row["accuracy"] == pytest.approx(acc.evaluate(scored))


def test_tree_shapes(spark, planted):
    train, _ = training_plans.training_sides(planted)
    for model, trees in (("tree", 1), ("gbt", 10)):
        name, n, depth, nodes = models.tree_shape(model, models.fit(model, train))
        assert (name, n) == (model, trees)
        assert 0 <= depth <= 5 and nodes <= 63 * trees


def test_category_maps_put_zero_first(spark, planted):
    train, _ = training_plans.training_sides(planted)
    fitted = models.feature_indexer().fit(models.with_vectors(train))
    rows = models.category_maps(spark, fitted).collect()
    by_slot = {}
    for r in rows:
        by_slot.setdefault(r["slot"], []).append((r["value"], r["category"]))
    for pairs in by_slot.values():
        assert len(pairs) <= 2
        if any(v == 0.0 for v, _ in pairs):
            assert dict(pairs)[0.0] == 0


def test_metrics_from_hand_counts(spark):
    # Made-up predictions: 5 true negatives, 1 false positive, 2 false negatives, 2 true positives.
    rows = [(i, 0.0, 0.0) for i in range(5)] + [(5, 0.0, 1.0)] + [(6, 1.0, 0.0), (7, 1.0, 0.0)]
    rows += [(8, 1.0, 1.0), (9, 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "customer_id long, label double, prediction double")
    report = metrics.classification_report(scored).collect()[0]
    assert (report["tn"], report["fp"], report["fn"], report["tp"]) == (5, 1, 2, 2)
    assert report["accuracy"] == pytest.approx(0.7) and report["test_error"] == pytest.approx(0.3)
    assert report["f1_micro"] == pytest.approx(0.7)
    assert report["precision_1"] == pytest.approx(2 / 3) and report["recall_1"] == pytest.approx(0.5)
    assert report["precision_0"] == pytest.approx(5 / 7) and report["recall_0"] == pytest.approx(5 / 6)
    matrix = {r["label"]: (r["predicted_0"], r["predicted_1"]) for r in metrics.confusion_matrix(scored).collect()}
    assert matrix == {0.0: (5, 1), 1.0: (2, 2)}
    for metric, label in (("precisionByLabel", 1.0), ("recallByLabel", 0.0)):
        spark_value = MulticlassClassificationEvaluator(
            labelCol="label", predictionCol="prediction", metricName=metric, metricLabel=label
        ).evaluate(scored)
        ours = {r["class"]: r[1] for r in (
            metrics.precision_by_class(scored) if metric.startswith("precision") else metrics.recall_by_class(scored)
        ).collect()}
        assert ours[label] == pytest.approx(spark_value)


def test_metrics_when_a_class_is_never_predicted(spark):
    # Made-up predictions: everything predicted 0.
    scored = spark.createDataFrame([(1, 1.0, 0.0), (2, 0.0, 0.0)], "customer_id long, label double, prediction double")
    precision = {r["class"]: r["precision"] for r in metrics.precision_by_class(scored).collect()}
    assert precision[1.0] == 0.0
    f1 = {r["scope"]: r["f1"] for r in metrics.f1_score(scored).collect()}
    assert f1["1"] == 0.0 and f1["micro"] == pytest.approx(0.5)


def test_feature_importances_sum_to_one(spark, planted):
    train, _ = training_plans.training_sides(planted)
    for model in ("tree", "gbt"):
        rows = models.feature_importances(spark, model, models.fit(model, train)).collect()
        assert len(rows) == len(schemas.FEATURE_COLUMNS)
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
        top = max(rows, key=lambda r: r["importance"])
        assert top["feature"] in ("count_orders", "sum_orders", "mean_order", "sum_item_qty", "division_id_4",
                                  "division_id_5", "division_id_6", "division_id_7", "source_id_1", "source_id_2",
                                  "source_id_3", "source_id_4", "receipts_with_returns", "ratio_orders_returns")


def test_evaluation_repeats_exactly(spark, planted):
    for model in ("logistic", "gbt"):
        first = evaluation.evaluate_on(spark, planted, model).report.collect()
        second = evaluation.evaluate_on(spark, planted.repartition(5), model).report.collect()
        assert first[0]["train_rows"] == second[0]["train_rows"]
        assert first[0]["test_rows"] == second[0]["test_rows"]
        assert evaluation.evaluate_on(spark, planted, model).report.collect() == first


def test_holdout_areas_on_planted_label(spark, planted):
    train, test = training_plans.training_sides(planted)
    rows = {r["model"]: r for r in evaluation.holdout_areas(spark, train, test).collect()}
    assert set(rows) == {"logistic", "tree", "gbt"}
    for r in rows.values():
        assert 0.8 <= r["auc_roc"] <= 1.0 and 0.0 <= r["auc_pr"] <= 1.0


def test_model_comparison_reports_each_model_once(spark, data_root):
    import os

    from churnkit.plans import evaluation

    rows = evaluation.compare_models(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(r["model"] for r in rows) == ["gbt", "logistic", "tree"]
    assert len({r["train_rows"] for r in rows}) == 1
