"""Evaluation operators on small hand-made scores with ties."""

import pytest

from botsift.operators import evaluation as ev
from botsift.operators.ordered import exact_percentile, running_totals

SCORES = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.6), (1, 0.4), (0, 0.3), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORES, "label int, score double")


def test_auc_with_ties(scored):
    assert ev.auc(scored).first()["auc"] == pytest.approx(19 / 24)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert ev.auc(df).first()["auc"] is None


def test_auc_agrees_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(i % 2 if i % 7 else 1, round((i * 37 % 101) / 101, 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    ours = ev.auc(df).first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.selectExpr("cast(label as double) label", "score"))
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_roc_points(scored):
    pts = [(r.point, r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(scored).orderBy("point").collect()]
    assert pts[0] == (0, None, 0.0, 0.0)
    assert pts[-1] == (len(pts) - 1, None, 1.0, 1.0)
    assert pts[-2][2:] == (1.0, 1.0)
    # the tie at 0.8 forms one point: one positive and one negative added together
    assert pts[2] == (2, 0.8, pytest.approx(1 / 4), pytest.approx(2 / 3))
    assert all(a[2] <= b[2] and a[3] <= b[3] for a, b in zip(pts, pts[1:]))


def test_pr_points(scored):
    pts = [(r.point, r.recall, r.precision) for r in ev.pr_curve(scored).orderBy("point").collect()]
    assert pts[0] == (0, 0.0, 1.0)
    assert pts[-1][1] == 1.0
    assert all(a[1] <= b[1] for a, b in zip(pts, pts[1:]))


@pytest.mark.parametrize("cut,acc,f1", [(0.5, 4 / 7, 4 / 7), (0.85, 5 / 7, 47 / 70)])
def test_accuracy_and_weighted_f1(spark, cut, acc, f1):
    df = spark.createDataFrame([(y, 1 if s > cut else 0) for y, s in SCORES], "label int, prediction int")
    m = ev.classification_metrics(df).first()
    assert m["accuracy"] == pytest.approx(acc)
    assert m["weighted_f1"] == pytest.approx(f1)


def test_weighted_f1_agrees_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(i % 3 % 2, (i * 7) % 5 % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    ours = ev.classification_metrics(df).first()
    e = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    d = df.selectExpr("cast(label as double) label", "cast(prediction as double) prediction")
    assert ours["weighted_f1"] == pytest.approx(e.setMetricName("f1").evaluate(d))
    assert ours["accuracy"] == pytest.approx(e.setMetricName("accuracy").evaluate(d))


def test_threshold_sweep_counts(scored):
    r = {row.threshold: row for row in ev.threshold_sweep(scored, [0.5, 0.85]).collect()}
    assert (r[0.5].tp, r[0.5].fp, r[0.5].fn, r[0.5].tn) == (2, 2, 1, 2)
    assert (r[0.85].tp, r[0.85].fp, r[0.85].fn, r[0.85].tn) == (1, 0, 2, 4)
    assert r[0.85].precision == 1.0


def test_running_totals_match_brute_force(spark):
    rows = [(g, v, (v * 13) % 7) for g in ("a", "b") for v in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, w int").repartition(5)
    got = {(r.g, r.v): (r.cum_w, r.cum_rows) for r in
           running_totals(df, "v", ["w"], ["g"], buckets=7).collect()}
    for g in ("a", "b"):
        total = 0
        for v in range(500):
            total += (v * 13) % 7
            assert got[(g, v)] == (total, v + 1)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("x", 10.0), ("x", 4.0), ("y", 5.0), ("y", None)],
                               "g string, v double")
    got = {r.g: r.percentile for r in exact_percentile(df, "v", 0.5, ["g"]).collect()}
    assert got == {"x": 3.5, "y": 5.0}
