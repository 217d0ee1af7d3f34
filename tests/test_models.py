"""The model jobs with small trees, against plain Python over their predictions."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerlake import jobs
from enerlake.plans import modeling


@pytest.fixture(scope="module")
def fitted(spark, data_root, scratch):
    folder, registry = os.path.join(data_root, "sf0.001"), os.path.join(scratch, f"models-{uuid.uuid4().hex[:8]}")
    params = {"maxIter": 4, "maxDepth": 4}
    models, split = jobs.energy_models(spark, folder, params, registry)
    jobs._MODELS.clear()  # the second call reads the saved models
    again, _ = jobs.energy_models(spark, folder, params, registry)
    return models, again, split


def test_saved_models_predict_the_same(fitted):
    models, again, split = fitted
    assert again.kept == models.kept and again.importances == models.importances
    first, second = (np.array([r["prediction"] for r in modeling.holdout_predictions(m, split).orderBy(*modeling.DESCRIPTIVE, "prediction").collect()])
                     for m in (models, again))
    assert len(first) and np.allclose(first, second)


def test_errors_and_importances(fitted):
    models, _, split = fitted
    rows = modeling.holdout_predictions(models, split).collect()
    label, predicted = (np.array([r[c] for r in rows]) for c in (modeling.LABEL, "prediction"))
    found = {r["model"]: r for r in modeling.evaluate_models(models, split).collect()}["refit"]
    errors = predicted - label
    assert np.isclose(found["rmse"], np.sqrt((errors ** 2).mean())) and np.isclose(found["mae"], np.abs(errors).mean())
    assert np.isclose(found["r2"], 1 - (errors ** 2).sum() / ((label - label.mean()) ** 2).sum())
    assert (found["n_test"], found["n_features"]) == (len(rows), len(models.kept)) and found["r2"] > 0.5
    importance = modeling.feature_importance(models).collect()
    assert np.isclose(sum(r["importance"] for r in importance), 1) and [r["feature"] for r in importance if r["kept"]] == models.kept


def test_partial_dependence_is_the_mean_prediction_with_one_value_forced(fitted):
    models, _, split = fitted
    holdout = split.where("is_holdout")
    found = {}
    for r in modeling.partial_dependence(models, split).collect():
        found.setdefault(r["feature"], {})[r["grid_index"]] = (r["grid_value"], r["avg_prediction"])
    assert set(found) == set(models.kept)
    for feature, points in found.items():
        grid = [points[i][0] for i in range(len(points))]
        values = np.array([float(r[0]) for r in holdout.select(feature).where(f"{feature} is not null").collect()])
        few = np.unique(values)
        expected = few if len(few) < 100 else np.linspace(*np.percentile(values, [5, 95]), 100)
        assert np.allclose(grid, expected)
    feature = models.kept[0]
    value, mean = found[feature][len(found[feature]) // 2]
    forced = models.predict("refit", holdout.selectExpr(*[c for c in holdout.columns if c != feature], f"double({value!r}) as {feature}"))
    assert np.isclose(mean, np.mean([r["prediction"] for r in forced.select("prediction").collect()]))


def test_correlations(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    rows = [(float(x), float(x + e), 5.0, None if i % 3 else float(-x)) for i, (x, e) in enumerate(zip(a, rng.normal(size=200)))]
    found = {(r["feature_a"], r["feature_b"]): r["r"] for r in modeling.feature_correlations(
        spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"]).collect()}
    assert len(found) == 16 and all(found[x, "c"] is None and found["c", x] is None for x in "abcd")
    assert np.isclose(found["a", "b"], np.corrcoef(a, [r[1] for r in rows])[0, 1]) and np.isclose(found["d", "a"], -1) and np.isclose(found["a", "a"], 1)


def test_trees_are_fitted_without_a_stored_node_per_row(fitted):
    models, _, _ = fitted
    assert not models.full.stages[-1].getCacheNodeIds() and not models.refit.stages[-1].getCacheNodeIds()


def test_trees_get_one_row_for_all_rows_in_the_same_ranges(spark):
    rows = spark.range(4000).selectExpr("double(id % 5) as a", "double(id) as b")
    few, many = modeling.range_edges(rows, ["a", "b"])
    assert few == [-np.inf, 0.5, 1.5, 2.5, 3.5, np.inf] and len(many) == modeling.RANGES + 1
    # Made-up training rows: 2,000 copies of each of two kinds with labels around 1 and 5.
    train = spark.range(4000).selectExpr("double(id % 2) as a__d", "4.0 * (id % 2) + (id % 4 div 2) + 0.5 as energy_per_contract")
    model = modeling._fit(train, ["a"], {"maxIter": 1, "maxDepth": 2})
    tree = model.stages[-1].trees[0]
    assert model.stages[-1].getWeightCol() == "rows__n" and tree.numNodes == 3
    found = {r["a__d"]: r["prediction"] for r in model.transform(train).select("a__d", "prediction").distinct().collect()}
    assert np.allclose([found[0.0], found[1.0]], [1, 5])


def test_holdout_rows_are_dealt_out_evenly(spark):
    rows = spark.range(800).selectExpr("id", "id < 400 as is_holdout").coalesce(1)
    sizes = [r["count"] for r in modeling.holdout_rows(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and len(sizes) == 4 * spark.sparkContext.defaultParallelism and max(sizes) <= 2 * min(sizes)
