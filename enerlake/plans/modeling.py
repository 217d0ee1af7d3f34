"""Boosted-tree models of energy per contract, their evaluation and explanation.

The label is ``energy_per_contract``; the features are the numeric columns
of the feature table other than the label, the day, the province and the
municipality. Training uses MLlib's distributed ``GBTRegressor`` after an
``Imputer`` fitted on the training rows only. Trees only tell apart which of
at most 32 ranges each feature value lies in, so rows that agree in all
ranges are given to them as one row, with the mean label and their number as
weight. Squared errors lead to the same splits either way. The label
is built from two of the features, so scores measure fit, not predictive
skill.
"""

from __future__ import annotations

import json
import math
import os
from bisect import bisect_right
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from enerlake.operators.ranks import exact_quantiles
from enerlake.plans.features import BUILD_ENERGY_FEATURES_SQL

LABEL = "energy_per_contract"
NON_FEATURES = ("dataDate", "province", "municipality")
DESCRIPTIVE = ["dataDate", "selfConsumption", "municipality", "sector", "fare"]
SPLIT_SEED = 42
HOLDOUT_PERCENT = 20
IMPORTANCE_THRESHOLD = 0.01

# Model settings: 150 trees of depth 7, learning rate 0.2, seed 42.
GBT_DEFAULTS = {"maxIter": 150, "maxDepth": 7, "stepSize": 0.2, "seed": 42}
# As many ranges of a feature as the trees tell apart (their default ``maxBins``).
RANGES = 32
ROWS_PER_TASK = 10_000


def model_features(features: DataFrame, exclude=()) -> list[str]:
    """Numeric columns other than the label, day, province, municipality and ``exclude``."""
    dropped = {LABEL, *NON_FEATURES, *exclude}
    names = [f.name for f in features.schema.fields
             if isinstance(f.dataType, NumericType) and f.name not in dropped]
    if not names:
        raise ValueError("no model feature remains after the exclusions")
    return names


def training_set_summary(features: DataFrame, exclude=()) -> DataFrame:
    """Feature rows, labelled rows, rows dropped for a null label, and the feature names."""
    names = model_features(features, exclude)
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(LABEL)).alias("labelled"),
        F.count(F.when(F.col(LABEL).isNull(), 1)).alias("dropped"),
    ).withColumn("features", F.array(*[F.lit(n) for n in names]))


def split_train_holdout(features: DataFrame, exclude=(), seed: int = SPLIT_SEED,
                        holdout_percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Labelled rows with ``is_holdout``, a fixed function of the row's content.

    The side is a 64-bit hash of the seed and every output column, bucketed
    into 100, so it does not depend on partitioning or order, and identical
    rows always land on the same side.
    """
    names = model_features(features, exclude)
    cols = DESCRIPTIVE + [n for n in names if n not in DESCRIPTIVE] + [LABEL]
    rows = features.where(F.col(LABEL).isNotNull()).select(*cols)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(100))
    return rows.withColumn("is_holdout", bucket < holdout_percent)


def range_edges(rows: DataFrame, columns: list[str], ranges: int = RANGES) -> list[list[float]]:
    """Edges that divide each column into ``ranges`` of about as many rows, or into its values if there are no more."""
    quantiles = rows.approxQuantile(columns, [i / ranges for i in range(1, ranges)], 0.001)
    edges = []
    for column, inner in zip(columns, quantiles):
        few = sorted(r[0] for r in rows.select(column).where(~F.isnan(column)).distinct().limit(ranges + 1).collect())
        if len(few) <= ranges:
            inner = [(a + b) / 2 for a, b in zip(few, few[1:])] or few or [0.0]
        edges.append([-math.inf, *sorted(set(inner)), math.inf])
    return edges


def _fit(train: DataFrame, names: list[str], params: dict) -> PipelineModel:
    """The imputed, ranged and assembled features with the trees fitted to them."""
    imputed, ranged = [f"{n}__imputed" for n in names], [f"{n}__range" for n in names]
    imputer = Imputer(inputCols=[f"{n}__d" for n in names], outputCols=imputed, strategy="mean").fit(train)
    filled = imputer.transform(train)
    ranges = Bucketizer(splitsArray=range_edges(filled, imputed), inputCols=imputed, outputCols=ranged, handleInvalid="keep")
    vector = VectorAssembler(inputCols=ranged, outputCol="features__vec", handleInvalid="keep")
    trees = GBTRegressor(featuresCol="features__vec", labelCol=LABEL, predictionCol="prediction", weightCol="rows__n",
                         checkpointInterval=10, **params)
    groups = (ranges.transform(filled).groupBy(*ranged)
              .agg(F.avg(LABEL).alias(LABEL), F.count(F.lit(1)).cast("double").alias("rows__n")).persist())
    # Every level of every tree is a job of its own, so small data is kept in few tasks.
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, 1 + groups.count() // ROWS_PER_TASK)
    points = vector.transform(groups).repartition(tasks).persist()
    try:
        return PipelineModel([imputer, ranges, vector, trees.fit(points)])
    finally:
        points.unpersist()
        groups.unpersist()


def _as_doubles(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("*", *[F.col(n).cast("double").alias(f"{n}__d") for n in names])


@dataclass
class EnergyModels:
    """The two fitted models and what was learned about the features."""

    features: list[str]
    importances: list[float]
    kept: list[str]
    full: PipelineModel
    refit: PipelineModel
    params: dict = field(default_factory=dict)

    def predict(self, model: str, rows: DataFrame) -> DataFrame:
        names = self.features if model == "full" else self.kept
        pm = self.full if model == "full" else self.refit
        scored = pm.transform(_as_doubles(rows, names))
        return scored.drop(*[c for c in scored.columns if "__" in c])

    def save(self, folder: str) -> None:
        self.full.write().overwrite().save(os.path.join(folder, "full"))
        self.refit.write().overwrite().save(os.path.join(folder, "refit"))
        meta = {"features": self.features, "importances": self.importances, "kept": self.kept,
                "params": self.params}
        spark = SparkSession.getActiveSession()
        (spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1)
         .write.mode("overwrite").text(os.path.join(folder, "meta")))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "EnergyModels":
        meta = json.loads(spark.read.text(os.path.join(folder, "meta")).first()[0])
        return EnergyModels(meta["features"], meta["importances"], meta["kept"],
                            PipelineModel.load(os.path.join(folder, "full")),
                            PipelineModel.load(os.path.join(folder, "refit")), meta["params"])


def fit_energy_models(split: DataFrame, features: list[str], params: dict | None = None) -> EnergyModels:
    """Fit the full model, keep features with importance above 0.01, refit on them.

    Training rows are persisted for the two fits; the trees are built by
    MLlib over the partitions of that data.
    """
    params = {**GBT_DEFAULTS, **(params or {})}
    train = split.where(~F.col("is_holdout"))
    train = _as_doubles(train, features).persist()
    try:
        full = _fit(train, features, params)
        importances = [float(v) for v in full.stages[-1].featureImportances.toArray()]
        kept = [n for n, imp in zip(features, importances) if imp > IMPORTANCE_THRESHOLD]
        if not kept:
            raise ValueError("no feature has importance above the threshold; nothing to refit")
        refit = _fit(train, kept, params)
    finally:
        train.unpersist()
    return EnergyModels(features, importances, kept, full, refit, params)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² of scored rows, in one aggregate."""
    e = F.col(prediction) - F.col(label)
    agg = scored.agg(F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("mae"),
                     F.sum(e * e).alias("_sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
                     F.count(F.lit(1)).alias("n_test"))
    return agg.select(F.sqrt("_mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "n_test")


def holdout_rows(split: DataFrame) -> DataFrame:
    """The holdout rows dealt out evenly, since scoring a row takes much longer than moving it."""
    return split.where(F.col("is_holdout")).repartition(4 * split.sparkSession.sparkContext.defaultParallelism)


def evaluate_models(models: EnergyModels, split: DataFrame) -> DataFrame:
    """One row per model, scored on the holdout rows."""
    holdout = holdout_rows(split)
    n_train = split.where(~F.col("is_holdout")).agg(F.count(F.lit(1)).alias("n_train"))
    rows = []
    for name, n_features in (("full", len(models.features)), ("refit", len(models.kept))):
        m = regression_metrics(models.predict(name, holdout))
        rows.append(m.select(F.lit(name).alias("model"), "rmse", "mae", "r2", "n_test",
                             F.lit(n_features).cast("int").alias("n_features")))
    out = reduce(DataFrame.unionByName, rows)
    n = n_train.first()["n_train"]
    return out.select("model", "rmse", "mae", "r2", F.lit(n).cast("bigint").alias("n_train"),
                      F.col("n_test").cast("bigint"), "n_features")


def feature_importance(models: EnergyModels) -> DataFrame:
    spark = SparkSession.getActiveSession()
    rows = [(n, i, float(imp), imp > IMPORTANCE_THRESHOLD)
            for i, (n, imp) in enumerate(zip(models.features, models.importances))]
    return spark.createDataFrame(rows, "feature string, position int, importance double, kept boolean")


def holdout_predictions(models: EnergyModels, split: DataFrame) -> DataFrame:
    scored = models.predict("refit", holdout_rows(split))
    return scored.select(*DESCRIPTIVE, LABEL, "prediction")


def feature_correlations(features: DataFrame, names: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of features over rows that have both.

    Each row gives one small row per pair, which are summed up where they
    are, so the table is scanned once and the generated code stays small. A
    pair with a constant feature, or with fewer than two rows, has no r.
    """
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for i, a in enumerate(names) for b in names[i:]]
    sums = (features.select(F.inline(F.array(*pairs))).groupBy("a", "b")
            .agg(F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"), F.regr_sxy("y", "x").alias("xy")))
    r = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    found = sums.select("a", "b", F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
    return found.select(F.explode(F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))).alias("p"), "r").select(
        F.col("p")[0].alias("feature_a"), F.col("p")[1].alias("feature_b"), "r")


def feature_target_pairs(features: DataFrame, names: list[str]) -> DataFrame:
    """Each feature value against the label, one row per feature row and feature."""
    cast = features.select(*DESCRIPTIVE, LABEL, *[F.col(n).cast("double").alias(n) for n in names])
    return (cast.unpivot(DESCRIPTIVE + [LABEL], names, "feature", "value")
            .select(*DESCRIPTIVE, "feature", "value", LABEL))


def pd_grid(holdout: DataFrame, feature: str, max_distinct: int = 100,
            low: float = 0.05, high: float = 0.95) -> list[float]:
    """Grid of a feature: its distinct holdout values when fewer than ``max_distinct``,
    else ``max_distinct`` even steps between two percentiles.

    The grid has at most ``max_distinct`` values by construction, so it is
    safe to bring to the driver and attach to rows as a literal array.
    """
    values = holdout.select(F.col(feature).cast("double").alias("v")).where(F.col("v").isNotNull())
    few = sorted(r["v"] for r in values.distinct().limit(max_distinct).collect())
    if len(few) < max_distinct:
        return few
    lo, hi = (r["quantile"] for r in exact_quantiles(values, [], "v", [low, high]).orderBy("share").collect())
    return [lo + (hi - lo) * i / (max_distinct - 1) for i in range(max_distinct)]


def partial_dependence(models: EnergyModels, split: DataFrame) -> DataFrame:
    """Mean refit prediction over holdout rows with one kept feature forced to each grid value.

    Rows whose other features lie in the same ranges have the same prediction,
    so one of them is scored for all, and so is one grid value of each range.
    """
    holdout = split.where(F.col("is_holdout"))
    imputer, ranges = models.refit.stages[:2]
    found = ranges.transform(imputer.transform(_as_doubles(holdout, models.kept)))
    parts = []
    for feature, edges in zip(models.kept, ranges.getSplitsArray()):
        points: dict[int, list[tuple[int, float]]] = {}
        for i, value in enumerate(pd_grid(holdout, feature)):
            points.setdefault(bisect_right(edges, value), []).append((i, value))
        if not points:
            continue
        same = F.array(*[F.array(*[F.struct(F.lit(i).alias("grid_index"), F.lit(float(v)).alias("grid_value")) for i, v in p])
                         for p in points.values()])
        others = [n for n in models.kept if n != feature]
        groups = found.groupBy(*[f"{n}__range" for n in others]).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.first(f"{n}__imputed").alias(n) for n in others])
        parts.append(groups.select(F.lit(feature).alias("feature"), "_rows", F.explode(same).alias("points"), *others)
                     .withColumn(feature, F.col("points")[0]["grid_value"]))
    spark = SparkSession.getActiveSession()
    if not parts:
        return spark.createDataFrame([], "feature string, grid_index int, grid_value double, avg_prediction double")
    # These rows are small, but each takes as long to score as any other: they are dealt out to all tasks.
    forced = reduce(DataFrame.unionByName, parts).repartition(4 * spark.sparkContext.defaultParallelism)
    return (models.predict("refit", forced).groupBy("feature", "points")
            .agg((F.sum(F.col("prediction") * F.col("_rows")) / F.sum("_rows")).alias("avg_prediction"))
            .select("feature", F.inline("points"), "avg_prediction"))


def standardize_features(features: DataFrame, names: list[str], train: DataFrame | None = None) -> DataFrame:
    """Fill missing feature values with the mean and scale to zero mean, unit variance.

    Means and deviations come from one aggregate over ``train`` (all rows by
    default): two numbers per feature, applied as literals. The result keeps
    the descriptive columns and the label and adds ``<feature>_std`` per
    feature plus ``<feature>_missing`` flags.
    """
    train = train if train is not None else features
    stats = train.agg(*[F.avg(F.col(n).cast("double")).alias(f"m_{i}") for i, n in enumerate(names)],
                      *[F.stddev_samp(F.col(n).cast("double")).alias(f"s_{i}") for i, n in enumerate(names)]).first()
    out = []
    for i, n in enumerate(names):
        mean, sd = stats[f"m_{i}"], stats[f"s_{i}"]
        filled = F.coalesce(F.col(n).cast("double"), F.lit(mean).cast("double"))
        scaled = (filled - F.lit(mean)) / F.lit(sd) if mean is not None and sd else F.lit(0.0)
        out.append(scaled.cast("double").alias(f"{n}_std"))
        out.append(F.col(n).isNull().alias(f"{n}_missing"))
    return features.select(*[c for c in DESCRIPTIVE if c in features.columns], LABEL, *out)


def fingerprint(df: DataFrame) -> str:
    """Content digest of a DataFrame: row count and sum of row hashes, so that repeated rows count each time."""
    hashes = F.xxhash64(*df.columns).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(hashes).alias("h")).first()
    return f"{r['n']}-{int(r['h'] or 0) & 0xFFFFFFFFFFFFFFFFFFFFFFFF:024x}"


# Plain SQL of the training-set summary and of the feature/target pairs over
# the feature table, used to check the jobs against an independent engine.
# The seven model features of the feature table, in column order.
SQL_MODEL_FEATURES = ["sumPower_kW", "sumPouredEnergy_kWh", "sumContracts_x", "sumContracts_y", "sumEnergy_kWh",
                      "selfConsumption_encoded", "power_per_contract"]


def _over_features(body: str) -> str:
    return "WITH f AS (" + BUILD_ENERGY_FEATURES_SQL + ")\n" + body


TRAINING_SET_SUMMARY_SQL = _over_features(
    "SELECT count(*) AS rows, count(energy_per_contract) AS labelled, "
    "count(*) - count(energy_per_contract) AS dropped, "
    "[" + ", ".join(f"'{n}'" for n in SQL_MODEL_FEATURES) + "] AS features FROM f")

FEATURE_TARGET_PAIRS_SQL = _over_features("\nUNION ALL\n".join(
    f"SELECT dataDate, selfConsumption, municipality, sector, fare, '{n}' AS feature, "
    f"CAST({n} AS DOUBLE) AS value, energy_per_contract FROM f" for n in SQL_MODEL_FEATURES))
