"""MLlib model fitting, scoring and model-derived tables.

Every fit is an MLlib ``Pipeline`` (feature assembly, optional scaling, the
estimator), so the fitted object saves, reloads and scores in bulk with
``transform``; training data is cached around the fit and released after.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Regressor presets: least squares; 50 trees of depth 5 with at least 5 rows
# per leaf; 30 boosting rounds of depth 3 on 80% of rows.
REGRESSOR_PRESETS = {
    "lineal": lambda: LinearRegression(),
    "bosque": lambda: RandomForestRegressor(numTrees=50, maxDepth=5, minInstancesPerNode=5, seed=42),
    "gbt": lambda: GBTRegressor(maxIter=30, maxDepth=3, subsamplingRate=0.8, seed=42),
}


def spread(df: DataFrame) -> DataFrame:
    """Deal a training table out by a hash of its rows, about 100,000 to a
    partition, each in hash order.  Seeded
    sampling works per partition, so the same rows and seed give the same
    model on any cluster."""
    row = F.xxhash64(*df.columns)
    return df.repartition(df.count() // 100_000 + 1, row).sortWithinPartitions(row)


def regression_pipeline(features: Sequence[str], estimator, scale: bool = False,
                        label: str = "label") -> Pipeline:
    """Assemble ``features`` (optionally standardised) in front of ``estimator``."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="_raw" if scale else "features",
                              handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    estimator.setFeaturesCol("features").setLabelCol(label)
    return Pipeline(stages=stages + [estimator])


def fit_regressor(train: DataFrame, features: Sequence[str], label: str, kind: str = "gbt",
                  scale: bool | None = None, estimator=None) -> PipelineModel:
    """Fit a preset (or given) regressor; linear models see scaled inputs."""
    est = estimator if estimator is not None else REGRESSOR_PRESETS[kind]()
    scale = (kind == "lineal") if scale is None else scale
    data = spread(train.withColumn("label", F.col(label).cast("double"))).cache()
    try:
        return regression_pipeline(features, est, scale).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, name: str = "prediccion") -> DataFrame:
    """Score rows in bulk; drops the internal vector columns."""
    out = model.transform(df).withColumnRenamed("prediction", name)
    return out.drop(*[c for c in ("features", "_raw", "label") if c in out.columns and c not in df.columns])


def last_stage(model: PipelineModel):
    return model.stages[-1]


def tree_importance(model: PipelineModel, features: Sequence[str], k: int = 15,
                    spark: SparkSession | None = None) -> DataFrame:
    """Top-k features by impurity-gain share (the model's feature
    importances, which sum to 1), ties by name."""
    return rank_importance(spark or SparkSession.getActiveSession(),
                           dict(zip(features, last_stage(model).featureImportances.toArray().tolist())), k)


def rank_importance(spark: SparkSession, shares: dict[str, float], k: int = 15) -> DataFrame:
    """The k inputs with the largest importance, ties by name."""
    rows = sorted(shares.items(), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rango int, feature string, importancia double")


def learning_curve(model: PipelineModel, train: DataFrame, valid: DataFrame, label: str) -> DataFrame:
    """Mean squared error of the boosted model truncated to 1…R rounds on
    training and validation rows, with the best round and the gap."""
    gbt = last_stage(model)
    prep = PipelineModel(model.stages[:-1])
    def losses(df):
        d = prep.transform(df.withColumn("label", F.col(label).cast("double")))
        return gbt.evaluateEachIteration(d, "squared")
    tr, va = losses(train), losses(valid)
    best = int(np.argmin(va))
    rows = [(i + 1, float(a), float(b), i == best, float(b - a)) for i, (a, b) in enumerate(zip(tr, va))]
    spark = train.sparkSession
    return spark.createDataFrame(rows, "ronda int, perdida_entrenamiento double, perdida_validacion double, "
                                       "mejor boolean, brecha double")


def fit_gbt_early_stopping(train: DataFrame, valid: DataFrame, features: Sequence[str], label: str,
                           patience: int = 10, max_rounds: int = 800, first: int = 50, **params):
    """Boost until validation loss has not improved for ``patience`` rounds.

    MLlib's boosting is sequential with per-round seeds, so the first r trees
    of a longer run equal an r-round run: models are fitted with a doubling
    round budget and the stopping round is read from the validation loss of
    every prefix (``evaluateEachIteration``), never training far beyond it."""
    budget = min(first, max_rounds)
    while True:
        est = GBTRegressor(maxIter=budget, seed=42, **params)
        model = fit_regressor(train, features, label, estimator=est)
        prep = PipelineModel(model.stages[:-1])
        vd = prep.transform(valid.withColumn("label", F.col(label).cast("double")))
        va = last_stage(model).evaluateEachIteration(vd, "squared")
        best, stop = 0, None
        for i, v in enumerate(va):
            if v < va[best]:
                best = i
            if i - best >= patience:
                stop = i + 1
                break
        if stop is not None or budget >= max_rounds:
            stop = stop or budget
            return model, stop, best + 1, va
        budget = min(budget * 2, max_rounds)


# ---------------------------------------------------------- classification

def classifier_pipeline(features: Sequence[str], estimator, label: str = "label") -> Pipeline:
    estimator.setFeaturesCol("features").setLabelCol(label)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features",
                                            handleInvalid="keep"), estimator])


def class_loss_accuracy(model: PipelineModel, df: DataFrame, num_classes: int, eps: float = 1e-15):
    """Mean −ln p(true class) (floored at eps) and accuracy of a fitted
    probabilistic classifier."""
    scored = model.transform(df).select(
        "label", F.col("prediction"), vector_to_array("probability").alias("_p"))
    r = scored.agg(
        F.avg(-F.log(F.greatest(F.coalesce(F.try_element_at("_p", F.col("label").cast("int") + 1), F.lit(0.0)), F.lit(eps)))).alias("loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(r.loss), float(r.acc)


def class_probabilities(scored: DataFrame, id_col: str, classes: Sequence[str], model_name: str,
                        split: str = "split", label_name: str = "delito") -> DataFrame:
    """Scored rows with all candidate classes and their probabilities in two
    arrays, so that a case stays one row."""
    return scored.select(
        id_col, F.lit(model_name).alias("modelo"), F.col(split).alias("split"),
        F.col(label_name).alias("clase_real"), F.array(*[F.lit(c) for c in classes]).alias("clase"),
        vector_to_array("probability").alias("probabilidad"))


def first_layer_importance(model: PipelineModel, features: Sequence[str], groups: dict[str, str],
                           k: int = 20) -> DataFrame:
    """Mean absolute weight of each input's connections to the first hidden
    layer (MLlib stores each layer's (out × in) matrix column-major, then its
    bias), top k by importance, ties by name."""
    mlp = last_stage(model)
    n_in, n_out = mlp.getLayers()[0], mlp.getLayers()[1]
    w = mlp.weights.toArray()[: n_in * n_out].reshape(n_in, n_out)
    imp = np.abs(w).mean(axis=1)
    rows = sorted(zip(features, imp.tolist()), key=lambda r: (-r[1], r[0]))[:k]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, f, groups.get(f, "temporal"), float(v)) for i, (f, v) in enumerate(rows)],
                                 "rango int, feature string, grupo string, importancia double")


# --------------------------------------------------------------- projection

def fit_pca(train: DataFrame, features: Sequence[str], k: int) -> PipelineModel:
    """Principal components of (already centred) features."""
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_x"),
                            PCA(k=k, inputCol="_x", outputCol="_z")])
    data = spread(train).cache()
    try:
        return pipe.fit(data)
    finally:
        data.unpersist()


def reconstruction_error(model: PipelineModel, df: DataFrame, d: int, name: str = "error") -> DataFrame:
    """Mean squared difference between a row and its rebuild from k
    orthonormal components: (‖x‖² − ‖z‖²)/d."""
    sq = lambda c: F.aggregate(vector_to_array(c), F.lit(0.0), lambda acc, v: acc + v * v)
    out = model.transform(df)
    return out.withColumn(name, F.greatest((sq("_x") - sq("_z")) / d, F.lit(0.0))).drop("_x", "_z")


def latent(model: PipelineModel, df: DataFrame, names: Sequence[str]) -> DataFrame:
    out = model.transform(df).withColumn("_za", vector_to_array("_z"))
    return out.select(*df.columns, *[F.col("_za")[i].alias(n) for i, n in enumerate(names)])




def score_with_function(df: DataFrame, cols: Sequence[str], make_predict, name: str = "prediccion",
                        batch_size: int = 1024) -> DataFrame:
    """Score rows with a predictor trained elsewhere (for example a network
    exported from another tool).  ``make_predict()`` runs once per Python
    worker and returns a function from a (batch, len(cols)) float array to
    one prediction per row; batches travel as Arrow, never row by row."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    udf = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(cols)]])
    return df.withColumn(name, udf(F.array(*[F.col(c).cast("double") for c in cols])))
