"""Evaluation of forecasts, class probabilities and anomaly scores.

Every metric is a grouped aggregate over a predictions table, so all
models, splits and series are scored in one pass.  Rankings over scores
(AUC) rank distinct score values with range-partitioned running sums,
never by sorting one model's rows in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cuadrante.operators.joins import bounded_broadcast
from cuadrante.operators.ranking import rank_global, top_k_per_group


# --------------------------------------------------------------- regression

def regression_metrics(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE, RMSE, R² = 1 − MSE/var_pop(y) and MAPE over nonzero
    actuals, with the number of zero actuals MAPE skipped."""
    err = F.col(y) - F.col(pred)
    ape = F.when(F.col(y) != 0, 100 * F.abs(err) / F.abs(F.col(y)))
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("_var"), F.avg(ape).alias("mape"),
        F.count_if(F.col(y) == 0).alias("omitidos_mape"))
    return agg.select(*by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_var") != 0, 1 - F.col("mse") / F.col("_var")).alias("r2"),
                      "mape", "omitidos_mape")


def residual_summary(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean, population deviation, min and max of actual − predicted."""
    r = F.col(y) - F.col(pred)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("media"),
                               F.stddev_pop(r).alias("desviacion"), F.min(r).alias("minimo"),
                               F.max(r).alias("maximo"))


def histogram(df: DataFrame, col: str, bins: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram over the value range with every bin present:
    left-closed bins, the maximum in the last; lo = hi puts all in bin 0."""
    stats = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = df.join(stats, list(by)) if by else df.crossJoin(stats)
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.greatest(F.floor((F.col(col) - F.col("_lo")) / w), F.lit(0)), F.lit(bins - 1))).cast("int")
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = stats.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    wd = (F.col("_hi") - F.col("_lo")) / bins
    return out.select(*by, "bin", (F.col("_lo") + F.col("bin") * wd).alias("desde"),
                      (F.col("_lo") + (F.col("bin") + 1) * wd).alias("hasta"),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"))


def density_curve(df: DataFrame, col: str, points: int = 200, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min − 3h to
    max + 3h, bandwidth h = s·n^(−1/5) (s the sample deviation).

    The evaluation is exact and shuffle-light: each value contributes to
    all grid points inside one partition-local generator, and the per-point
    sums are combined by a grouped aggregate (points × partitions partial
    rows), so no value list is gathered anywhere."""
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(col).alias("_s"),
                                F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))) \
                 .withColumn("_a", F.col("_lo") - 3 * F.col("_h")) \
                 .withColumn("_b", F.col("_hi") + 3 * F.col("_h"))
    grid = stats.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("punto"),
                        "_a", "_b")
    grid = grid.withColumn("x", F.col("_a") + F.col("punto") * (F.col("_b") - F.col("_a")) / (points - 1))
    pts = bounded_broadcast(grid.select(*by, "punto", "x", "_h", "_n"))
    values = df.select(*by, F.col(col).alias("_r"))
    contrib = values.join(pts, list(by)) if by else values.crossJoin(pts)
    k = F.exp(-F.pow(F.col("x") - F.col("_r"), 2) / (2 * F.col("_h") * F.col("_h")))
    dens = contrib.groupBy(*by, "punto", "x").agg(
        (F.sum(k) / (F.first("_n") * F.first("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("densidad"))
    return dens.select(*by, F.col("punto").cast("int").alias("punto"), "x", "densidad")


# ----------------------------------------------------------- classification

def predicted_class(probs: DataFrame, case_keys: Sequence[str], cls: str = "clase",
                    prob: str = "probabilidad", name: str = "clase_pred") -> DataFrame:
    """Most probable class per case, ties to the smallest class name;
    null when no probability is present."""
    best = F.min_by(F.col(cls), F.struct((-F.col(prob)).alias("_p"), F.col(cls).alias("_c")))
    return probs.filter(F.col(prob).isNotNull()).groupBy(*case_keys).agg(best.alias(name))


def case_table(probs: DataFrame, case_keys: Sequence[str], true_col: str = "clase_real",
               cls: str = "clase", prob: str = "probabilidad", extra: Sequence[str] = ("split",)) -> DataFrame:
    """One row per case: true class, predicted class (highest non-null
    probability, ties to the smallest class), the true class's probability
    and how many classes score strictly above it.

    A case holds one row per candidate class, so the per-case window is small,
    and the grouping that follows reuses its partitioning.  Or it holds a single
    row with its classes and probabilities in two arrays: then nothing is
    shuffled."""
    if isinstance(probs.schema[prob].dataType, ArrayType):
        # Positions count from 1, and 0 stands for a class that is not there.
        ranked = F.zip_with(prob, cls, lambda p, c: F.when(p.isNotNull(), F.struct((-p).alias("_p"), c.alias("_c"))))
        return probs.withColumn("p_true", F.get(prob, F.array_position(cls, F.col(true_col)).cast("int") - 1)).select(
            *case_keys, true_col, *extra, "p_true", F.array_min(ranked)["_c"].alias("clase_pred"),
            F.size(F.filter(prob, lambda p: p > F.col("p_true"))).cast("bigint").alias("superiores"))
    w = Window.partitionBy(*case_keys)
    x = probs.withColumn("p_true", F.max(F.when(F.col(cls) == F.col(true_col), F.col(prob))).over(w))
    order = F.when(F.col(prob).isNotNull(), F.struct((-F.col(prob)).alias("_p"), F.col(cls).alias("_c")))
    return x.groupBy(*case_keys).agg(
        *[F.first(c).alias(c) for c in (true_col, *extra)],
        F.first("p_true").alias("p_true"),
        F.min_by(F.col(cls), order).alias("clase_pred"),
        F.count_if(F.col(prob) > F.col("p_true")).alias("superiores"))


def accuracy_table(cases: DataFrame, by: Sequence[str], true_col: str = "clase_real",
                   pred: str = "clase_pred") -> DataFrame:
    hit = F.coalesce((F.col(true_col) == F.col(pred)).cast("int"), F.lit(0))
    return cases.groupBy(*by).agg(F.count(F.lit(1)).alias("casos"), F.sum(hit).cast("bigint").alias("aciertos")) \
                .withColumn("accuracy", F.col("aciertos") / F.col("casos"))


def top_k_accuracy_table(cases: DataFrame, by: Sequence[str], k: int = 3) -> DataFrame:
    hit = (F.col("p_true").isNotNull() & (F.coalesce(F.col("superiores"), F.lit(0)) < k)).cast("int")
    return cases.groupBy(*by).agg(F.count(F.lit(1)).alias("casos"), F.sum(hit).cast("bigint").alias("aciertos")) \
                .withColumn(f"top{k}_accuracy", F.col("aciertos") / F.col("casos"))


def log_loss_table(cases: DataFrame, by: Sequence[str], eps: float = 1e-15) -> DataFrame:
    loss = -F.log(F.greatest(F.coalesce(F.col("p_true"), F.lit(0.0)), F.lit(eps)))
    return cases.groupBy(*by).agg(F.count(F.lit(1)).alias("casos"), F.avg(loss).alias("log_loss"))


def top_true_classes(cases: DataFrame, by: Sequence[str], k: int = 10, true_col: str = "clase_real") -> DataFrame:
    """The k most frequent true classes per group, checkpointed: the list is
    small, and its size check and broadcast then read it without recomputing
    the cases."""
    from cuadrante.session import cut_lineage
    counts = cases.groupBy(*by, true_col).agg(F.count(F.lit(1)).alias("_n"))
    top = top_k_per_group(counts, list(by), [F.col("_n").desc(), F.col(true_col).asc()], k).select(*by, true_col)
    return cut_lineage(top)


def class_report(cases: DataFrame, by: Sequence[str], k: int = 10, true_col: str = "clase_real",
                 pred: str = "clase_pred") -> DataFrame:
    """Precision, recall, F1 and support per class on cases of the k most
    frequent true classes, plus macro and weighted averages."""
    kept = cases.join(bounded_broadcast(top_true_classes(cases, by, k, true_col)), [*by, true_col], "left_semi")
    pairs = kept.groupBy(*by, true_col, pred).agg(F.count(F.lit(1)).alias("_n"))
    sup = pairs.groupBy(*by, F.col(true_col).alias("clase")).agg(F.sum("_n").alias("support"),
        F.sum(F.when(F.col(true_col) == F.col(pred), F.col("_n")).otherwise(0)).alias("_tp"))
    prd = pairs.filter(F.col(pred).isNotNull()).groupBy(*by, F.col(pred).alias("clase")).agg(
        F.sum("_n").alias("_pred"))
    per = sup.join(prd, [*by, "clase"], "full").select(
        *by, "clase", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("_tp", F.lit(0)).alias("_tp"), F.coalesce("_pred", F.lit(0)).alias("_pred"))
    per = per.select(*by, "clase", "support",
                     F.when(F.col("_pred") > 0, F.col("_tp") / F.col("_pred")).otherwise(0.0).alias("precision"),
                     F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(0.0).alias("recall"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(0.0))
    avgs = per.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("bigint").alias("ns"))
    extra = avgs.select(*by, F.inline(F.array(
        F.struct(F.lit("macro avg").alias("clase"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("ns").alias("support")),
        F.struct(F.lit("weighted avg").alias("clase"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("ns").alias("support")))))
    return per.select(*by, "clase", "precision", "recall", "f1", "support").unionByName(extra)


def confusion(cases: DataFrame, by: Sequence[str], k: int = 10, true_col: str = "clase_real",
              pred: str = "clase_pred", other: str = "otra") -> DataFrame:
    """Counts and row shares over the k most frequent true classes, every
    kept class × (kept classes + other), zeros included."""
    top = bounded_broadcast(top_true_classes(cases, by, k, true_col))
    kept = cases.join(top, [*by, true_col], "left_semi")
    topp = top.select(*by, F.col(true_col).alias("_tp"))
    labelled = kept.join(topp, [*[kept[b] == topp[b] for b in by], kept[pred] == topp["_tp"]], "left") \
        .select(*[kept[b] for b in by], kept[true_col],
                F.when(F.col("_tp").isNotNull(), F.col("_tp")).otherwise(F.lit(other)).alias("clase_pred"))
    counts = labelled.groupBy(*by, true_col, "clase_pred").agg(F.count(F.lit(1)).alias("_n"))
    cols = top.select(*by, F.col(true_col).alias("clase_pred")).unionByName(
        top.select(*by).distinct().withColumn("clase_pred", F.lit(other)))
    grid = top.join(cols, list(by))
    out = grid.join(counts, [*by, true_col, "clase_pred"], "left").withColumn(
        "n", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop("_n")
    w = Window.partitionBy(*by, true_col)
    return out.withColumn("proporcion", F.col("n") / F.sum("n").over(w))


def roc_auc(scores: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties
    counting one half (the Mann-Whitney statistic), per group.

    Scores are first grouped to distinct values with positive and negative
    counts; a range-partitioned running sum of negatives below each value
    gives the pairs won, so the work scales with distinct scores."""
    g = scores.groupBy(*by, F.col(score).alias("_s")).agg(
        F.sum(F.col(label).cast("bigint")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("bigint")).alias("_neg"))
    ranked = rank_global(g, ["_s"], [F.col("_s").asc()], keys=list(by), value="_neg",
                         rank="_rk", cumulative="_cumneg")
    won = (F.col("_cumneg") - F.col("_neg")) * F.col("_pos") + 0.5 * F.col("_neg") * F.col("_pos")
    agg = ranked.groupBy(*by).agg(F.sum("_pos").cast("bigint").alias("positivos"),
                                  F.sum("_neg").cast("bigint").alias("negativos"), F.sum(won).alias("_won"))
    return agg.withColumn("auc", F.when((F.col("positivos") > 0) & (F.col("negativos") > 0),
                                        F.col("_won") / (F.col("positivos") * F.col("negativos")))).drop("_won")


def flag_anomalies(df: DataFrame, score: str, k: float = 2.0, by: Sequence[str] = ()) -> DataFrame:
    """Flag scores above mean + k·population deviation of the non-null scores."""
    s = df.groupBy(*by).agg((F.avg(score) + k * F.stddev_pop(score)).alias("umbral"))
    joined = df.join(s, list(by)) if by else df.crossJoin(s)
    return joined.withColumn("anomalia", F.when(F.col(score).isNotNull(), F.col(score) > F.col("umbral")))


def anomaly_summary(flags: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Threshold, anomaly count and share of rows, mean score."""
    return flags.groupBy(*by).agg(
        F.first("umbral").alias("umbral"), F.count_if(F.col("anomalia")).alias("num_anomalias"),
        (100.0 * F.count_if(F.col("anomalia")) / F.count(F.lit(1))).alias("porcentaje_anomalias"),
        F.avg(score).alias("error_medio"))


def align_predictions(a: DataFrame, b: DataFrame, keys: Sequence[str], y: str, pred: str) -> DataFrame:
    """Pair two models' forecasts on keys; absolute errors and their gap."""
    l = a.select(*keys, y, F.col(pred).alias("_pa"))
    r = b.select(*keys, F.col(pred).alias("_pb"))
    j = l.join(r, list(keys)).filter(F.col(y).isNotNull() & F.col("_pa").isNotNull() & F.col("_pb").isNotNull())
    return j.select(*keys, y, F.abs(F.col(y) - F.col("_pa")).alias("error_a"),
                    F.abs(F.col(y) - F.col("_pb")).alias("error_b")) \
            .withColumn("diferencia", F.col("error_b") - F.col("error_a"))
