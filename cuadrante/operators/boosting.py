"""Boosted regression trees for tables of days, with many settings tried at once.

A table of days has one row a day, so nine years are some 3,300 rows however many
incidents they count. Boosting such a table with one Spark job for each level of
each tree costs hours of job overhead. Here each setting is one group of a grouped
function instead: the settings spread over the cluster and every group boosts on
the whole small table. Larger tables belong to MLlib's boosting
(``operators.models.fit_regressor``).

Trees are grown level by level on binned inputs with squared loss. A leaf's value
is the sum of its residuals over its rows plus one, times the learning rate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.operators.models import score_with_function
from cuadrante.session import cut_lineage, ship_package

BINS = 64
SETTINGS = "trial int, rondas int, profundidad int, tasa double, fraccion_filas double, fraccion_columnas double"
NODES = "arbol int, nodo int, entrada string, umbral double, izquierda int, valor double, ganancia double"


def random_settings(trials: int, seed: int = 42) -> list[tuple]:
    """Seeded random settings: rounds 100-980 in steps of 20, depth 3-9, rate
    log-uniform in 0.005-0.3, row and feature shares uniform in 0.6-1."""
    draw = np.random.default_rng(seed)
    return [(t, int(draw.choice(np.arange(100, 981, 20))), int(draw.integers(3, 10)),
             float(np.exp(draw.uniform(np.log(0.005), np.log(0.3)))),
             float(draw.uniform(0.6, 1)), float(draw.uniform(0.6, 1))) for t in range(1, trials + 1)]


def grow_tree(cells: np.ndarray, residual: np.ndarray, sample: np.ndarray, columns: np.ndarray, depth: int,
              rate: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow one tree on the rows ``sample`` and inputs ``columns`` of the bins
    ``cells`` (inputs x rows). Returns its nodes as arrays (input or -1, last
    bin that goes left, left child, value, gain), and the value that each row
    gets, rows outside the sample included. A right child follows its left."""
    place = np.zeros(cells.shape[1], dtype=np.int64)
    used, width = cells[columns], len(columns)
    first, count, levels = 0, 1, []
    while count:
        rows = sample[place[sample] >= first]
        slot, r = place[rows] - first, residual[rows]
        total, n = np.bincount(slot, r, count), np.bincount(slot, minlength=count)
        feature, cut, gain = np.full(count, -1), np.zeros(count, dtype=np.int64), np.zeros(count)
        if len(levels) < depth:
            key = ((slot * width + np.arange(width)[:, None]) * BINS + used[:, rows]).ravel()
            shape = (count, width, BINS)
            left = np.bincount(key, np.tile(r, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            left_n = np.bincount(key, minlength=count * width * BINS).reshape(shape).cumsum(axis=2)
            right, right_n = total[:, None, None] - left, n[:, None, None] - left_n
            gains = left ** 2 / (left_n + 1) + right ** 2 / (right_n + 1) - (total ** 2 / (n + 1))[:, None, None]
            gains = np.where((left_n > 0) & (right_n > 0), gains, 0).reshape(count, -1)
            best = gains.argmax(axis=1)
            gain = gains[np.arange(count), best]
            feature, cut = np.where(gain > 1e-9, columns[best // BINS], -1), best % BINS
        split = feature >= 0
        children = first + count + 2 * (np.cumsum(split) - 1)
        levels.append((feature, cut, children, rate * total / (n + 1), np.where(split, gain, 0)))
        moving = np.flatnonzero(place >= first)
        moving = moving[split[place[moving] - first]]
        node = place[moving] - first
        place[moving] = children[node] + (cells[feature[node], moving] > cut[node])
        first, count = first + count, 2 * int(split.sum())
    nodes = [np.concatenate(part) for part in zip(*levels)]
    return nodes, nodes[3][place]


def boost(x: np.ndarray, y: np.ndarray, learn: np.ndarray, setting: Sequence, seed: int):
    """Boost on the rows numbered ``learn``. Returns each input's bin edges, the
    trees and the predictions for all rows. The first tree is the mean alone."""
    _, rounds, depth, rate, row_share, column_share = setting
    edges = [np.unique(np.quantile(v[learn], np.linspace(0, 1, BINS + 1)[1:-1])) for v in x]
    cells = np.array([np.searchsorted(e, v) for e, v in zip(edges, x)])
    draw = np.random.default_rng(seed)
    mean = y[learn].mean()
    trees = [[np.array([v]) for v in (-1, 0, 0, mean, 0.0)]]
    fitted = np.full(len(y), mean)
    for _ in range(rounds):
        sample = learn[draw.random(len(learn)) < row_share]
        columns = np.sort(draw.choice(len(x), max(1, round(column_share * len(x))), replace=False))
        nodes, step = grow_tree(cells, y - fitted, sample, columns, depth, rate)
        trees.append(nodes)
        fitted += step
    return edges, trees, fitted


def _by_setting(table: DataFrame, features: Sequence[str], label: str, order: str, learn: Column,
                settings: list[tuple]):
    """Every setting with all complete rows, grouped by setting and dealt over
    as many partitions as there are settings."""
    ship_package(table.sparkSession)
    rows = table.select(F.col(order).alias("_orden"), F.col(label).cast("double").alias("_y"), learn.alias("_aprende"),
                        *[F.col(f).cast("double").alias(f) for f in features]).na.drop()
    stated = table.sparkSession.createDataFrame(settings, SETTINGS)
    return rows.crossJoin(F.broadcast(stated)).repartition(len(settings), "trial").groupBy("trial")


def _arrays(group: pd.DataFrame, features: Sequence[str]):
    group = group.sort_values(["_orden", "_y"])
    setting = [group[c.split()[0]].iloc[0] for c in SETTINGS.split(", ")]
    return group[list(features)].to_numpy().T, group["_y"].to_numpy(), group["_aprende"].to_numpy(dtype=bool), setting


def search_settings(table: DataFrame, features: Sequence[str], label: str, order: str, learn: Column,
                    trials: int = 100, seed: int = 42) -> DataFrame:
    """Random settings, each boosted on the rows where ``learn`` holds and scored
    by R² on the others; ``mejor`` marks the highest (ties: the lower trial).
    Rows lacking an input or the label are left out. R² is null where the scored
    rows are none or all alike; without rows to learn from, the result is empty."""
    features = list(features)

    def score(group: pd.DataFrame) -> pd.DataFrame:
        x, y, known, setting = _arrays(group, features)
        r2 = None
        if known.any() and not known.all() and y[~known].std() > 0:
            fitted = boost(x, y, np.flatnonzero(known), setting, seed)[2]
            r2 = 1 - np.mean((y - fitted)[~known] ** 2) / np.var(y[~known])
        return pd.DataFrame([[*setting, r2]], columns=[*(c.split()[0] for c in SETTINGS.split(", ")), "r2_validacion"])

    scored = _by_setting(table, features, label, order, learn, random_settings(trials, seed)) \
        .applyInPandas(score, SETTINGS + ", r2_validacion double")
    scored = cut_lineage(scored.withColumn("r2_validacion", F.when(~F.isnan("r2_validacion"), F.col("r2_validacion"))))
    best = scored.filter("r2_validacion IS NOT NULL").orderBy(F.desc("r2_validacion"), "trial").first()
    return scored.withColumn("mejor", F.col("trial") == F.lit(best.trial if best else -1))


class BoostedTrees:
    """A fitted model, held as a table with one row for each tree node."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        self._table = nodes.orderBy("arbol", "nodo").toPandas()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the column ``prediction``. A missing input goes left."""
        t = self._table
        names = sorted(t["entrada"].dropna().unique()) or [df.columns[0]]
        number = t["entrada"].map({n: i for i, n in enumerate(names)}).fillna(-1).to_numpy(dtype=np.int64)
        roots = np.flatnonzero(t["nodo"] == 0)
        start = roots[np.cumsum(t["nodo"] == 0) - 1]
        left, limit, value = start + t["izquierda"].to_numpy(), t["umbral"].to_numpy(), t["valor"].to_numpy()

        def make_predict():
            def predict(x):
                x = x.reshape(len(x), -1)
                place = np.tile(roots, (len(x), 1))
                while (inner := number[place] >= 0).any():
                    right = np.take_along_axis(x, number[place], axis=1) > limit[place]
                    place = np.where(inner, left[place] + right, place)
                return value[place].sum(axis=1)
            return predict

        return score_with_function(df, names, make_predict, "prediction")

    def importance(self) -> dict[str, float]:
        """Each used input's share of the total gain."""
        gains = self._table.groupby("entrada")["ganancia"].sum()
        return (gains / gains.sum()).to_dict()

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        return cls(spark.read.parquet(path))


def fit_boosted(train: DataFrame, features: Sequence[str], label: str, order: str, rounds: int, depth: int,
                rate: float, row_share: float = 1.0, column_share: float = 1.0, seed: int = 42) -> BoostedTrees:
    """Boost one setting on all complete rows of ``train``, in the order of
    ``order``. Without such rows the model has no trees and predicts 0."""
    features = list(features)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x, y, known, setting = _arrays(group, features)
        edges, trees, _ = boost(x, y, np.flatnonzero(known), setting, seed)
        tables = []
        for number, (feature, cut, left, value, gain) in enumerate(trees):
            limits = [edges[f][c] if f >= 0 else None for f, c in zip(feature, cut)]
            tables.append(pd.DataFrame({
                "arbol": number, "nodo": np.arange(len(feature)), "entrada": [features[f] if f >= 0 else None for f in feature],
                "umbral": np.array(limits, dtype=float), "izquierda": left, "valor": value, "ganancia": gain}))
        return pd.concat(tables)

    setting = (1, rounds, depth, float(rate), float(row_share), float(column_share))
    nodes = _by_setting(train, features, label, order, F.lit(True), [setting]).applyInPandas(fit, NODES)
    return BoostedTrees(cut_lineage(nodes))
