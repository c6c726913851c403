"""Fitted feature preparation of incident rows, saved and reloaded as one object.

What is fitted are small tables: codes of text values, incidents per borough,
and means and deviations.  Applying them is one map over the rows, so a row's
features never depend on the other rows that are prepared with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.operators import features as FE
from cuadrante.operators.joins import bounded_broadcast
from cuadrante.session import cut_lineage

LABEL = "delito"
ENCODED = (LABEL, "categoria_delito", "alcaldia_hecho", "fiscalia")
COORDINATES = ("latitud", "longitud")
# Model inputs in order: 11 calendar, 3 geographic, 3 hour and 3 encoded
# categories.
FEATURES = [
    "anio", "mes", "dia", "dia_semana", "trimestre", "semana_anio", "mes_sin", "mes_cos",
    "dia_semana_sin", "dia_semana_cos", "es_fin_semana", "latitud_norm", "longitud_norm",
    "densidad_alcaldia_norm", "hora", "hora_sin", "hora_cos", "categoria_delito_encoded",
    "alcaldia_hecho_encoded", "fiscalia_encoded"]


def _scaled(value: Column, mean: float | None, deviation: float | None) -> Column:
    return F.lit(0.0) if not deviation else (value - F.lit(mean)) / F.lit(deviation)


@dataclass(frozen=True)
class Preparation:
    """``codes`` (columna, valor, codigo), ``sizes`` (alcaldia_hecho,
    densidad_alcaldia) and ``scales``, the mean and deviation by column."""
    codes: DataFrame
    sizes: DataFrame
    scales: dict[str, tuple[float | None, float | None]]

    def classes(self) -> list[str]:
        """Crime types in code order."""
        return [r["valor"] for r in self.codes.filter(F.col("columna") == LABEL).orderBy("codigo").collect()]

    def raw(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Features before the last scaling, and ``label``, the crime type's
        code.  A text value that was not seen in fitting gets the code after
        the last known one, and so does a missing value if none was missing
        there.  The label of an unseen crime type is null.  Other missing
        features are 0, as is the size of an unseen borough."""
        known = {r["columna"]: r["n"] for r in self.codes.groupBy("columna").agg(F.max("codigo").alias("n")).collect()}
        low, high = self.scales["densidad_alcaldia"]
        base = df.select(*dict.fromkeys([*keep, *ENCODED, *COORDINATES]), *[c.alias(n) for n, c in FE.incident_feature_exprs().items()])
        base = base.join(bounded_broadcast(self.sizes), "alcaldia_hecho", "left").withColumns({
            **{f"{c}_norm": _scaled(F.col(c), *self.scales[c]) for c in COORDINATES},
            "densidad_alcaldia_norm": F.lit(0.0) if low == high else (F.col("densidad_alcaldia") - low) / (high - low)})
        base = FE.apply_codes(base, self.codes, [c for c in ENCODED if c in known])
        value = lambda f: F.coalesce(F.col(f), F.lit(known[f.removesuffix("_encoded")] + 1)) if f.removesuffix("_encoded") in known else \
            F.lit(0) if f.endswith("_encoded") else F.col(f)
        return base.select(*keep, F.col(f"{LABEL}_encoded").cast("double").alias("label"),
                           *[F.coalesce(value(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The columns ``keep``, ``label`` and the 20 standardised features of
        every row."""
        return self.raw(df, keep).select(*keep, "label", *[_scaled(F.col(f), *self.scales[f]).alias(f) for f in FEATURES])

    def save(self, path: str) -> None:
        """Write all fitted tables to folders of a new folder ``path``."""
        self.codes.write.parquet(f"{path}/codigos")
        self.sizes.write.parquet(f"{path}/tamanos")
        rows = [(name, *pair) for name, pair in self.scales.items()]
        self.codes.sparkSession.createDataFrame(rows, "columna string, a double, b double").coalesce(1).write.parquet(f"{path}/escalas")


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    scales = {r["columna"]: (r["a"], r["b"]) for r in spark.read.parquet(f"{path}/escalas").collect()}
    return Preparation(spark.read.parquet(f"{path}/codigos"), spark.read.parquet(f"{path}/tamanos"), scales)


def fit_preparation(df: DataFrame, train: Column | None = None) -> Preparation:
    """Fit codes and coordinate statistics on all rows of ``df``, and borough
    sizes and feature statistics on those that ``train`` selects (all, if left
    out)."""
    chosen = df if train is None else df.filter(train)
    codes = cut_lineage(FE.label_dictionary(df, list(ENCODED)))
    sizes = cut_lineage(chosen.filter(F.col("alcaldia_hecho").isNotNull()).groupBy("alcaldia_hecho").agg(F.count(F.lit(1)).alias("densidad_alcaldia")))
    where = df.agg(*[f(c) for c in COORDINATES for f in (F.avg, F.stddev_samp)]).first()
    scales = {c: (where[2 * i], where[2 * i + 1]) for i, c in enumerate(COORDINATES)}
    bounds = sizes.agg(F.min("densidad_alcaldia").cast("double"), F.max("densidad_alcaldia").cast("double")).first()
    scales["densidad_alcaldia"] = tuple(bounds)
    stats = Preparation(codes, sizes, scales).raw(chosen).agg(*[f(c) for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    return Preparation(codes, sizes, scales | {f: (stats[2 * i], stats[2 * i + 1]) for i, f in enumerate(FEATURES)})
