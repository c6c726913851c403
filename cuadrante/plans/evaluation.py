"""Evaluation jobs over exported model outputs: daily forecasts
(``pronosticos``), class probabilities (``puntajes``), reconstruction errors
(``reconstrucciones``) and the run log (``resultados``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.operators import metrics as M
from cuadrante.operators.ranking import rank_global
from cuadrante.sources.results import latest_runs
from cuadrante.sources.tables import load_table

RUN_METRICS = ["mae", "rmse", "r2", "mape", "accuracy", "top3_accuracy", "loss", "num_parametros", "epocas"]


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with repeated rows counted once."""
    return load_table(spark, data_dir, "pronosticos").dropDuplicates(["id_serie", "modelo", "fecha"])


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test forecasts with both actual and forecast present."""
    return forecasts(spark, data_dir).filter(
        (F.col("split") != "futuro") & F.col("real").isNotNull() & F.col("pronostico").isNotNull())


def probabilities(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Candidate-class rows (of one split) with repeated rows counted once."""
    rows = load_table(spark, data_dir, "puntajes")
    if split:
        rows = rows.filter(F.col("split") == split)
    # Hashing on the case first lets the de-duplication, the per-case
    # window and the per-case grouping share one shuffle.
    return rows.repartition("modelo", "id_carpeta").dropDuplicates(["modelo", "id_carpeta", "clase"])


def cases(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return M.case_table(probabilities(spark, data_dir, split), ["modelo", "id_carpeta"])


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows of each run's latest logging, one per (run, split, metric)."""
    r = load_table(spark, data_dir, "resultados").dropDuplicates(["id_corrida", "split", "metrica", "registrado"])
    return latest_runs(r)


# ---------------------------------------------------------------- forecasts

def best_forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future forecasts of each series' best model, chosen by its R² on
    validation days, with its mean absolute error on test days.  One aggregate
    per series and model serves the choice and the error."""
    rows = forecasts(spark, data_dir).withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("real", "pronostico")})
    both = F.col("real").isNotNull() & F.col("pronostico").isNotNull()
    valid, test = (F.when(both & (F.col("split") == s), F.col("real")) for s in ("validacion", "prueba"))
    scores = rows.groupBy("id_serie", "modelo").agg(
        F.avg((valid - F.col("pronostico")) ** 2).alias("mse"), F.var_pop(valid).alias("var"),
        F.avg(F.abs(test - F.col("pronostico"))).alias("mae_prueba"))
    scores = scores.withColumn("r2_validacion", F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")))
    best = scores.groupBy("id_serie").agg(F.min_by(
        F.struct("modelo", "r2_validacion", "mae_prueba"),
        F.struct(F.col("r2_validacion").isNull().alias("a"), (-F.col("r2_validacion")).alias("b"), F.col("modelo").alias("c"))).alias("x"))
    return (rows.filter(F.col("split") == "futuro").join(best.select("id_serie", "x.*"), ["id_serie", "modelo"])
                .select("id_serie", "fecha", "modelo", "pronostico", "r2_validacion", "mae_prueba"))


BEST_FORECAST_PER_SERIES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (id_serie, modelo, fecha) id_serie, modelo, fecha, split,
         CASE WHEN NOT isnan(real) THEN real END AS r, CASE WHEN NOT isnan(pronostico) THEN pronostico END AS f
  FROM pronosticos),
s AS (
  SELECT id_serie, modelo,
         1 - avg((r - f) ** 2) FILTER (split = 'validacion' AND f IS NOT NULL)
             / nullif(var_pop(r) FILTER (split = 'validacion' AND f IS NOT NULL), 0) AS r2_validacion,
         avg(abs(r - f)) FILTER (split = 'prueba') AS mae_prueba
  FROM p GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id_serie ORDER BY r2_validacion DESC NULLS LAST, encode(modelo)) = 1)
SELECT id_serie, fecha, modelo, f AS pronostico, r2_validacion, mae_prueba
FROM p JOIN b USING (id_serie, modelo) WHERE split = 'futuro'
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R² and MAPE of every model on validation and test."""
    return M.regression_metrics(scored_forecasts(spark, data_dir), "real", "pronostico", ["modelo", "split"])


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation, min and max of residuals per model and split."""
    return M.residual_summary(scored_forecasts(spark, data_dir), "real", "pronostico", ["modelo", "split"])


def _gbt_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    f = scored_forecasts(spark, data_dir).filter((F.col("modelo") == "gbt") & (F.col("split") == "prueba"))
    return f.select((F.col("real") - F.col("pronostico")).alias("r"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of the boosted model's test residuals."""
    return M.histogram(_gbt_test_residuals(spark, data_dir), "r", 50)


def residual_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the boosted model's test residuals."""
    return M.density_curve(_gbt_test_residuals(spark, data_dir), "r", 200)


def forecast_error_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of the boosted and sequence models on the same days."""
    f = forecasts(spark, data_dir).filter(F.col("split") == "prueba")
    a = f.filter(F.col("modelo") == "gbt")
    b = f.filter(F.col("modelo") == "secuencial")
    return M.align_predictions(a, b, ["id_serie", "fecha"], "real", "pronostico")


def forecast_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed test days and future forecasts of the boosted model in one table."""
    f = forecasts(spark, data_dir).filter(F.col("modelo") == "gbt")
    hist = f.filter(F.col("split") == "prueba").select("id_serie", "fecha", "real", F.lit("historia").alias("tipo"))
    fut = f.filter(F.col("split") == "futuro").select("id_serie", "fecha", "pronostico",
                                                      F.lit("pronostico").alias("tipo"))
    return hist.unionByName(fut, allowMissingColumns=True).select("id_serie", "fecha", "real", "pronostico", "tipo")


# ------------------------------------------------------------ classification

def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each classifier per split from its most probable class."""
    return M.accuracy_table(cases(spark, data_dir), ["modelo", "split"])


def top3_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases whose true class is among the three most probable."""
    return M.top_k_accuracy_table(cases(spark, data_dir), ["modelo", "split"], 3)


def classification_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy per classifier and split."""
    return M.log_loss_table(cases(spark, data_dir), ["modelo", "split"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the top-10 true classes."""
    return M.class_report(cases(spark, data_dir, "prueba"), ["modelo"], 10)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and row shares over the top-10 true classes."""
    return M.confusion(cases(spark, data_dir, "prueba"), ["modelo"], 10).select(
        "modelo", "clase_real", "clase_pred", "n", "proporcion")


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC of every class's probability with the macro mean."""
    p = probabilities(spark, data_dir, "prueba").filter(F.col("probabilidad").isNotNull())
    scored = p.select("modelo", "clase", (F.col("clase_real") == F.col("clase")).cast("int").alias("y"),
                      "probabilidad")
    per = M.roc_auc(scored, "y", "probabilidad", ["modelo", "clase"])
    macro = per.groupBy("modelo").agg(F.avg("auc").alias("auc")).select(
        "modelo", F.lit("macro").alias("clase"), F.lit(None).cast("bigint").alias("positivos"),
        F.lit(None).cast("bigint").alias("negativos"), "auc")
    return per.select("modelo", "clase", "positivos", "negativos", "auc").unionByName(macro)


# ----------------------------------------------------------------- anomalies

def _test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reconstrucciones").filter(F.col("split") == "prueba")


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cases flagged above mean + 2 population deviations."""
    return M.flag_anomalies(_test_errors(spark, data_dir), "error").select("id_carpeta", "error", "umbral", "anomalia")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold, anomaly count and share, and mean error of the test rows."""
    return M.anomaly_summary(anomaly_flags(spark, data_dir), "error")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five test cases with the largest reconstruction errors."""
    e = _test_errors(spark, data_dir).filter(F.col("error").isNotNull())
    top = e.orderBy(F.col("error").desc(), F.col("id_carpeta")).limit(5)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("error").desc(), F.col("id_carpeta"))
    return top.select(F.row_number().over(w).cast("int").alias("rango"), "id_carpeta", "error")


# ------------------------------------------------------------------ run log

def run_results_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's current value of every split and metric."""
    return latest_results(spark, data_dir).select("id_corrida", "split", "metrica", "modelo", "tarea", "valor",
                                                  "registrado")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: latest test metrics per run, ranked within each task."""
    test = latest_results(spark, data_dir).filter(F.col("split") == "prueba")
    wide = (test.groupBy("id_corrida").pivot("metrica", RUN_METRICS)
                .agg(F.first("valor")))
    info = test.groupBy("id_corrida").agg(F.first("tarea").alias("tarea"), F.first("modelo").alias("modelo"))
    board = info.join(wide, "id_corrida")
    score = (F.when(F.col("tarea") == "pronostico", F.col("r2"))
              .when(F.col("tarea") == "clasificacion", F.col("accuracy")))
    rankable = board.filter(F.col("tarea").isin("pronostico", "clasificacion")).withColumn("_score", score)
    ranked = rank_global(rankable, ["id_corrida"], [F.col("_score").desc_nulls_last(), F.col("id_corrida")],
                         keys=["tarea"], rank="rango").drop("_score")
    others = board.filter(~F.col("tarea").isin("pronostico", "clasificacion")).withColumn(
        "rango", F.lit(None).cast("int"))
    return ranked.unionByName(others).select("id_corrida", "tarea", "modelo", *RUN_METRICS, "rango")


PAIR_METRICS = ["mae", "rmse", "r2", "mape", "num_parametros"]


def model_pair_comparison(spark: SparkSession, data_dir: str, a: str = "secuencial",
                          b: str = "recurrente") -> DataFrame:
    """Percent difference per metric between two forecasters and a verdict
    on error against size."""
    r = latest_results(spark, data_dir).filter(
        (F.col("split") == "prueba") & F.col("valor").isNotNull() & F.col("metrica").isin(*PAIR_METRICS)
        & F.col("modelo").isin(a, b))
    means = r.groupBy("metrica").agg(F.avg(F.when(F.col("modelo") == a, F.col("valor"))).alias("valor_a"),
                                     F.avg(F.when(F.col("modelo") == b, F.col("valor"))).alias("valor_b"))
    verdict = means.agg(
        F.max(F.when(F.col("metrica") == "mae", F.col("valor_b") < F.col("valor_a"))).alias("_better"),
        F.max(F.when(F.col("metrica") == "num_parametros", F.col("valor_b") < F.col("valor_a"))).alias("_lighter"))
    v = (F.when(F.col("_better") & F.col("_lighter"), "mejor y más ligero")
          .when(F.col("_better"), "mejor pero más pesado")
          .when(F.col("_lighter"), "peor pero más ligero").otherwise("peor y más pesado"))
    return means.crossJoin(verdict).select(
        "metrica", "valor_a", "valor_b",
        F.try_divide((F.col("valor_b") - F.col("valor_a")) * 100.0, F.abs(F.col("valor_a"))).alias("dif_pct"),
        v.alias("veredicto"))


# ------------------------------------------- result statements (DuckDB SQL)

_FC = "(SELECT DISTINCT ON (id_serie, modelo, fecha) * FROM pronosticos)"
_SCORED = f"(SELECT * FROM {_FC} WHERE split <> 'futuro' AND real IS NOT NULL AND pronostico IS NOT NULL)"
_P = "(SELECT DISTINCT ON (modelo, id_carpeta, clase) * FROM puntajes)"
_CASES = f"""(SELECT modelo, id_carpeta, any_value(split) AS split, any_value(clase_real) AS clase_real,
  max(CASE WHEN clase = clase_real THEN probabilidad END) AS p_true,
  arg_min(clase, (-probabilidad, clase)) FILTER (WHERE probabilidad IS NOT NULL) AS clase_pred
  FROM {_P} GROUP BY 1, 2)"""
_LATEST = """(SELECT r.* FROM (SELECT DISTINCT ON (id_corrida, split, metrica, registrado) * FROM resultados) r
  JOIN (SELECT id_corrida, max(registrado) AS registrado FROM resultados GROUP BY 1) l USING (id_corrida, registrado))"""

REGRESSION_METRICS_SQL = f"""
SELECT modelo, split, count(*) AS n, avg(abs(real - pronostico)) AS mae, avg((real - pronostico) ^ 2) AS mse,
  sqrt(avg((real - pronostico) ^ 2)) AS rmse,
  CASE WHEN var_pop(real) <> 0 THEN 1 - avg((real - pronostico) ^ 2) / var_pop(real) END AS r2,
  avg(CASE WHEN real <> 0 THEN 100 * abs(real - pronostico) / abs(real) END) AS mape,
  count(*) FILTER (WHERE real = 0) AS omitidos_mape
FROM {_SCORED} GROUP BY 1, 2
"""

RESIDUAL_SUMMARY_SQL = f"""
SELECT modelo, split, count(*) AS n, avg(real - pronostico) AS media, stddev_pop(real - pronostico) AS desviacion,
  min(real - pronostico) AS minimo, max(real - pronostico) AS maximo FROM {_SCORED} GROUP BY 1, 2
"""

_RES = f"(SELECT real - pronostico AS r FROM {_SCORED} WHERE modelo = 'gbt' AND split = 'prueba')"

RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS {_RES}, s AS (SELECT min(r) AS lo, max(r) AS hi FROM r),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((r - lo) / ((hi - lo) / 50)), 0), 49) END AS INTEGER)
        AS bin FROM r, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50) AS desde, lo + (g.bin + 1) * ((hi - lo) / 50) AS hasta,
  coalesce(c.n, 0) AS n FROM s, (SELECT range AS bin FROM range(0, 50)) g LEFT JOIN c ON c.bin = g.bin
"""

RESIDUAL_DENSITY_CURVE_SQL = f"""
WITH r AS {_RES},
s AS (SELECT count(*) AS n, stddev_samp(r) * pow(count(*), -0.2) AS h, min(r) AS lo, max(r) AS hi FROM r),
g AS (SELECT CAST(range AS INTEGER) AS punto, lo - 3 * h + range * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x, h, n
      FROM s, range(0, 200))
SELECT punto, x, sum(exp(-((x - r) ^ 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS densidad
FROM g, r GROUP BY punto, x
"""

FORECAST_ERROR_ALIGNMENT_SQL = f"""
WITH f AS (SELECT * FROM {_FC} WHERE split = 'prueba')
SELECT a.id_serie, a.fecha, a.real, abs(a.real - a.pronostico) AS error_a, abs(a.real - b.pronostico) AS error_b,
  abs(a.real - b.pronostico) - abs(a.real - a.pronostico) AS diferencia
FROM f a JOIN f b ON a.id_serie = b.id_serie AND a.fecha = b.fecha
WHERE a.modelo = 'gbt' AND b.modelo = 'secuencial' AND a.real IS NOT NULL AND a.pronostico IS NOT NULL
  AND b.pronostico IS NOT NULL
"""

FORECAST_HISTORY_APPEND_SQL = f"""
SELECT id_serie, fecha, real, CAST(NULL AS DOUBLE) AS pronostico, 'historia' AS tipo FROM {_FC}
  WHERE modelo = 'gbt' AND split = 'prueba'
UNION ALL
SELECT id_serie, fecha, CAST(NULL AS DOUBLE), pronostico, 'pronostico' FROM {_FC} WHERE modelo = 'gbt' AND split = 'futuro'
"""

CLASSIFICATION_ACCURACY_SQL = f"""
SELECT modelo, split, count(*) AS casos, CAST(sum(CASE WHEN clase_pred = clase_real THEN 1 ELSE 0 END) AS BIGINT) AS aciertos,
  sum(CASE WHEN clase_pred = clase_real THEN 1 ELSE 0 END) * 1.0 / count(*) AS accuracy FROM {_CASES} GROUP BY 1, 2
"""

TOP3_ACCURACY_SQL = f"""
WITH c AS (SELECT modelo, id_carpeta, any_value(split) AS split,
  max(CASE WHEN clase = clase_real THEN probabilidad END) AS p_true FROM {_P} GROUP BY 1, 2),
a AS (SELECT c.modelo, c.id_carpeta, c.split, c.p_true, count(*) FILTER (WHERE p.probabilidad > c.p_true) AS sup
      FROM c JOIN {_P} p USING (modelo, id_carpeta) GROUP BY 1, 2, 3, 4)
SELECT modelo, split, count(*) AS casos,
  CAST(sum(CASE WHEN p_true IS NOT NULL AND sup < 3 THEN 1 ELSE 0 END) AS BIGINT) AS aciertos,
  sum(CASE WHEN p_true IS NOT NULL AND sup < 3 THEN 1 ELSE 0 END) * 1.0 / count(*) AS top3_accuracy FROM a GROUP BY 1, 2
"""

CLASSIFICATION_LOG_LOSS_SQL = f"""
SELECT modelo, split, count(*) AS casos, avg(-ln(greatest(coalesce(p_true, 0.0), 1e-15))) AS log_loss
FROM {_CASES} GROUP BY 1, 2
"""

_TOP_TRUE = f"""
WITH c AS (SELECT * FROM {_CASES} WHERE split = 'prueba'),
t AS (SELECT modelo, clase_real FROM (SELECT modelo, clase_real, row_number() OVER (PARTITION BY modelo
      ORDER BY count(*) DESC, clase_real) AS rk FROM c GROUP BY 1, 2) WHERE rk <= 10),
k AS (SELECT c.* FROM c JOIN t USING (modelo, clase_real))"""

CLASS_REPORT_SQL = _TOP_TRUE + """,
cl AS (SELECT modelo, clase_real AS clase FROM k UNION SELECT modelo, clase_pred FROM k WHERE clase_pred IS NOT NULL),
m AS (SELECT cl.modelo, cl.clase,
  (SELECT count(*) FROM k WHERE k.modelo = cl.modelo AND k.clase_real = cl.clase) AS support,
  (SELECT count(*) FROM k WHERE k.modelo = cl.modelo AND k.clase_pred = cl.clase) AS np,
  (SELECT count(*) FROM k WHERE k.modelo = cl.modelo AND k.clase_pred = cl.clase AND k.clase_real = cl.clase) AS tp
  FROM cl),
r AS (SELECT modelo, clase, CASE WHEN np > 0 THEN tp * 1.0 / np ELSE 0.0 END AS precision,
  CASE WHEN support > 0 THEN tp * 1.0 / support ELSE 0.0 END AS recall, support FROM m),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r)
SELECT modelo, clase, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT modelo, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1
UNION ALL SELECT modelo, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1
"""

CONFUSION_MATRIX_SQL = _TOP_TRUE + """,
cols AS (SELECT modelo, clase_real AS clase_pred FROM t UNION SELECT DISTINCT modelo, 'otra' FROM t),
g AS (SELECT t.modelo, t.clase_real, cols.clase_pred FROM t JOIN cols USING (modelo)),
l AS (SELECT k.modelo, k.clase_real, CASE WHEN t2.clase_real IS NOT NULL THEN t2.clase_real ELSE 'otra' END AS clase_pred
      FROM k LEFT JOIN t t2 ON t2.modelo = k.modelo AND t2.clase_real = k.clase_pred),
n AS (SELECT modelo, clase_real, clase_pred, count(*) AS n FROM l GROUP BY 1, 2, 3)
SELECT g.modelo, g.clase_real, g.clase_pred, coalesce(n.n, 0) AS n,
  coalesce(n.n, 0) * 1.0 / sum(coalesce(n.n, 0)) OVER (PARTITION BY g.modelo, g.clase_real) AS proporcion
FROM g LEFT JOIN n USING (modelo, clase_real, clase_pred)
"""

ONE_VS_REST_AUC_SQL = f"""
WITH p AS (SELECT modelo, clase, CASE WHEN clase_real = clase THEN 1 ELSE 0 END AS y, probabilidad AS s
           FROM {_P} WHERE split = 'prueba' AND probabilidad IS NOT NULL),
g AS (SELECT modelo, clase, s, sum(y) AS pos, sum(1 - y) AS neg FROM p GROUP BY 1, 2, 3),
c AS (SELECT *, sum(neg) OVER (PARTITION BY modelo, clase ORDER BY s ROWS UNBOUNDED PRECEDING) - neg AS below FROM g),
a AS (SELECT modelo, clase, CAST(sum(pos) AS BIGINT) AS positivos, CAST(sum(neg) AS BIGINT) AS negativos,
        sum(below * pos + 0.5 * neg * pos) AS won FROM c GROUP BY 1, 2),
r AS (SELECT modelo, clase, positivos, negativos,
        CASE WHEN positivos > 0 AND negativos > 0 THEN won / (positivos * negativos) END AS auc FROM a)
SELECT * FROM r UNION ALL SELECT modelo, 'macro', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), avg(auc) FROM r GROUP BY 1
"""

ANOMALY_FLAGS_SQL = """
WITH t AS (SELECT * FROM reconstrucciones WHERE split = 'prueba'),
u AS (SELECT avg(error) + 2 * stddev_pop(error) AS umbral FROM t)
SELECT id_carpeta, error, umbral, CASE WHEN error IS NOT NULL THEN error > umbral END AS anomalia FROM t, u
"""

TOP_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY error DESC, id_carpeta) AS INTEGER) AS rango, id_carpeta, error
FROM reconstrucciones WHERE split = 'prueba' AND error IS NOT NULL ORDER BY error DESC, id_carpeta LIMIT 5
"""

RUN_RESULTS_LATEST_SQL = f"""
SELECT id_corrida, split, metrica, modelo, tarea, valor, registrado FROM {_LATEST}
"""

MODEL_COMPARISON_REPORT_SQL = f"""
WITH t AS (SELECT * FROM {_LATEST} WHERE split = 'prueba'),
w AS (SELECT id_corrida, any_value(tarea) AS tarea, any_value(modelo) AS modelo,
  """ + ", ".join(f"any_value(valor) FILTER (WHERE metrica = '{m}') AS {m}" for m in RUN_METRICS) + """
  FROM t GROUP BY 1)
SELECT *, CAST(CASE WHEN tarea IN ('pronostico', 'clasificacion') THEN row_number() OVER (PARTITION BY tarea
  ORDER BY CASE WHEN tarea = 'pronostico' THEN r2 ELSE accuracy END DESC NULLS LAST, id_corrida) END AS INTEGER) AS rango
FROM w
"""

MODEL_PAIR_COMPARISON_SQL = f"""
WITH t AS (SELECT * FROM {_LATEST} WHERE split = 'prueba' AND valor IS NOT NULL
           AND metrica IN ('mae', 'rmse', 'r2', 'mape', 'num_parametros') AND modelo IN ('secuencial', 'recurrente')),
m AS (SELECT metrica, avg(valor) FILTER (WHERE modelo = 'secuencial') AS valor_a,
             avg(valor) FILTER (WHERE modelo = 'recurrente') AS valor_b FROM t GROUP BY 1),
v AS (SELECT bool_or(valor_b < valor_a) FILTER (WHERE metrica = 'mae') AS b,
             bool_or(valor_b < valor_a) FILTER (WHERE metrica = 'num_parametros') AS l FROM m)
SELECT metrica, valor_a, valor_b, 100.0 * (valor_b - valor_a) / abs(valor_a) AS dif_pct,
  CASE WHEN b AND l THEN 'mejor y más ligero' WHEN b THEN 'mejor pero más pesado'
       WHEN l THEN 'peor pero más ligero' ELSE 'peor y más pesado' END AS veredicto
FROM m, v
"""

ANOMALY_SUMMARY_SQL = """
WITH t AS (SELECT * FROM reconstrucciones WHERE split = 'prueba'),
u AS (SELECT avg(error) + 2 * stddev_pop(error) AS umbral FROM t)
SELECT any_value(umbral) AS umbral, count(*) FILTER (WHERE error > umbral) AS num_anomalias,
  100.0 * count(*) FILTER (WHERE error > umbral) / count(*) AS porcentaje_anomalias, avg(error) AS error_medio
FROM t, u
"""
