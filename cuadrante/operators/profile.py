"""Data-quality profiles: nulls, duplicates, cardinality, numeric summaries.

Each profile is one aggregation pass (or one unpivot and a two-level group
by), never one action per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from cuadrante.functions.numeric import pct
from cuadrante.operators.joins import bounded_broadcast
from cuadrante.operators.ranking import rank_global
from cuadrante.session import cut_lineage

NUMERIC_TYPES = ("int", "bigint", "float", "double")
# Keywords (matched in lower-cased column names) that give a column a role.
DATE_WORDS = ("fecha", "date", "año", "year")
PLACE_WORDS = ("alcaldía", "alcaldia", "delegación", "delegacion", "municipio", "colonia", "zona")
KIND_WORDS = ("delito", "categoria", "tipo", "clasificación", "clasificacion")


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of type int, bigint, float or double, in column order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_roles(df: DataFrame) -> DataFrame:
    """Name, type and keyword roles of every column; reads only the schema."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        name, tipo = f.name.lower(), f.dataType.simpleString()
        rows.append((i, f.name, tipo, tipo in NUMERIC_TYPES, isinstance(f.dataType, StringType),
                     any(w in name for w in DATE_WORDS), any(w in name for w in PLACE_WORDS),
                     any(w in name for w in KIND_WORDS)))
    return df.sparkSession.createDataFrame(
        rows, "posicion int, columna string, tipo string, numerica boolean, categorica boolean, "
              "fecha boolean, lugar boolean, delito boolean")


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def null_profile(df: DataFrame) -> DataFrame:
    """Null and NaN cells per column with the null share and a rank (worst
    first, ties by column order).  One aggregate pass over the table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(F.isnan(F.col(c))) if _is_floating(df, c) else F.lit(0).cast("bigint")).alias(f"_f{i}"))
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("posicion"), F.lit(c).alias("columna"),
                 F.col(f"_n{i}").alias("nulos"), F.col(f"_f{i}").alias("nan"))
        for i, c in enumerate(cols)])))
    w = Window.orderBy(F.col("nulos").desc(), F.col("posicion"))
    return long.select("columna", "nulos", "nan", pct("nulos", "_rows").alias("porcentaje"),
                       F.row_number().over(w).cast("int").alias("rango"))


def completeness(df: DataFrame) -> DataFrame:
    """Cells, null cells, completeness and uniqueness percentages.

    Null cells are summed in a scan of their own, so that only the rows'
    fingerprints are grouped."""
    cols = df.columns
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    stats = duplicate_groups(df).agg(F.sum("veces").cast("bigint").alias("filas"), F.count(F.lit(1)).alias("filas_distintas")).crossJoin(nulls)
    ncols = len(cols)
    null_cells = sum((F.col(f"_c{i}") for i in range(ncols)), F.lit(0))
    with_nulls = sum(((F.col(f"_c{i}") > 0).cast("int") for i in range(ncols)), F.lit(0))
    return stats.select(
        F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"), F.lit(ncols).alias("columnas"),
        (F.coalesce("filas", F.lit(0)) * ncols).cast("bigint").alias("celdas"),
        F.coalesce(null_cells, F.lit(0)).cast("bigint").alias("celdas_nulas"),
        (F.coalesce("filas", F.lit(0)) * ncols - F.coalesce(null_cells, F.lit(0))).cast("bigint").alias("celdas_con_datos"),
        (100 * (1 - F.try_divide(null_cells.cast("double"), F.col("filas") * ncols))).alias("completitud"),
        with_nulls.cast("int").alias("columnas_con_nulos"),
        "filas_distintas", pct("filas_distintas", "filas").alias("unicidad"))


def duplicate_groups(df: DataFrame, show: Sequence[str] = ()) -> DataFrame:
    """The ``show`` columns of every distinct row with its number of appearances
    (null equals null and NaN equals NaN).

    Rows are told apart by 128 bits of hashes over all columns, so a task's
    memory doesn't depend on how wide they are. Hashes skip nulls, so whether a
    value is null is hashed too."""
    cells = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    marks = [F.xxhash64(F.lit(k), *cells).alias(f"_h{k}") for k in range(2)]
    return df.select(*show, *marks).groupBy(*show, "_h0", "_h1").agg(F.count(F.lit(1)).alias("veces")).drop("_h0", "_h1")


def duplicate_rows(df: DataFrame, show: Sequence[str]) -> DataFrame:
    """Rows that appear more than once, with ``show`` columns and the count."""
    return duplicate_groups(df, show).filter(F.col("veces") > 1)


def duplicate_report(df: DataFrame) -> DataFrame:
    """Total, distinct and duplicate rows with duplicate and unique shares."""
    groups = duplicate_groups(df)
    return groups.agg(
        F.sum("veces").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("distintas"),
        F.sum(F.col("veces") - 1).cast("bigint").alias("duplicadas"),
    ).select("total", "distintas", "duplicadas",
             pct("duplicadas", "total").alias("pct_duplicadas"),
             pct("distintas", "total").alias("pct_unicas"))


def distinct_counts(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Row count and exact distinct non-null counts, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("filas"),
                  *[F.count_distinct(F.col(c)).alias(name) for name, c in cols.items()])


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns as
    doubles (null and NaN excluded), one row per column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        v = F.when(~F.isnan(x), x)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("media"),
                 F.col(f"s{i}").alias("desviacion"), F.col(f"lo{i}").alias("minimo"),
                 F.col(f"hi{i}").alias("maximo"))
        for i, c in enumerate(cols)])))


def approx_quartiles(df: DataFrame, cols: Sequence[str] | None = None, err: float = 0.001,
                     first: int = 5) -> DataFrame:
    """Approximate q1, median and q3 of numeric columns in one pass
    (``percentile_approx`` with accuracy 1/err; null and NaN excluded)."""
    cols = list(cols) if cols is not None else numeric_columns(df)[:first]
    acc = int(round(1 / err))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(x), x), [0.25, 0.5, 0.75], acc).alias(f"q{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"q{i}")[0].alias("q1"),
                 F.col(f"q{i}")[1].alias("mediana"), F.col(f"q{i}")[2].alias("q3"))
        for i, c in enumerate(cols)])))


def quantiles(df: DataFrame, col: str, ps: Sequence[float] = (0.25, 0.5, 0.75),
              keys: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles (per key).

    Distinct values are counted and ranked over all tasks, and only the two
    values around each quantile are kept, so no task holds them all.  Keys
    without a value have null quantiles."""
    x = F.col(col).cast("double")
    counts = cut_lineage(df.groupBy(*keys, F.when(~F.isnan(x), x).alias("_x")).agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*keys).agg(F.sum(F.when(F.col("_x").isNotNull(), F.col("_c")).otherwise(0)).alias("_n"))
    wanted = sizes.select(*[F.col(k).alias(f"_w_{k}") for k in keys], F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"), "_n")
    wanted = cut_lineage(wanted.withColumn("_at", F.col("p") * (F.col("_n") - 1)))
    ranked = rank_global(counts.filter("_x is not null"), ["_x"], [F.col("_x")], value="_c", keys=keys, cumulative="_upto")
    around = (F.col("_upto") > F.floor("_at")) & (F.col("_upto") - F.col("_c") <= F.ceil("_at"))
    for k in keys:
        around &= F.col(k).eqNullSafe(F.col(f"_w_{k}"))
    part = F.col("_at") - F.floor("_at")
    near = ranked.join(bounded_broadcast(wanted), around).groupBy(*keys, "p").agg(
        (F.min("_x") * (1 - F.first(part)) + F.max("_x") * F.first(part)).alias("valor"))
    empty = wanted.filter("_n = 0").select(*[F.col(f"_w_{k}").alias(k) for k in keys], "p", F.lit(None).cast("double").alias("valor"))
    return near.unionByName(empty)


def cardinality_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values (null counted once), nulls and distinct share per
    text column: unpivot to (column, value), count pairs, then count per
    column — partial aggregation keeps hot values cheap."""
    cols = list(cols) if cols is not None else string_columns(df)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")) for c in cols])))
    pairs = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_n"))
    per_col = pairs.groupBy("columna").agg(
        F.count(F.lit(1)).alias("valores_unicos"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulos"))
    return per_col.crossJoin(total).select(
        "columna", "valores_unicos", "total", "nulos",
        pct("valores_unicos", "total").alias("cardinalidad_pct"))


def estimate_size(df: DataFrame) -> DataFrame:
    """Rows and total characters of every row rendered as JSON text."""
    return df.agg(F.count(F.lit(1)).alias("filas"),
                  F.sum(F.length(F.to_json(F.struct(*df.columns)))).cast("bigint").alias("caracteres")) \
             .withColumn("bytes_por_fila", F.try_divide("caracteres", "filas"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Class counts and shares with the largest and smallest class and their
    ratio (ties to the smaller name) repeated on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(
        F.sum("n").alias("_total"), F.count(F.lit(1)).alias("num_clases"),
        F.min_by(F.col(label), F.struct((-F.col("n")).alias("a"), F.col(label).alias("b"))).alias("clase_mayor"),
        F.min_by(F.col(label), F.struct(F.col("n").alias("a"), F.col(label).alias("b"))).alias("clase_menor"),
        F.max("n").alias("_max"), F.min("n").alias("_min"))
    return counts.crossJoin(summary).select(
        label, "n", pct("n", "_total").alias("pct"), "num_clases", "clase_mayor", "clase_menor",
        F.try_divide(F.col("_max").cast("double"), F.col("_min")).alias("razon"))


def is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NumericType)
