"""Frequency rankings, top-k lists and cumulative (Pareto) shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.functions.numeric import pct


def value_counts(df: DataFrame, col: str, keep_null: bool = True, n: str = "n") -> DataFrame:
    """Rows per value of ``col`` (partial counts are combined before the
    shuffle, so a value holding a third of all rows costs one row per task)."""
    src = df if keep_null else df.filter(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(n))


def frequency_order(col: str, n: str = "n") -> list[Column]:
    """Count descending, then value ascending by code point, null last."""
    return [F.col(n).desc(), F.col(col).asc_nulls_last()]


def top_k(df: DataFrame, col: str, k: int, keep_null: bool = True, n: str = "n") -> DataFrame:
    """The k most frequent values with their counts (a TakeOrderedAndProject
    over the aggregated counts)."""
    return value_counts(df, col, keep_null, n).orderBy(*frequency_order(col, n)).limit(k)


def top_k_with_other(df: DataFrame, col: str, k: int, other: str = "Otros") -> DataFrame:
    """Top k values plus one row holding every remaining row (only if any)."""
    counts = value_counts(df, col)
    ranked = rank_global(counts, [col], frequency_order(col))
    grouped = (ranked.withColumn(col, F.when(F.col("rango") <= k, F.col(col)).otherwise(F.lit(other)))
                     .groupBy(col).agg(F.sum("n").alias("n")))
    total = grouped.agg(F.sum("n").alias("_total"))
    return grouped.crossJoin(total).select(col, F.col("n").cast("bigint").alias("n"),
                                           pct("n", "_total").alias("pct"))


def rank_global(df: DataFrame, tie_cols: Sequence[str], order: Sequence[Column],
                keys: Sequence[str] = (), value: str | None = None,
                rank: str = "rango", cumulative: str = "acumulado",
                partitions: int | None = None) -> DataFrame:
    """Row number (and optionally the running sum of ``value``) in ``order``,
    within each key, without moving all rows to one task.

    Rows are range-partitioned on (keys, order) and that layout is
    checkpointed, so every later reader sees the same ranges; each range
    computes local positions and sums, the per-range totals (one row per
    range and key) become offsets, and the offsets are added back.  Every
    task sees one range, so a ranking over millions of distinct values stays
    parallel.  ``order`` must be a total order within each key.
    """
    from cuadrante.session import cut_lineage

    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    # Without a fixed count, adaptive execution merges adjacent small ranges,
    # which keeps them in order.
    parts = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    ranged = cut_lineage(parts.withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    cols = [F.row_number().over(local_w).alias("_lrn")]
    if value is not None:
        aggs.append(F.sum(value).alias("_sum"))
        cols.append(F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_lcum"))
    ranked_cols = ranged.select("*", *cols)
    totals = ranged.groupBy("_pid", *keys).agg(*aggs)
    ow = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_cnt").over(ow), F.lit(0)).alias("_ocnt")]
    if value is not None:
        offs.append(F.coalesce(F.sum("_sum").over(ow), F.lit(0)).alias("_osum"))
    offsets = totals.select(F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_ok_{k}") for k in keys], *offs)
    cond = [ranked_cols["_pid"] == offsets["_opid"]] + [
        ranked_cols[k].eqNullSafe(offsets[f"_ok_{k}"]) for k in keys]
    out = ranked_cols.join(offsets, cond, "left")
    out = out.withColumn(rank, (F.col("_lrn") + F.col("_ocnt")).cast("int"))
    drop = ["_pid", "_opid", "_lrn", "_ocnt", *[f"_ok_{k}" for k in keys]]
    if value is not None:
        out = out.withColumn(cumulative, F.col("_lcum") + F.col("_osum"))
        drop += ["_lcum", "_osum"]
    return out.drop(*drop)


def pareto(df: DataFrame, col: str, cutoff: float = 80.0, top: int | None = None) -> DataFrame:
    """Cumulative count and share by frequency rank over non-null values.

    The share divides by all non-null rows; ``top=n`` keeps only the first n
    values and divides by their subtotal.  ``dentro`` marks values whose
    cumulative share is at most ``cutoff`` (the crossing value is outside)."""
    counts = value_counts(df, col, keep_null=False)
    if top is not None:
        counts = counts.orderBy(*frequency_order(col)).limit(top)
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = rank_global(counts, [col], frequency_order(col), value="n")
    return (ranked.crossJoin(total)
                  .select("rango", F.col(col).alias("valor"), "n",
                          F.col("acumulado").cast("bigint").alias("acumulado"),
                          pct("acumulado", "_total").alias("pct_acumulado"))
                  .withColumn("dentro", F.col("pct_acumulado") <= cutoff))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rango", buckets: int = 64) -> DataFrame:
    """The first k rows of each group in ``order`` (a total order).

    A first window keeps the top k of each (group, hash bucket of the row),
    so no task holds a whole group; a second ranks the few survivors per
    group.  The global top k always survives the first pass."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    w1 = Window.partitionBy(*groups, bucket).orderBy(*order)
    pre = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(w2).cast("int")).filter(F.col(rank) <= k)


def top_values(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The k most frequent values of each column with their share of rows.

    Columns are cast to text and unpivoted to (columna, valor), counted once
    per pair, then ranked within each column; one scan serves every column."""
    long = df.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor"))
        for c in cols])).alias("_pos", "_kv"))
    counts = (long.groupBy("_pos", F.col("_kv.columna").alias("columna"),
                           F.col("_kv.valor").alias("valor"))
                  .agg(F.count(F.lit(1)).alias("n")))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    top = top_k_per_group(counts, ["_pos"], [F.col("n").desc(), F.col("valor").asc_nulls_last()], k)
    return (top.crossJoin(total)
               .select("columna", "rango", "valor", "n", pct("n", "_total").alias("pct")))
