"""Spatial grids: equal-width 2-D histograms and neighbourhood hot spots.

The grid is sparse: only non-empty cells exist as rows, so its size is
bounded by ``bins²`` whatever the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.session import cut_lineage


def density_grid(df: DataFrame, x: str, y: str, bins: int = 50, x_name: str = "lat_bin",
                 y_name: str = "lon_bin", edges: tuple[str, str] = ("lat", "lon")) -> DataFrame:
    """Counts per cell of a ``bins × bins`` grid spanning each axis's range.

    Bins are left-closed with the last one closed (the maximum goes to
    ``bins − 1``); an axis with lo = hi puts everything in bin 0.  Each cell
    carries its bounds ``lo + i·w`` and ``lo + (i + 1)·w``."""
    stats = df.agg(F.min(x).alias("_xlo"), F.max(x).alias("_xhi"), F.min(y).alias("_ylo"), F.max(y).alias("_yhi"))
    def bin_of(c, lo, hi):
        w = (F.col(hi) - F.col(lo)) / bins
        raw = F.floor((F.col(c) - F.col(lo)) / w)
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(
            F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")
    binned = df.select(x, y).crossJoin(stats).select(
        bin_of(x, "_xlo", "_xhi").alias(x_name), bin_of(y, "_ylo", "_yhi").alias(y_name))
    counts = binned.groupBy(x_name, y_name).agg(F.count(F.lit(1)).alias("n"))
    ex, ey = edges
    wx = (F.col("_xhi") - F.col("_xlo")) / bins
    wy = (F.col("_yhi") - F.col("_ylo")) / bins
    return counts.crossJoin(stats).select(
        x_name, y_name, "n",
        (F.col("_xlo") + F.col(x_name) * wx).alias(f"{ex}_desde"),
        (F.col("_xlo") + (F.col(x_name) + 1) * wx).alias(f"{ex}_hasta"),
        (F.col("_ylo") + F.col(y_name) * wy).alias(f"{ey}_desde"),
        (F.col("_ylo") + (F.col(y_name) + 1) * wy).alias(f"{ey}_hasta"))


def hotspots(grid: DataFrame, k: int = 10, x_name: str = "lat_bin", y_name: str = "lon_bin",
             radius: int = 1) -> DataFrame:
    """Non-empty cells ranked by the count of their (2r+1)² neighbourhood.

    Each cell sends its count to every neighbour it belongs to (an explode of
    the offsets), the sums are grouped per receiving cell and kept only for
    non-empty cells; ties by x then y ascending."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)])
    sent = grid.select(x_name, y_name, "n", F.inline(offsets)).select(
        (F.col(x_name) + F.col("dx")).alias(x_name), (F.col(y_name) + F.col("dy")).alias(y_name), "n")
    hood = sent.groupBy(x_name, y_name).agg(F.sum("n").cast("bigint").alias("vecindad"))
    cells = grid.select(x_name, y_name, "n").join(hood, [x_name, y_name])
    top = cells.orderBy(F.col("vecindad").desc(), F.col(x_name), F.col(y_name)).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("vecindad").desc(), F.col(x_name), F.col(y_name))
    return top.select(F.row_number().over(w).cast("int").alias("rango"), x_name, y_name, "n", "vecindad")


def grid_cells(df: DataFrame, fit: Column, lat: str = "latitud", lon: str = "longitud", bins: int = 50) -> DataFrame:
    """Add ``lat_bin`` and ``lon_bin``, left-closed bins of equal width over the
    coordinates of the rows that ``fit`` selects; the last bin holds its upper
    bound.  Rows outside that range are left out."""
    low, high, low_2, high_2 = df.filter(fit).agg(F.min(lat), F.max(lat), F.min(lon), F.max(lon)).first()
    if low is None:
        return df.filter(F.lit(False)).withColumns({"lat_bin": F.lit(0), "lon_bin": F.lit(0)})
    place = lambda c, a, b: F.lit(0) if a == b else F.least(F.floor((F.col(c) - a) / ((b - a) / bins)), F.lit(bins - 1)).cast("int")
    return df.filter(F.col(lat).between(low, high) & F.col(lon).between(low_2, high_2)) \
             .withColumns({"lat_bin": place(lat, low, high), "lon_bin": place(lon, low_2, high_2)})


def cell_months(df: DataFrame, date: str, first: str, fit: Column) -> DataFrame:
    """One row for each month from ``first`` to the one after the last with
    rows, and each cell that has a row where ``fit`` holds.

    ``real`` counts the cell's rows, null in the last month.  The other columns
    only know earlier months: counts 1, 2, 3 and 12 months back, the mean of the
    previous 12 months, and last month's count in the (up to 8) cells around."""
    counts = df.groupBy(F.trunc(date, "month").alias("mes"), "lat_bin", "lon_bin").agg(F.count(F.lit(1)).alias("real"), F.max(fit).alias("_fit"))
    counts = cut_lineage(counts)
    last = counts.agg(F.add_months(F.max("mes"), 1)).first()[0]
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last), F.expr("interval 1 month"))).alias("mes")
    grid = counts.filter("_fit").select("lat_bin", "lon_bin").distinct().select(months, "lat_bin", "lon_bin")
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])
    around = (counts.select(F.add_months("mes", 1).alias("mes"), "lat_bin", "lon_bin", "real", F.explode(steps).alias("s"))
              .groupBy("mes", (F.col("lat_bin") + F.col("s.i")).alias("lat_bin"), (F.col("lon_bin") + F.col("s.j")).alias("lon_bin"))
              .agg(F.sum("real").alias("vecinas_1")))
    key = ["mes", "lat_bin", "lon_bin"]
    full = grid.join(counts.drop("_fit"), key, "left").join(around, key, "left").fillna(0, ["real", "vecinas_1"])
    w = Window.partitionBy("lat_bin", "lon_bin").orderBy("mes")
    return full.select(*key, F.when(F.col("mes") < F.lit(last), F.col("real")).alias("real"), "vecinas_1",
                       *[F.lag("real", k).over(w).alias(f"hace_{k}") for k in (1, 2, 3, 12)],
                       F.avg("real").over(w.rowsBetween(-12, -1)).alias("media_12"))
