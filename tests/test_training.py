"""The network's training, the saved preparation, the shared run log, and the
tables that forecasts over places and months are made of."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from cuadrante.operators.preparation import FEATURES, fit_preparation, load_preparation
from cuadrante.operators.spatial import cell_months, grid_cells
from cuadrante.plans import forecasting
from cuadrante.streaming.alerts import borough_alerts, read_newest, write_version


@pytest.fixture(scope="module")
def rings(spark):
    draw = random.Random(4)
    rows = [(a := draw.uniform(-2, 2), b := draw.uniform(-2, 2), float((a * a + b * b > 1) + (a * a + b * b > 3))) for _ in range(1600)]
    df = spark.createDataFrame(rows, "a double, b double, label double").withColumn("u", F.pmod(F.xxhash64("a"), F.lit(10)))
    return df.filter("u < 7").drop("u"), df.filter("u >= 7").drop("u")


def test_saved_preparation_gives_unseen_values_a_code(spark, tmp_path, small_dir):
    rows = spark.read.parquet(f"{small_dir}/carpetas.parquet").filter("latitud is not null and longitud is not null and not isnan(latitud) and not isnan(longitud) and fecha_hecho is not null")
    known = rows.filter("alcaldia_hecho is not null and fiscalia is not null")
    fitted = fit_preparation(known)
    fitted.save(str(tmp_path / "p"))
    again = load_preparation(spark, str(tmp_path / "p"))
    odd = rows.limit(5).withColumns({"fiscalia": F.lit("never seen"), "alcaldia_hecho": F.lit(None).cast("string"), "delito": F.lit("new")})
    both = known.unionByName(odd)
    first, second = fitted.apply(both, ["id_carpeta"]), again.apply(both, ["id_carpeta"])
    assert first.count() == both.count() and first.exceptAll(second).count() == 0
    raw, offices = again.raw(odd), known.select("fiscalia").distinct().count()
    assert {tuple(r) for r in raw.select("label", "fiscalia_encoded", "densidad_alcaldia_norm").collect()} == {(None, float(offices), 0.0)}
    stats = fitted.apply(known).agg(*[f(c) for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    assert all(abs(m) < 1e-6 for m in stats[::2]) and all(s == 0 or abs(s - 1) < 1e-6 for s in stats[1::2])
    # A row's features don't depend on the rows beside it.
    assert again.apply(known.limit(3), ["id_carpeta"]).exceptAll(second).count() == 0


def test_cell_months_count_cells_and_neighbours(spark):
    day = lambda m, d=1: dt.date(2020, m, d)
    rows = [(0.0, 0.0, day(1)), (10.0, 10.0, day(1)), (1.2, 0.1, day(1)), (1.2, 0.1, day(2)), (0.1, 0.2, day(2)), (0.1, 0.2, day(4)), (9.0, 0.0, day(4)), (99.0, 0.0, day(4))]
    df = spark.createDataFrame(rows, "latitud double, longitud double, d date")
    past = F.col("d") < F.lit("2020-03-01").cast("date")
    table = cell_months(grid_cells(df, past, bins=10), "d", "2020-01-01", past)
    got = {(r["mes"].month, r["lat_bin"], r["lon_bin"]): r for r in table.collect()}
    assert len(got) == 5 * 3 and {k[1:] for k in got} == {(0, 0), (1, 0), (9, 9)}
    assert [got[m, 0, 0]["real"] for m in range(1, 6)] == [1, 1, 0, 1, None]
    assert [got[m, 0, 0]["vecinas_1"] for m in range(1, 6)] == [0, 1, 1, 0, 0]
    assert [got[5, 0, 0][c] for c in ("hace_1", "hace_2", "hace_3", "hace_12", "media_12")] == [1, 0, 1, None, 0.75]


def test_monthly_refits_start_equal_and_know_only_the_past(spark, monkeypatch):
    draw = random.Random(6)
    days = [dt.date(2023, 9, 1) + dt.timedelta(i) for i in range(200)]
    rows = [(d, float(draw.randint(20, 60)), *[float(draw.randint(0, 9)) for _ in forecasting.FEATURES_17]) for d in days]
    schema = "fecha date, total_delitos double, " + ", ".join(f"{f} double" for f in forecasting.FEATURES_17)
    tables = [spark.createDataFrame(r, schema) for r in (rows, [*rows[:-1], (rows[-1][0], 900.0, *rows[-1][2:])])]
    out = []
    for table in tables:
        monkeypatch.setattr(forecasting, "_daily_17", lambda spark, data_dir: table)
        out.append(forecasting.monthly_retraining(spark, "").orderBy("mes").collect())
    first, changed = out
    assert [r["mes"].month for r in first] == [1, 2, 3] and [r["dias_entrenamiento"] for r in first] == [122, 153, 182]
    assert first[0]["mae_reentrenado"] == pytest.approx(first[0]["mae_fijo"]) and first[0]["mejora"] == pytest.approx(0)
    assert [r[:4] for r in first[:2]] == [r[:4] for r in changed[:2]] and first[2]["mae_fijo"] != changed[2]["mae_fijo"]


def test_late_rows_withdraw_alerts(spark, tmp_path):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    quiet = [("A", day(i), 3 + i % 2) for i in range(40)]
    busy = [r if r[1] != day(35) else ("A", day(35), 9) for r in quiet]
    table = lambda rows: spark.createDataFrame(rows, "alcaldia string, fecha date, n long")
    write_version(borough_alerts(table(busy)), str(tmp_path), 9)
    assert [(r["fecha"], r["n"]) for r in read_newest(spark, str(tmp_path)).collect()] == [(day(35), 9)]
    late = [r if r[1] != day(20) else ("A", day(20), 60) for r in busy]
    write_version(borough_alerts(table(late)), str(tmp_path), 10)
    assert read_newest(spark, str(tmp_path)).collect() == []  # day 20 has no 30 days before it
