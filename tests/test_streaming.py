"""The counting stream over arriving files, with a restart in between."""

from __future__ import annotations

import datetime as dt

from cuadrante.streaming.alerts import read_newest
from cuadrante.streaming.daily_counts import read_counts, run_daily_counts
from cuadrante.streaming.latency import publish_batch, read_latencies, run_measured_counts

SCHEMA = "id_carpeta bigint, alcaldia_catalogo string, fecha_hecho date"


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_restart_neither_loses_nor_doubles(spark, tmp_path):
    src, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2020, 5, 5)
    _write(spark, [(1, "A", d1), (2, "A", d1), (3, None, d1), (4, "B", None)], src)
    schema = spark.read.parquet(src).schema
    run_daily_counts(spark, src, schema, ckpt, out).awaitTermination()
    first = {(r.alcaldia, r.fecha): r.n for r in read_counts(spark, out).collect()}
    assert first == {("A", d1): 2, (None, d1): 1}
    # A late file: its rows happened years earlier and still count.
    _write(spark, [(5, "A", d2), (6, "A", d1)], src)
    run_daily_counts(spark, src, schema, ckpt, out).awaitTermination()
    run_daily_counts(spark, src, schema, ckpt, out).awaitTermination()
    final = {(r.alcaldia, r.fecha): r.n for r in read_counts(spark, out).collect()}
    assert final == {("A", d1): 3, (None, d1): 1, ("A", d2): 1}


def test_latencies_count_each_file_once_across_restarts(spark, tmp_path):
    src, ckpt, counts, times = (str(tmp_path / n) for n in ("in", "ckpt", "counts", "times"))
    d1, d2 = dt.date(2024, 1, 1), dt.date(2020, 5, 5)
    _write(spark, [(1, "A", d1), (1, "A", d1), (3, None, d1), (4, "B", None)], src)
    schema = spark.read.parquet(src).schema
    run = lambda: run_measured_counts(spark, src, schema, ckpt, counts, times).awaitTermination()
    run()
    _write(spark, [(5, "A", d2)], src)
    _write(spark, [(6, "A", d1), (7, "A", None)], src)
    run()
    run()
    rows = sorted(read_latencies(spark, times).collect())
    assert [r.archivos for r in rows] == [1, 1, 1] and sorted((r.filas, r.filas_contadas) for r in rows) == [(1, 1), (2, 1), (4, 3)]
    assert all(0 <= r.latencia_min_s <= r.latencia_media_s <= r.latencia_max_s for r in rows)
    assert {(r.alcaldia, r.fecha): r.n for r in read_newest(spark, counts).collect()} == {("A", d1): 3, (None, d1): 1, ("A", d2): 1}


def test_batch_that_runs_again_changes_nothing(spark, tmp_path):
    counts, times = str(tmp_path / "counts"), str(tmp_path / "times")
    landed = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("A", landed.date(), "f", landed), ("A", None, "g", landed)],
                                  "alcaldia_catalogo string, fecha_hecho date, _archivo string, _llegada timestamp")
    publish_batch(batch, 0, counts, times)
    first = read_latencies(spark, times).collect()
    publish_batch(batch, 0, counts, times)
    assert read_latencies(spark, times).collect() == first and first[0][:4] == (0, 2, 2, 1)
    assert read_newest(spark, counts).first().n == 1
