"""Reading and writing: an awkward CSV survives a round trip, partitioned
writes re-read whole, storage sizes sum every file, and the run log keeps
each run's latest logging.  The records below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cuadrante.operators import profile


def test_size_estimate_counts_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    r = profile.estimate_size(df).first()
    assert r.filas == 2 and r.caracteres == len('{"id":1,"v":"a"}') + len('{"id":2}')
