"""What a checkpoint leaves on disk."""

from __future__ import annotations

import time
from pathlib import Path

from cuadrante.session import cut_lineage


def test_checkpoints_free_their_shuffle_files(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    held = lambda: {p for folder in folders for p in Path(folder).rglob("shuffle_*.data")}
    before = held()
    kept = cut_lineage(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 20
    while held() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not held() - before
    assert len(kept.collect()) == 1000
