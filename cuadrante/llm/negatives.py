"""Hard negatives: rows of another label that score almost like a positive.

Each positive of an anchor opens a window of scores below its own.  The upper
limits of an anchor's windows cut the scores into slots that don't overlap.
Tasks keep the best few rows of every slot, and a window's answer is read off
the slots from its own limit downwards, so that one pass over the vectors
serves all windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.session import cut_lineage, ship_package

# Anchors that go to every task at once, and scores that a task holds at once.
ANCHORS_AT_ONCE, SCORES_AT_ONCE = 20_000, 4_000_000


def matrix(lists: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    borders = lists.offsets.to_numpy().astype(np.int64)
    size = np.diff(borders)
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = lists.values.to_numpy(zero_copy_only=False)[borders[0]:borders[-1]]
    return out


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that is exact.
    No partial sum exceeds the product of the two vectors' norms."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    norm = lambda x: np.sqrt((x * x).sum(1).max(initial=0))
    most = norm(rows) * norm(anchors) * 1.01
    if most < 1 << 24:
        return (rows.astype(np.float32) @ anchors.astype(np.float32).T).astype(np.int64)
    if most < 1 << 53:
        return (rows @ anchors.T).astype(np.int64)
    if most < 1 << 62:
        return rows.astype(np.int64) @ anchors.astype(np.int64).T
    raise ArithmeticError("scores of these vectors exceed 64 bits")


def first_of(group: np.ndarray, score: np.ndarray, name: np.ndarray, most: int) -> np.ndarray:
    """The places of each group's ``most`` best rows: highest score, then
    smallest name."""
    order = np.lexsort((name, -score, group))
    start = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[place < most]


def best_rows(vectors: DataFrame, anchors: dict[str, np.ndarray], most: int, slot_of: Callable) -> DataFrame:
    """``anchor``, ``slot``, ``score`` and ``id`` of each task's ``most`` best
    rows for every anchor and slot.  ``slot_of(score, same, anchors)`` numbers
    the slots from 0 and is negative where a row is not wanted."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)
    slots = anchors["upper"].shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        held = [np.empty(0, np.int64)] * 3
        step = max(1, SCORES_AT_ONCE // len(own["id"]))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                ids, labels, lists = (c for c in batch.slice(at, step).columns)
                ids, labels = ids.to_numpy(), labels.to_numpy()
                score = products(matrix(lists), own["vector"])
                slot = slot_of(score, labels[:, None] == own["label"], own)
                row, anchor = np.nonzero((slot >= 0) & (ids[:, None] != own["id"]))
                new = anchor * slots + slot[row, anchor], score[row, anchor], ids[row]
                held = [np.concatenate(x) for x in zip(held, new)]
                kept = first_of(*held, most)
                held = [x[kept] for x in held]
        group, score, ids = held
        yield pa.RecordBatch.from_pydict({"anchor": own["id"][group // slots], "slot": group % slots, "score": score, "id": ids})

    return vectors.mapInArrow(run, "anchor long, slot long, score long, id long")


def top(rows: DataFrame, most: int) -> DataFrame:
    """Each anchor's ``found``: its best rows of every slot, in order."""
    best = f"slice(array_sort(collect_list(struct(-score as under, id))), 1, {most})"
    return (rows.groupBy("anchor", "slot").agg(F.expr(best).alias("best")).groupBy("anchor")
            .agg(F.expr("transform(array_sort(collect_list(struct(slot, best))), x -> transform(x.best, y -> struct(x.slot as slot, -y.under as score, y.id as id)))").alias("found"))
            .select("anchor", F.flatten("found").alias("found")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels whose score is between
    ``low`` and ``high`` percent of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  A component x
    counts as floor(256 * x), a score is the inner product with the anchor, and
    equal scores are ordered by ``vec_id``.  A shorter vector is filled up with
    zeros.  Rows with a null in one of the columns, or with a null, NaN or
    infinite component, take no part; of rows that repeat an id, the one with
    the smallest label and vector does.  Positives of a negative score have no
    negatives, for their window is empty.  Scores have to fit in 64 bits.

    Anchors are compared in blocks of about 20,000 with all rows, which stay
    where they are.  What a block sends to its tasks, and the rows that come
    back for each anchor, do not grow with the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"), is_anchor.alias("anchor"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))).alias("fine")).filter("fine and id is not null and label is not null")
    # As many parts as cores: each part sends its best rows for every anchor.
    rows = cut_lineage(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*").repartition(spark.sparkContext.defaultParallelism))
    plain, anchors = rows.select("id", "label", "vector"), rows.filter("anchor").select("id", "label", "vector")
    blocks, none = anchors.count() // ANCHORS_AT_ONCE + 1, -1 << 62
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        table = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        own = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy(), "vector": matrix(table["vector"].chunk(0))}
        same = cut_lineage(best_rows(plain, own | {"upper": np.zeros((len(own["id"]), 1))}, positives, lambda score, same, _: np.where(same, 0, -1)))
        same = cut_lineage(top(same, positives).withColumnRenamed("found", "positive"))

        # The windows' limits in descending order, then limits that no score meets.
        own["upper"], own["lower"] = np.full((len(own["id"]), positives), none), np.zeros(len(own["id"]), np.int64)
        place = {int(x): i for i, x in enumerate(own["id"])}
        for name, scores in same.selectExpr("anchor", "filter(positive.score, s -> s >= 0)").collect():
            if scores:
                own["upper"][place[name], :len(scores)] = [high * s // 100 for s in scores]
                own["lower"][place[name]] = -(-low * scores[-1] // 100)

        def slot_of(score: np.ndarray, same: np.ndarray, own: dict[str, np.ndarray]) -> np.ndarray:
            slot = np.where(same | (score < own["lower"]), none, -1)
            for limit in own["upper"].T:
                slot += score <= limit
            return slot

        other = top(best_rows(plain, own, negatives, slot_of), negatives)
        window = f"filter(slice(filter(found, x -> x.slot >= window), 1, {negatives}), x -> 100 * x.score >= {low} * p.score)"
        out = out.unionByName(cut_lineage(
            same.join(other, "anchor").select("anchor", "found", F.posexplode("positive").alias("window", "p")).filter("p.score >= 0")
            .select("anchor", "p", F.posexplode(F.expr(window)).alias("at", "n"))
            .selectExpr("anchor as anchor_id", "p.id as positive_id", "at + 1 as rank", "n.id as negative_id", "p.score as positive_score", "n.score as negative_score")))
    return out
