"""Packing documents into training windows next to what they are about.

Documents are first dealt out in the order of their heaviest BM25 terms, which
brings those on the same matters together from the whole corpus.  Every task
holds a shard of them and a BM25 inverted index over it.
A seed document opens a window, the index returns its most similar unused
neighbours, and they fill the window.  What does not fit opens or fills a later
window, so no window but a task's last few has room left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.bpe import encoder, slices, vocabulary_path
from cuadrante.session import scratch_path, ship_package

WINDOW = 2048
# Ends every document.
END = 1
# Tokens indexed at once, which bounds a task's memory.
SHARD_TOKENS = 2_000_000
# Terms of a seed that are looked up: those that weigh most.
QUERY_TERMS = 12
K1, B = 1.2, 0.75
PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encoded(df: DataFrame, path: str, folder: str) -> DataFrame:
    """``id`` and ``ids``, little-endian unsigned 32-bit numbers, of every text
    with the end mark.  Written once, since both later steps read them."""
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder(path).encode(part["text"])
                flat, at = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
                rows = [flat[a:b].tobytes() + END.to_bytes(4, "little") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(rows, pa.binary())], ["id", "ids"])

    df.mapInArrow(run, "id long, ids binary").write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def document_frequency(coded: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """In how many documents each of the vocabulary's ``size`` tokens occurs,
    and the mean length: one row for each token and no more."""
    ship_package(coded.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = np.zeros(size + 2, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.frombuffer(ids.as_buffer(), "<u4")
                places = np.arange(len(own))
                last[own] = places  # each token's last place in this document
                seen[own[last[own] == places]] += 1
                seen[size] += len(own)
                seen[size + 1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["token", "n"])

    counts = np.zeros(size + 2)
    for token, n in coded.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts[:size], counts[size] / max(1, counts[size + 1])


def by_matter(coded: DataFrame, weights: np.ndarray, mean: float) -> DataFrame:
    """The encoded documents in ranges of their two heaviest terms.  A term of
    very many documents is split by the second one, then by id."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heaviest = []
            for ids in batch["ids"]:
                own = np.frombuffer(ids.as_buffer(), "<u4")
                term, often = np.unique(own, return_counts=True)
                score = weights[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * len(own) / mean))
                best = term[np.argsort(-score, kind="stable")[:2]]
                heaviest.append((int(best[0]), int(best[-1])))
            first, second = (pa.array([h[k] for h in heaviest], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], first, second], ["id", "ids", "first", "second"])

    order = ["first", "second", "id"]
    dealt = coded.mapInArrow(run, "id long, ids binary, first long, second long").repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).select("id", "ids")


class Shard:
    """A BM25 index over some documents, which are used up piece by piece."""

    def __init__(self, docs: list[tuple[int | None, int, np.ndarray, int]], weights: np.ndarray, mean: float):
        # (id, start of what is left, what is left, tokens of the document)
        self.docs, n = docs, len(docs)
        self.used = np.zeros(n, bool)
        lengths = np.fromiter((len(d[2]) for d in docs), np.int64, n)
        size = len(weights)
        keys = np.sort(np.repeat(np.arange(n), lengths) * size + np.concatenate([d[2] for d in docs]))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        often = np.diff(np.append(first, len(keys)))
        doc, term = np.divmod(keys[first], size)
        score = weights[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[doc] / mean))
        best = np.lexsort((-score, doc))
        start = np.searchsorted(doc, np.arange(n + 1))
        self.query = [term[best[a:min(b, a + QUERY_TERMS)]] for a, b in zip(start[:-1].tolist(), start[1:].tolist())]
        order = np.argsort(term, kind="stable")
        self.doc, self.score, self.at = doc[order], score[order], np.searchsorted(term[order], np.arange(size + 1))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents, the most similar first."""
        runs = [slice(self.at[t], self.at[t + 1]) for t in self.query[seed]]
        total = np.bincount(np.concatenate([self.doc[r] for r in runs]), np.concatenate([self.score[r] for r in runs]), len(self.docs))
        total[self.used] = 0
        found = np.flatnonzero(total)
        yield from found[np.argsort(-total[found], kind="stable")].tolist()

    def windows(self, open_window: list, room: int) -> Iterator[list]:
        """Full windows as lists of (id, start, ids, tokens of the document);
        the last one may have room left.  Begins with an open window."""
        window, following = open_window, 0
        near: Iterator[int] = iter(())
        while True:
            doc = next((d for d in near if not self.used[d]), None)
            if doc is None:  # no neighbour is left: the next unused document
                while following < len(self.docs) and self.used[following]:
                    following += 1
                if following == len(self.docs):
                    break
                doc = following
                near = self.neighbours(doc)
            id, start, ids, total = self.docs[doc]
            window.append((id, start, ids[:room], total))
            self.used[doc] = len(ids) <= room
            if len(ids) > room:
                self.docs[doc] = (id, start + room, ids[room:], total)
            room -= len(window[-1][2])
            if not room:
                yield window
                # What is left of a cut document is the next seed.
                window, room = [], WINDOW
                near = iter(()) if self.used[doc] else self.beginning_with(doc)
        if window:
            yield window

    def beginning_with(self, doc: int) -> Iterator[int]:
        yield doc
        yield from self.neighbours(doc)


def powers(window: list) -> Iterator[list]:
    """A window with room left, cut into sequences of whole powers of two,
    which need no padding."""
    left = sum(len(w[2]) for w in window)
    while left:
        room = 1 << left.bit_length() - 1
        left, out = left - room, []
        while room:
            id, start, ids, total = window.pop(0)
            out.append((id, start, ids[:room], total))
            if len(ids) > room:
                window.insert(0, (id, start + room, ids[room:], total))
            room -= len(out[-1][2])
        yield out


def pack(df: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents: ``id``, ``start`` in the document's tokens,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    the ``ids`` themselves, little-endian unsigned 32-bit numbers.

    Each document is encoded whole and followed by the end mark; null and
    empty texts are the end mark alone.  Sequences hold 2048 tokens, or a
    smaller power of two at the end of a task's documents.  Further columns
    are left out; rows that repeat an id are documents of their own.
    """
    coded = encoded(df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), path, scratch_path(df.sparkSession, "encoded"))
    size = encoder(path).size
    seen, mean = document_frequency(coded, size)
    docs = max(seen[END], 1)
    weights = np.log1p((docs - seen + 0.5) / (seen + 0.5))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def rows(windows: list[list]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    out.append((doc, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                number += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], [c.split()[0] for c in PIECES.split(", ")])

        def shards() -> Iterator[list]:
            held, tokens = [], 0
            for batch in batches:
                for doc, ids in zip(batch["id"].to_pylist(), batch["ids"]):
                    own = np.frombuffer(ids.as_py(), "<u4").astype(np.int64)
                    held.append((doc, 0, own, len(own)))
                    tokens += len(own)
                    if tokens >= SHARD_TOKENS:
                        yield held
                        held, tokens = [], 0
            if held:
                yield held

        rest: list = []
        for held in shards():
            full: list = []
            for window in Shard(held, weights, mean).windows(rest, WINDOW - sum(len(w[2]) for w in rest)):
                full.append(window)
                if len(full) == 256:
                    rest = full.pop()
                    yield rows(full)
                    full = [rest]
            rest = full.pop() if full and sum(len(w[2]) for w in full[-1]) < WINDOW else []
            if full:
                yield rows(full)
        if rest:
            yield rows(list(powers(rest)))

    return by_matter(coded, weights, mean).mapInArrow(run, PIECES).withColumnRenamed("id", id)


def packed_pieces(spark, data_dir: str) -> DataFrame:
    """Pack all documents; one row per piece with its tokens' checksum."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
