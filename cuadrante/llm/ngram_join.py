"""Exact Jaccard self-join of documents on their word shingles.

Two sets with a high Jaccard similarity differ in few shingles.  A
hash deals the universe of shingles to more segments than that, so similar
sets agree on whole segments.  The number of segments follows from the band of
sizes that a set is in.  Of its segments, a set indexes only one more than its
possible differences, and the most telling first: those that hold the most
shingles, which others share by chance the least.  Sets that can differ in a
single shingle are indexed whole and with each one shingle left out instead.
All pairs found in this way are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.llm.bpe import slices
from cuadrante.llm.components import connected
from cuadrante.llm.text import split_words
from cuadrante.operators.joins import bounded_broadcast
from cuadrante.session import cut_lineage, ship_package

SHINGLE_WORDS = 4
# Similarity as a fraction of whole numbers: 85 of 100, unless told otherwise.
SIMILAR, OF = 85, 100
# Hash values by which shingles are counted.
BUCKETS = 2 ** 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the texts' borders among them.
    Words stand between ASCII white space; A-Z count as a-z."""
    words, borders = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    own = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy()], borders


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct shingles.  Fewer words are
    one shingle; a text without words has none."""
    words, borders = word_hashes(texts)
    run = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        run = mix(run * ODD + words[k:k + len(run)])
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if end - start >= size:
            yield np.unique(run[start:end - size + 1])
        elif end > start:
            yield np.frombuffer(xxhash.xxh64_digest(words[start:end].tobytes()), np.uint64)
        else:
            yield words[:0]


def differences(n: int, similar: int = SIMILAR) -> int:
    """In how many shingles a set of ``n`` can differ from a similar one."""
    return (OF - similar) * n // similar


def least_different(similar: int = SIMILAR) -> int:
    """The smallest size of a set that can differ from a similar one."""
    return -(-similar // (OF - similar))


def band(n: int, similar: int = SIMILAR) -> int:
    """Bands of sizes, each twice as wide as the one before: 6-11, 12-23,
    24-47, ... at 0.85.  Below them, similar is equal."""
    return (n // least_different(similar)).bit_length()


def index_keys(own: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """The keys under which a set meets all similar sets."""
    n, keys = len(own), []
    for b in sorted({band(n, similar), band(OF * n // similar, similar)} - {0}):
        most = differences(least_different(similar) * 2 ** b - 1, similar)
        if most == 1:  # one difference at most: the sum of all shingles, and less one
            total = own.sum(dtype=np.uint64)
            keys.append(mix(np.append(total - own, total) + np.uint64(1)))
            continue
        segments, seed = most + 5 + most // 16, 0
        while True:
            salt = mix(np.array([(b << 40) + (seed << 48) + 1], np.uint64))
            at = (mix(own ^ salt) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(at, kind="stable")
            count = np.bincount(at, minlength=segments)
            held = np.flatnonzero(count)
            sums = np.add.reduceat(mix(own + ~salt)[order], (np.cumsum(count) - count)[held])
            found = mix(sums + held.astype(np.uint64) * ODD + salt)
            keys.append(found[np.lexsort((found, -count[held]))[:differences(n, similar) + 1]])
            # Segments empty in both sets prove nothing.  Where they could be
            # all that two sets agree on, the shingles are dealt once more.
            if len(held) > differences(n, similar):
                break
            seed += 1
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def _entries(df: DataFrame, words: int, similar: int) -> DataFrame:
    """For every document its set's size and hash; for the first one with a
    set in a task, also the index keys."""
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, sets, keys = [], [], []
                for own in shingle_sets(part["text"], words):
                    digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    sizes.append(len(own))
                    sets.append(digest)
                    keys.append(index_keys(own, similar) if digest not in seen else None)
                    seen.add(digest)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["id", "n", "set", "keys"])

    return df.mapInArrow(run, "id long, n long, set binary, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, similar: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts' sets are similar."""
    ship_package(pairs.sparkSession)
    # Only texts of some pair are shuffled.
    needed = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = texts.join(bounded_broadcast(needed), "id", "left_semi")
    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                keep = []
                for x, y in zip(shingle_sets(part["text_a"], words), shingle_sets(part["text_b"], words)):
                    common = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                    keep.append(OF * common >= similar * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many sets hold the shingles of each of ``BUCKETS`` hash values."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                held = np.concatenate([*shingle_sets(part["text"], words), np.empty(0, np.uint64)])
                total += np.bincount((held % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "sets"])

    found = texts.mapInArrow(run, "bucket long, sets long").groupBy("bucket").agg(F.sum("sets").alias("sets")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["sets"].to_numpy()
    return counts


def _rare_pairs(texts: DataFrame, placed: DataFrame, words: int, similar: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``placed`` documents of different components, among
    them all similar ones.

    Here every shingle is a segment of its own, and the rarest are indexed.
    Similar sets share one so early in this order that enough shingles follow
    it in both; large groups of texts just below the threshold, which share
    only frequent shingles, don't meet.
    """
    texts = texts.join(bounded_broadcast(placed.select("id")), "id", "left_semi")
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part["text"], words))
                sizes = np.array([len(own) for own in sets], np.int64)
                taken = (OF - similar) * sizes // OF + 1
                rare = [own[np.lexsort((own, counts.value[(own % np.uint64(BUCKETS)).astype(np.int64)]))[:k]] for own, k in zip(sets, taken)]
                follow = [np.arange(n, n - k, -1) for n, k in zip(sizes, taken)]
                columns = [part["id"].take(pa.array(np.repeat(np.arange(len(sets)), taken))), pa.array(np.repeat(sizes, taken), pa.int32()), pa.array(np.concatenate(follow), pa.int32()), pa.array(np.concatenate(rare).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "follow", "shingle"])

    rare = texts.mapInArrow(run, "id long, n int, follow int, shingle long").join(bounded_broadcast(placed), "id")
    x, y = rare.alias("x"), rare.alias("y")
    enough = (OF + similar) * F.least("x.follow", "y.follow") >= similar * (F.col("x.n") + F.col("y.n"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document: the size
    of its set, and the smallest id that links reach.

    Documents link when their sets' Jaccard similarity is at least ``similar``
    hundredths; shingles have ``words`` words.  Null and empty texts have an
    empty set and link with nothing.  Ids are whole numbers; rows that repeat
    an id are one document in the groups.
    """
    texts = df.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    entries = cut_lineage(_entries(texts, words, similar))
    docs = entries.select("id", "n", "set")
    equal = docs.filter("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    same = docs.filter("n > 0").join(equal, "set").filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    # Within a key, every set meets the first one.
    keyed = entries.filter(F.size("keys") > 0).select("id", F.col("n").cast("int").alias("n"), F.explode("keys").alias("key"))
    ordered = Window.partitionBy("key").orderBy("id")
    met = keyed.select("key", "id", "n", F.first("id").over(ordered).alias("b"), F.first("n").over(ordered).alias("m"), F.lead("id").over(ordered).alias("after"))
    shared = cut_lineage(met.filter("id > b or after is not null"))
    close = lambda a, b: OF * F.least(a, b) >= similar * F.greatest(a, b)
    different = lambda df: df.filter(close(F.col("n"), F.col("m")) & (F.col("id") > F.col("b"))).select(F.col("id").alias("a"), "b").distinct()
    pairs = cut_lineage(different(shared))
    links = cut_lineage(_verified(pairs, texts, words, similar).unionByName(same))
    groups = connected(links)

    # Then those without a common group yet meet the one before them, so that
    # copies whose first one was no copy still find together in few steps.
    before = lambda c: F.lag(c).over(ordered)
    chain = shared.select("key", "id", "n").join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    chain = chain.select("id", "n", "component", before("id").alias("b"), before("n").alias("m"), before("component").alias("other")).filter("component <> other")
    chain = cut_lineage(different(chain).join(pairs, ["a", "b"], "left_anti"))
    pairs = pairs.unionByName(chain)
    found = cut_lineage(_verified(chain, texts, words, similar))
    if not found.isEmpty():
        links = links.unionByName(found)
        groups = connected(links)

    # Sets that share a key but no group yet are matched by their rarest shingles.
    placed = shared.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("key")
    left = placed.join(split, "key", "left_semi").select("id", "component").distinct()
    # One copy of each set will do, among those that have keys.
    left = left.join(docs, "id").groupBy("set").agg(F.min(F.struct("id", "component")).alias("kept")).select("kept.*").distinct()
    rest = cut_lineage(_rare_pairs(texts, cut_lineage(left), words, similar).join(pairs, ["a", "b"], "left_anti"))
    more = cut_lineage(_verified(rest, texts, words, similar))
    if not more.isEmpty():
        groups = connected(links.unionByName(more))
    return docs.join(groups, "id", "left").select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """The same columns with one document of each group: that of the smallest
    id.  Rows with a null id stay."""
    extra = similar_groups(df.filter(F.col(id).isNotNull()), id, text, words, similar).filter(F.col(id) != F.col("component_id")).select(id)
    return df.join(bounded_broadcast(cut_lineage(extra)), id, "left_anti").select(df.columns)


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """The group of similar texts that each document is in."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
