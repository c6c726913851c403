"""Phrases whose words occur together far more often than chance has it.

Only phrases that can reach the support are counted exactly.  To find them, all
texts' phrases of one and two words are first added up by their hashes, in a table
of sums whose size goes by the number of words.  Longer phrases are then added up
in the same way, but only where all their word pairs came through: most places of
a text drop out here, so the sums stay apart however large the texts are.  A phrase
that comes through by an accident of hashing is counted too and falls at the support.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.llm.bpe import slices
from cuadrante.operators.ranking import top_k_per_group
from cuadrante.session import cut_lineage, ship_package

# Text mined at once is this much or up to twice as much.
SHARD_BYTES = 16 << 20
# A task mines one shard after another, up to this much text.  It adds up their
# counts before it hands them on, as long as it has fewer phrases than this.
TASK_BYTES, HELD_PHRASES = 1 << 30, 1_500_000
# Rows that a task hands on at once.
ROWS = 100_000
# A sum by hash for so many words, and the fewest and most sums: a task holds all of
# them, at one byte each.  They are told apart well up to some ten billion words;
# beyond that, more phrases are counted than need be.
WORDS_PER_SUM, FEWEST_SUMS, MOST_SUMS = 16, 1 << 16, 1 << 27
# How many sums one row holds.
SUMS_IN_ROW = 1 << 14

# What each byte becomes: letters A-Z lose their case, a tab parts words like a
# space, and .,;:!? and the bytes 10 to 13 part pieces like a line feed.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[9] = 32
BYTES[list(b".,;:!?\n\x0b\x0c\r")] = 10


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The ``text`` of every ``lang`` in runs of rows with one to two times
    SHARD_BYTES; only a task with less text than that has a smaller one."""
    held: list[tuple[int, pa.RecordBatch]] = []

    def by_language(parts: list[tuple[int, pa.RecordBatch]]) -> Iterator[tuple[str, pa.Array]]:
        table = pa.Table.from_batches([part for _, part in parts]).combine_chunks()
        for lang in pc.unique(table["lang"]).to_pylist():
            yield lang, table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()

    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES // 4):
            held.append((pc.sum(pc.binary_length(part.column("text"))).as_py() or 0, part))
            if sum(size for size, _ in held) >= 2 * SHARD_BYTES:
                full = int(np.searchsorted(np.cumsum([size for size, _ in held]), SHARD_BYTES)) + 1
                yield from by_language(held[:full])
                held = held[full:]
    if held:
        yield from by_language(held)


def borders_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, one text after another, and where words start and end."""
    texts = pc.binary_join_element_wise(texts, "", "\n")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = BYTES[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]]
    change = np.flatnonzero(np.diff((data != 32) & (data != 10), prepend=False))
    return data, change[::2], change[1::2]


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in order, and whether each begins a piece."""
    data, starts, ends = borders_of(texts)
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    sizes = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    letters = data[(data != 32) & (data != 10)]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(sizes), pa.py_buffer(letters))
    return words.dictionary_encode(), np.diff(piece, prepend=-1) != 0


def grow(word: np.ndarray, fresh: np.ndarray, longest: int, keep: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, one place and the number of occurrences of the phrases
    that ``keep(length, places, counts)`` accepts; words are numbered from 0.  A phrase is only looked at
    where the two phrases that are one word shorter were accepted."""
    at = np.arange(len(word), dtype=np.int32)
    for length in range(1, longest + 1):
        if not len(at):
            return
        if length == 1:
            phrase, count = word, np.bincount(word)
        else:
            _, phrase, count = np.unique(key, return_inverse=True, return_counts=True)
        place = np.empty(len(count), np.int32)
        place[phrase] = at
        good = keep(length, place, count)
        yield length, place[good], count[good]
        number = np.cumsum(good, dtype=np.int32) - 1
        name = np.full(len(word) + 1, -1, np.int32)
        name[at] = np.where(good, number, -1)[phrase]
        both = (name[:-1] >= 0) & (name[1:] >= 0)
        if length == 1:
            both[:-1] &= ~fresh[1:]
        at = np.flatnonzero(both).astype(np.int32)
        key = name[at].astype(np.int64) * (int(good.sum()) + 1) + name[at + 1]


def parts(table: pa.Table) -> list[pa.RecordBatch]:
    return table.to_batches(max_chunksize=ROWS)


def add_up(new: list[pa.Table], added: pa.Table | None) -> pa.Table:
    sums = pa.concat_tables([*new, added] if added else new).group_by(["lang", "phrase", "words"]).aggregate([("f", "sum")])
    return sums.rename_columns(["lang", "phrase", "words", "f"])


def hashes(dictionary: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of every word, the same in every shard."""
    _, offsets, data = dictionary.buffers()
    borders = np.frombuffer(offsets, np.int32)[dictionary.offset:dictionary.offset + len(dictionary) + 1].astype(np.int64)
    data, sizes = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]].astype(np.uint64), np.diff(borders)
    powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    inside = np.arange(len(data)) - np.repeat(borders[:-1] - borders[0], sizes)
    return np.add.reduceat((data + np.uint64(1)) * powers[inside], borders[:-1] - borders[0])


def number_of_sums(words: int) -> int:
    return min(MOST_SUMS, max(FEWEST_SUMS, 1 << (words // WORDS_PER_SUM).bit_length()))


def hash_of(lang: str, word_hash: np.ndarray, places: np.ndarray, length: int, sums: int) -> np.ndarray:
    """The place among ``sums`` of the phrase of ``length`` words at each place."""
    mixed = np.full(len(places), int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"), np.uint64)
    for k in range(length):
        mixed = (mixed ^ word_hash[places + k]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(sums)).astype(np.int64)


def known(bits: np.ndarray, lang: str, word_hash: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether the phrases' sums have their bit set."""
    bit = hash_of(lang, word_hash, places, length, 8 * len(bits))
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def reaching(docs: DataFrame, support: int, shortest: int, longest: int, bits: np.ndarray) -> np.ndarray:
    """``bits`` and those of all sums of phrases of ``shortest`` to ``longest``
    words that reach the support.  Of shorter phrases, ``bits`` has them already."""
    shared, size, kind = docs.sparkSession.sparkContext.broadcast(bits), 8 * len(bits), np.min_scalar_type(support)

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, kind)
        for lang, texts in shards(batches):
            words, fresh = words_of(texts)
            if len(words):
                word_hash = hashes(words.dictionary)[words.indices.to_numpy()]

                def keep(length: int, places: np.ndarray, count: np.ndarray) -> np.ndarray:
                    return known(shared.value, lang, word_hash, places, length) if length < shortest else count > 0

                for length, places, found in grow(words.indices.to_numpy(), fresh, longest, keep):
                    if length >= shortest and len(places):
                        code = hash_of(lang, word_hash, places, length, size)
                        order = np.argsort(code)
                        code, start = np.unique(code[order], return_index=True)
                        sums[code] = np.minimum(sums[code] + np.add.reduceat(found[order], start), support)
        rows = sums.reshape(-1, SUMS_IN_ROW)
        for at in range(0, len(rows), 1024):
            some = at + np.flatnonzero(rows[at:at + 1024].any(1))
            yield from parts(pa.table({"row": some, "sums": pa.array([rows[i].tobytes() for i in some], pa.binary())}))

    def reach(key: tuple, table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, kind).astype(np.int64) for x in table["sums"].to_pylist())
        return pa.table({"row": table["row"][:1], "bits": [np.packbits(sums >= support, bitorder="little").tobytes()]})

    found = bits.copy().reshape(-1, SUMS_IN_ROW // 8)
    for row, some in docs.mapInArrow(mine, "row long, sums binary").groupBy("row").applyInArrow(reach, "row long, bits binary").collect():
        found[row] |= np.frombuffer(some, np.uint8)
    shared.unpersist()
    return found.ravel()


def frequent(docs: DataFrame, support: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``f`` of all phrases of up to ``longest`` words with at
    least ``support`` occurrences in a language, and the languages' words ``n``.

    ``docs`` has ``text`` and ``lang``, neither null.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in shards(batches):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "n": [len(borders_of(texts)[1])], "size": [pc.sum(pc.binary_length(texts)).as_py()]})

    docs = docs.select("lang", "text")
    totals = cut_lineage(docs.mapInArrow(measure, "lang string, n long, size long").groupBy("lang").agg(F.sum("n").alias("n"), F.sum("size").alias("size")).filter("n > 0"))
    words, size = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Few tasks add up the counts of many shards.
    docs = docs.coalesce(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1))

    bits = np.zeros(number_of_sums(words) // 8, np.uint8)
    for shortest, most in ((1, min(2, longest)), (3, longest)):
        if shortest <= most:
            bits = reaching(docs, support, shortest, most, bits)
    union = spark.sparkContext.broadcast(bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added, new = None, []
        for lang, texts in shards(batches):
            words, fresh = words_of(texts)
            if len(words):
                index, names = words.indices.to_numpy(), words.dictionary
                word_hash = hashes(names)[index]
                for length, places, found in grow(index, fresh, longest, lambda length, places, _: known(union.value, lang, word_hash, places, length)):
                    phrase = pc.binary_join_element_wise(*[names.take(pa.array(index[places + k])) for k in range(length)], " ")
                    new.append(pa.table({"lang": pa.repeat(lang, len(places)), "phrase": phrase, "words": np.full(len(places), length, np.int32), "f": found}))
                    if sum(map(len, new)) >= HELD_PHRASES:
                        added, new = add_up(new, added), []
                        if len(added) >= HELD_PHRASES:
                            yield from parts(added)
                            added = None
        if new or added:
            yield from parts(add_up(new, added))

    counts = docs.mapInArrow(count, "lang string, phrase string, words int, f long").groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return cut_lineage(counts.filter(F.col("f") >= support)), totals.select("lang", "n")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, most: int = 2000, inside: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words.

    Texts are compared without the case of A-Z.  Words end at spaces and tabs,
    and no phrase spans a punctuation mark ``.,;:!?``, a line's end or two
    texts.  A phrase with ``a`` occurrences is cut in two at each word, and
    ``score`` is the least of floor(1000 * a * n / (l * r)) over the cuts,
    where ``l`` and ``r`` are the parts' occurrences and ``n`` is the number of
    words in the language; ties go to the shortest first part.  Phrases are
    left out if a longer one holds them and has ``inside`` percent of their
    occurrences.  Equal scores are ranked by ``a``, then by the phrase's bytes.

    Null texts count as empty and a null language as ``und``; an empty table
    gives an empty result.  Repeated rows count each time.  Other columns of
    ``docs`` are not read.
    """
    docs = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counted, totals = frequent(docs, support, longest)
    phrases = counted.filter("words > 1").withColumn("w", F.split("phrase", " "))

    spans = "transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' ')))"
    held = phrases.filter("words > 2").select("lang", F.explode(F.array_distinct(F.flatten(F.expr(spans)))).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("outer"))
    cuts = (phrases.join(held, ["lang", "phrase"], "left").filter(f"outer is null or 100 * outer < {inside} * f")
            .select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .selectExpr("lang", "phrase", "a", "k", "array_join(slice(w, 1, k), ' ') as first", "array_join(slice(w, k + 1, size(w)), ' ') as rest"))
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    return top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], most, "rank")


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    found = collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
