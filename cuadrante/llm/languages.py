"""Language identification by cross-parsing.

A sample of each language becomes a suffix automaton, which follows a text for
as long as the sample holds what was read.  A text is parsed from left to right
into the longest such phrases.  The language that needs the fewest, normalised
by the sizes of text and sample, is the text's own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadrante.llm.bpe import slices
from cuadrante.operators.ranking import top_k_per_group
from cuadrante.session import ship_package

# A language is learned from up to 200 excerpts of 200 characters, fewer if
# there are over 6 languages.  All samples have 240,000 bytes at most, and their
# automata take 100 MB for Latin letters, 300 MB for a mixture of scripts.
EXCERPTS, EXCERPT_CHARS, ALL_EXCERPTS, MOST_LANGUAGES = 200, 200, 1200, 120
UNKNOWN = "und"
# Text parsed at once, and the bytes of a text that are parsed in a row.
SLICE_BYTES, SEGMENT = 8 << 20, 512


def letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for whatever is no letter."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), "[^\\pL\\pM]+", " ")


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the texts' borders among them."""
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """For every state its next states by byte; from the first state, exactly
    the byte strings that occur in ``sample`` can be followed."""
    edges, link, length, last = [{}], [-1], [0], 0
    for byte in sample:
        new, state = len(edges), last
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new
            state = link[state]
        if state >= 0:
            old = edges[state][byte]
            if length[old] == length[state] + 1:
                link[new] = old
            else:
                copy = len(edges)
                edges.append(dict(edges[old]))
                link.append(link[old])
                length.append(length[state] + 1)
                while state >= 0 and edges[state].get(byte) == old:
                    edges[state][byte] = copy
                    state = link[state]
                link[old] = link[new] = copy
        last = new
    return edges


class Parser:
    """The automata of all languages in one table of next states."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        self.symbol = np.full(256, len(used), np.int32)  # bytes that no sample has lead nowhere
        self.symbol[used] = np.arange(len(used))
        width, rows, self.root = len(used) + 1, [np.zeros((1, len(used) + 1), np.int32)], []
        for name in self.names:
            edges, start = suffix_automaton(samples[name]), sum(map(len, rows))
            states = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
            table = np.zeros((len(edges), width), np.int32)
            table[states, self.symbol[[b for e in edges for b in e]]] = [(start + to) * width for e in edges for to in e.values()]
            rows.append(table)
            self.root.append(start * width)
        self.next = np.concatenate(rows).ravel()  # a state is its row's first place; 0 is none
        self.weight = np.log2([max(2, len(samples[n])) for n in self.names])

    def phrases(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """How many phrases of each language make up each text.  Long texts
        are parsed in segments side by side."""
        sizes = np.diff(borders)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        start = borders[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        size = np.minimum(SEGMENT, borders[owner + 1] - start)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        symbols, root = self.symbol[data], np.array(self.root, np.int32)[:, None]
        state = np.repeat(root, len(owner), 1)
        count = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(1, SEGMENT + 1), side="right")
        for step in range(int(size[0]) if len(size) else 0):
            n = active[step]
            read = symbols[start[:n] + step]
            now, done = state[:, :n], count[:, :n]
            to = self.next[now + read]
            ends = to == 0
            # The phrase ends before this byte, which begins the next one; a
            # byte that the sample lacks is a phrase of its own.
            done += ends & (now != root)
            again = self.next[root + read]
            done += ends & (again == 0)
            state[:, :n] = np.where(ends, np.where(again == 0, root, again), to)
        count += state != root
        return np.stack([np.bincount(owner, c, len(sizes)) for c in count], 1)

    def judge(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Each text's language and how far it is ahead of the next one."""
        plain = letters(texts)
        known = pc.match_substring_regex(plain, "\\pL").to_numpy(zero_copy_only=False)
        if not self.names:
            return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))
        cost = self.phrases(*raw(plain)) * self.weight
        best = cost.argmin(1)
        least = np.partition(cost, 1, 1) if len(self.names) > 1 else np.column_stack((cost, np.full(len(cost), np.inf)))
        score = np.where(known, 1 - least[:, 0] / np.maximum(least[:, 1], 1e-9), 0)
        return pa.array([*self.names, UNKNOWN]).take(pa.array(np.where(known, best, len(self.names)))), np.clip(score, 0, 1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Parser:
    """Automata of the languages named in ``lang``, from a bounded sample.

    Rows lacking text or language teach nothing, and a repeated text does so
    once.  Of over 120 languages, those with most texts are learned.
    """
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    if not sizes:
        return Parser({})
    each = max(10, min(EXCERPTS, ALL_EXCERPTS // len(sizes)))
    # A hash of the text draws some times the excerpts needed, for copies fall out.
    share = labelled.sparkSession.createDataFrame([(r["lang"], min(1.0, 20 * each / r["n"])) for r in sizes], "lang string, share double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    drawn = (rows.withColumn("draw", draw).join(F.broadcast(share), "lang").filter(F.col("draw") < F.col("share") * (1 << 30))
             .select("lang", "draw", F.substring("text", F.lit(1) + F.pmod("draw", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
             .distinct())
    samples: dict[str, list[str]] = {}
    for r in top_k_per_group(drawn, ["lang"], [F.col("draw"), F.col("excerpt")], each).orderBy("lang", "draw", "excerpt").collect():
        samples.setdefault(r["lang"], []).append(r["excerpt"])
    return Parser({name: " ".join(letters(pa.array(own)).to_pylist()).encode()[:each * EXCERPT_CHARS] for name, own in samples.items()})


def identify(docs: DataFrame, parser: Parser, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language of every whole text, and ``score``, by
    what share fewer phrases it needs than the second best language (0 to 1).

    Texts without letters, null ones included, get ``und`` and 0.  Equally good
    languages are a tie, which the first name wins with a score of 0.  Columns
    that have the new names are replaced; all others pass unchanged.
    """
    names = ("lang_pred", "score")
    schema = T.StructType([f for f in docs.schema.fields if f.name not in names] + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = shared.value.judge(part.column(text))
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in schema.names[:-2]], found[0], pa.array(found[1], pa.float64())], schema.names)

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, dealt by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parser = learn(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), parser).select("doc_id", "held_out", "lang_pred", "score")
