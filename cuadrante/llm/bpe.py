"""Byte-pair encoding and decoding with a public vocabulary file.

Most words of a corpus are encoded without running a single merge.  For every
distinct word a greedy longest match proposes tokens.  A token sequence is the
byte-pair encoding of its word exactly when each token and each adjacent pair
of tokens encodes to itself, so one vectorised lookup over all adjacent pairs
accepts nearly all proposals.  Only words with a failing pair are merged
step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadrante.llm.text import split_words
from cuadrante.session import ship_package

VOCABULARY = "word_bpe_49k.json"
# Text encoded at once, in bytes, and what a worker remembers between batches:
# words, each taken for its letters and 250 bytes more, and token pairs.  Both
# are emptied when full, which costs time but never changes a result.
SLICE_BYTES = 4_000_000
REMEMBERED_BYTES, REMEMBERED_PAIRS = 64_000_000, 300_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each wanted value's place in the sorted ``keys``, or -1."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Runs:
    """Runs of token ids, numbered from 0, in one growing array."""

    def __init__(self) -> None:
        self.ids, self.starts, self.sizes, self.n, self.filled = np.empty(1 << 16, np.int32), np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64), 0, 0

    def append(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        while self.filled + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        while self.n + len(sizes) > len(self.sizes):
            self.starts, self.sizes = (np.resize(x, 2 * len(x)) for x in (self.starts, self.sizes))
        new = slice(self.n, self.n + len(sizes))
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.sizes[new], self.starts[new] = sizes, self.filled + np.cumsum(sizes) - sizes
        self.n, self.filled = self.n + len(sizes), self.filled + len(ids)

    def take(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered runs, one after another, and their sizes."""
        sizes = self.sizes[runs]
        return self.ids[ragged(self.starts[runs], sizes)], sizes


class WordEncoder:
    """Encodes text with a vocabulary whose tokens mark word ends."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = regex.compile(pattern).findall
        # Letter and digit classes of Latin script are the same in every
        # edition of Unicode; other words are split by the library itself.
        self.beyond_latin = regex.compile("[^\\x00-\u024f]").search
        self.has_space = regex.compile(r"\s|[\x1c-\x1f]").search
        self.end = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        names = [""] * self.size
        for table in (vocab, self.special):
            for token, i in table.items():
                names[i] = token
        self.names = pa.array(names, pa.string())

        # The vocabulary writes each byte as one letter.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.byte_of = {c: b for b, c in letters.items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + self.end] for b in range(256)], np.int64)

        merged = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            merged[vocab[a] * self.size + vocab[b]] = (rank, vocab[a + b])
        self.merge_keys = np.array(sorted(merged), np.int64)
        self.merge_rank, self.merge_to = np.array([merged[k] for k in self.merge_keys.tolist()], np.int64).T
        self.merged = merged
        self.grow_trie({t: i for t, i in vocab.items()})
        self.pairs: dict[int, bool] = {}  # by left * (size + 1) + right: encodes to itself
        self.words: dict[str, int] = {}
        self.held = 0  # bytes that the words take
        self.runs = Runs()

    def grow_trie(self, vocab: dict[str, int]) -> None:
        """Edges between the vocabulary's prefixes; for each prefix, the token
        that it is inside a word and the one that it is at a word's end."""
        edges: dict[int, int] = {}
        inner, last, self.spelled = [-1], [-1], {}
        for name, token in vocab.items():
            ends = name.endswith(self.end) and name != self.end
            data, node = bytes(self.byte_of[c] for c in (name.removesuffix(self.end) if ends else name)), 0
            for b in data:
                node = edges.setdefault(node << 8 | b, len(inner))
                if node == len(inner):
                    inner.append(-1)
                    last.append(-1)
            (last if ends else inner)[node] = token
            self.spelled[token] = (data, ends)
        self.edge_keys = np.array(sorted(edges), np.int64)
        self.edge_to = np.array([edges[k] for k in self.edge_keys.tolist()], np.int64)
        self.node_inner, self.node_last = np.array(inner), np.array(last)

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match of many words at once: (word, token) in order."""
        word, at, stop = np.arange(len(starts)), starts.copy(), ends
        node, token, back = np.zeros_like(at), np.full_like(at, -1), at.copy()
        out = []
        while len(word):
            inside = at < stop
            edge = np.where(inside, lookup(self.edge_keys, node << 8 | data[np.minimum(at, len(data) - 1)]), -1)
            go = edge >= 0
            over = ~inside & (self.node_last[node] >= 0)
            emit = ~go
            out.append((word[emit], np.where(over, self.node_last[node], token)[emit]))
            node = np.where(go, self.edge_to[edge], 0)
            at = np.where(go, at + 1, back)
            found = go & (self.node_inner[node] >= 0) & (at < stop)
            token, back = np.where(found, self.node_inner[node], token), np.where(found, at, back)
            if over.any():
                word, at, stop, node, token, back = (x[~over] for x in (word, at, stop, node, token, back))
        words, tokens = (np.concatenate(x) for x in zip(*out))
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def merge_one(self, ids: list[int]) -> list[int]:
        """Exact merging: always the pair of the lowest rank, leftmost first."""
        ids, n, size, merged = list(ids), len(ids), self.size, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(merged[p][0], i, p) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (p := a * size + b) in merged]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or ids[i] < 0 or ids[i] * size + ids[j] != pair:
                continue
            ids[i], ids[j], after[i] = merged[pair][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < n and (p := ids[a] * size + ids[b]) in merged:
                    heapq.heappush(heap, (merged[p][0], a, p))
        return [x for x in ids if x >= 0]

    def merge_many(self, ids: np.ndarray) -> np.ndarray:
        """The same for many short words, one merge of each word at a time.
        A row holds a word's symbols, then -1."""
        never, (n, width) = len(self.merge_keys), ids.shape
        column, out = np.arange(width), np.full_like(ids, -1)
        ranks = np.append(self.merge_rank, never)
        rule = np.full(ids.shape, -1)
        rule[:, :-1] = np.where(ids[:, 1:] >= 0, lookup(self.merge_keys, ids[:, :-1] * self.size + ids[:, 1:]), -1)
        rows = np.arange(n)
        while len(rows):
            rank = ranks[rule]
            at = rank.argmin(1)
            all_rows = np.arange(len(rows))
            over = rank[all_rows, at] == never
            if over.any():
                out[rows[over]] = ids[over]
                rows, ids, rule, at = rows[~over], ids[~over], rule[~over], at[~over]
                all_rows = np.arange(len(rows))
                if not len(rows):
                    break
            new = self.merge_to[rule[all_rows, at]]
            for x in (ids, rule):  # close the gap right of the merged pair
                x[:, :-1] = np.where(column[:-1] > at[:, None], x[:, 1:], x[:, :-1])
                x[:, -1] = -1
            ids[all_rows, at] = new
            for left in (at - 1, at):
                right = np.minimum(left + 1, width - 1)
                a, b = ids[all_rows, left], ids[all_rows, right]
                valid = (left >= 0) & (right > left) & (b >= 0)
                found = np.where(valid, lookup(self.merge_keys, a * self.size + b), -1)
                rule[all_rows[left >= 0], left[left >= 0]] = found[left >= 0]
        return out

    def compatible(self, key: int) -> bool:
        """Whether a token (left of it none: ``size``) or a pair encodes to itself."""
        if key not in self.pairs:
            left, right = divmod(key, self.size + 1)
            want = [right] if left == self.size else [left, right]
            symbols = []
            for data, ends in (self.spelled[t] for t in want):
                symbols += [int(self.inner[b]) for b in data]
                if ends:
                    symbols[-1] = int(self.last[data[-1]])
            self.pairs[key] = self.merge_one(symbols) == want
        return self.pairs[key]

    def encode_pieces(self, pieces: list[bytes]) -> Runs:
        """Token ids of each piece: a word, a digit or a run of signs."""
        runs = Runs()
        if not pieces:
            return runs
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(length)
        starts = ends - length
        word, token = self.propose(data, starts, ends)
        first = np.concatenate(([True], word[1:] != word[:-1]))
        pair = np.where(first, self.size, np.concatenate(([0], token[:-1]))) * (self.size + 1) + token
        keys, where = np.unique(pair, return_inverse=True)
        good = np.fromiter(map(self.compatible, keys.tolist()), bool, len(keys))
        failing = np.zeros(len(pieces), bool)
        failing[word[~good[where]]] = True
        kept = ~failing[word]
        words, tokens = [word[kept]], [token[kept]]
        for low, high in ((0, 8), (8, 12), (12, 20), (20, 40)):
            some = np.flatnonzero(failing & (length > low) & (length <= high))
            for part in np.array_split(some, len(some) // 20_000 + 1):
                if len(part):
                    column = starts[part][:, None] + np.arange(high)
                    inside = column < ends[part][:, None]
                    symbols = np.where(inside, self.inner[data[np.where(inside, column, 0)]], -1)
                    symbols[np.arange(len(part)), length[part] - 1] = self.last[data[ends[part] - 1]]
                    merged = self.merge_many(symbols)
                    words.append(np.repeat(part, (merged >= 0).sum(1)))
                    tokens.append(merged[merged >= 0])
        for i in np.flatnonzero(failing & (length > 40)).tolist():
            own = data[starts[i]:ends[i]]
            ids = self.merge_one([*self.inner[own[:-1]].tolist(), int(self.last[own[-1]])])
            words.append(np.full(len(ids), i))
            tokens.append(np.array(ids))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        runs.append(tokens[order], np.bincount(words, minlength=len(pieces)))
        return runs

    def cut(self, words: list[str]) -> list[list[bytes | int]]:
        """Each word's pieces in UTF-8; special tokens in it become ids."""
        odd = {i for i, w in enumerate(words) if "<|" in w or self.has_space(w)} if self.has_space("".join(words)) or any("<|" in w for w in words) else set()
        joined = self.normalize(" ".join(w for i, w in enumerate(words) if i not in odd) if odd else " ".join(words))
        simple, plain = iter(joined.split(" ")), not self.beyond_latin(joined)
        out = []
        for i, word in enumerate(words):
            if i in odd:
                own: list[bytes | int] = []
                for text in self.around_special(word):
                    own += [text] if isinstance(text, int) else self.cut_by_library(self.normalize(text))
                out.append(own)
            else:
                text = next(simple)
                out.append([p.encode() for p in self.find(text)] if plain or not self.beyond_latin(text) else self.cut_by_library(text))
        return out

    def cut_by_library(self, text: str) -> list[bytes]:
        return [bytes(self.byte_of[c] for c in piece) for piece, _ in self.split(text)] if text else []

    def around_special(self, word: str) -> Iterator[str | int]:
        """The word cut at the strings of special tokens, which become ids."""
        while True:
            at = [(i, -len(s), s) for s in self.special if (i := word.find(s)) >= 0]
            if not at:
                yield word
                return
            i, _, s = min(at)
            yield word[:i]
            yield self.special[s]
            word = word[i + len(s):]

    def number(self, words: list[str]) -> np.ndarray:
        """The run of token ids of each run of text without white space."""
        if self.held > REMEMBERED_BYTES:
            self.words, self.runs, self.held = {}, Runs(), 0
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs = {}
        new = [w for w in words if w not in self.words]
        self.held += sum(map(len, new)) + 250 * len(new)
        if new:
            parts = self.cut(new)
            place: dict[bytes | int, int] = {}
            use = np.fromiter((place.setdefault(p, len(place)) for own in parts for p in own), np.int64)
            texts = [p for p in place if isinstance(p, bytes)]
            runs, at = self.encode_pieces(texts), np.empty(len(place), np.int64)
            at[[place[p] for p in texts]] = np.arange(len(texts))
            for n, special in enumerate(p for p in place if isinstance(p, int)):
                at[place[special]] = len(texts) + n
                runs.append(np.array([special]), np.array([1]))
            ids, sizes = runs.take(at[use]) if len(use) else (np.empty(0), np.empty(0, np.int64))
            owner = np.repeat(np.arange(len(new)), np.fromiter(map(len, parts), np.int64, len(parts)))
            self.words.update(zip(new, range(self.runs.n, self.runs.n + len(new))))
            self.runs.append(ids, np.bincount(owner, sizes, len(new)).astype(np.int64))
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    # -- columns ------------------------------------------------------------

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; a null text counts as empty."""
        words, texts_at = split_words(texts)
        coded = words.dictionary_encode()
        run = self.number(coded.dictionary.to_pylist())
        ids, sizes = self.runs.take(run[coded.indices.to_numpy()]) if len(run) else (np.empty(0, np.int32), np.empty(0, np.int64))
        borders = np.concatenate(([0], np.cumsum(sizes)))[texts_at]
        return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of every document joined by spaces."""
        flat = self.names.take(pc.list_flatten(ids))
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        borders = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(borders, flat), " ")


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` bytes or items in ``column``; a longer
    row comes alone."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    size = np.cumsum(pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = int(size[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, make) -> DataFrame:
    schema = T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                columns = {n: part.column(n) for n in schema.names[:-1]}
                yield pa.RecordBatch.from_pydict(columns | {name: make(part.column(source))})

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of every whole ``text``, as the vocabulary's
    own library gives them without added start and end tokens.

    Null and empty texts, and texts of white space only, get an empty list.
    An existing column named ``ids`` is replaced; all others pass unchanged.
    """
    return _with_column(df, text, ids, T.ArrayType(T.IntegerType(), False), lambda x: encoder(path).encode(x))


def decode(df: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the tokens of every list of ``ids`` joined by spaces.

    Null and empty lists give an empty text.  An existing column named
    ``text`` is replaced; all others pass unchanged.
    """
    return _with_column(df, ids, text, T.StringType(), lambda x: encoder(path).decode(x))


def encoding_digests(spark, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again; one row per document with
    its token count and the hashes of its ids and of the decoded text."""
    path = vocabulary_path()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, path).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return decode(coded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
