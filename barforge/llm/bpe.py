"""Byte-pair encoding and decoding of whole documents.

The vocabulary comes from a tokenizer file with a BPE model that marks word ends. Text
is normalised (NFC, lower case), cut at white space and into letter runs, single
digits and symbol runs; every word then starts as one symbol per UTF-8 byte and its
lowest-ranked neighbour pair is merged until none is left.

Merging runs on numpy arrays: the symbols of many words lie in one flat array, every
round finds the ranks of changed pairs by binary search over the sorted pair keys and
merges the lowest-ranked pair of every word at once. White-space-delimited pieces that
recur are merged once per worker and then looked up.

Null text gives no ids; empty ids decode to an empty string.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NO_RANK = np.iinfo(np.int32).max
#: Words with more symbols are merged one by one with a heap: rounds would be many and mostly idle.
LONG_WORD = 400
#: Remembered pieces per worker, and characters encoded together; both only bound memory.
MAX_PIECES = 250_000
GROUP_CHARS = 1_000_000

#: The tokenizer's word pattern: English clitics, letter runs, single numerals, symbol runs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Separators for str.split() that Unicode does not count as white space.
NOT_SPACE = regex.compile("[\x1c-\x1f]")


def words_of(piece: str) -> list[str]:
    """The words of a piece of text without white space."""
    if piece.isalpha():
        return [piece]
    if piece[-1] in ".,;:!?" and piece[:-1].isalpha():
        return [piece[:-1], piece[-1]]
    return WORDS.findall(piece)


class Numbered(dict):
    """Numbers its keys in the order of their first lookup."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else the next free one from 256 on."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255 for b in range(256)]
    free = iter(range(256, 512))
    return [chr(b) if prints[b] else chr(next(free)) for b in range(256)]


def rows_of(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Concatenates rows of a ragged array that is stored flat."""
    size = counts[rows]
    shift = starts[rows] - (np.cumsum(size) - size)
    return flat[np.repeat(shift, size) + np.arange(size.sum())]


class WordBpe:
    """Encoder and decoder of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.tokens = [""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.final = np.array([vocab[c + end] for c in chars], np.int32)

        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)  # by rank
        self.forget()

    def forget(self) -> None:
        """Drops the remembered pieces."""
        self.pieces = Numbered()
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of symbol pairs, NO_RANK for pairs that never merge."""
        key = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all non-empty words in a row, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []

        long = np.flatnonzero(lengths > LONG_WORD)
        for w in long:
            ids = self.merge_long(symbols[ends[w] - lengths[w] : ends[w]])
            done.append((np.full(len(ids), w, np.int32), ids))
        if len(long):
            short = (lengths <= LONG_WORD)[word]
            symbols, word = symbols[short], word[short]

        rank = np.full(len(symbols), NO_RANK, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.rank_of(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            least = np.minimum.reduceat(rank, first)
            open_ = np.repeat(least != NO_RANK, size)
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                symbols, word, rank = symbols[open_], word[open_], rank[open_]
                size, least = size[least != NO_RANK], least[least != NO_RANK]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(least, size))
            # In a run like "aaa" neighbouring pairs are equal and overlap: every other one merges.
            run = np.r_[True, (np.diff(hit) != 1) | (word[hit[1:]] != word[hit[:-1]])]
            if not run.all():
                start = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - start) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged symbols are once the right halves have gone
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = NO_RANK
            touched = touched[touched < len(word) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.rank_of(symbols[touched], symbols[touched + 1])
        of, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One long word, by a heap of its pairs."""
        sym, n = symbols.tolist(), len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        ranks = self.rank_of(symbols[:-1], symbols[1:]).tolist()
        heap = [(r, i, sym[i], sym[i + 1]) for i, r in enumerate(ranks) if r != NO_RANK]
        heapq.heapify(heap)
        known = {(a, b): r for r, _, a, b in heap}

        def offer(i: int, j: int) -> None:
            pair = (sym[i], sym[j])
            if pair not in known:
                known[pair] = int(self.rank_of(np.array([pair[0]]), np.array([pair[1]]))[0])
            if known[pair] != NO_RANK:
                heapq.heappush(heap, (known[pair], i, *pair))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if sym[i] != a or j < 0 or sym[j] != b:
                continue
            sym[i], sym[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
                offer(i, after[j])
            if before[i] >= 0:
                offer(before[i], i)
        return np.array([s for s in sym if s >= 0], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Merges new pieces (text without white space) and remembers their ids."""
        words = list(map(words_of, pieces))
        per_piece = np.fromiter(map(len, words), np.int64, len(words))
        unique = Numbered()
        number = np.fromiter(map(unique.__getitem__, chain.from_iterable(words)), np.int64, per_piece.sum())
        ids, counts = np.empty(0, np.int32), np.zeros(len(pieces), np.int64)
        if unique:
            ids, per_word = self.merge_words([w.encode("utf-8", "surrogatepass") for w in unique])
            ids = rows_of(ids, np.cumsum(per_word) - per_word, per_word, number)
            stops = np.r_[0, np.cumsum(per_word[number])]
            ends = np.cumsum(per_piece)
            counts = stops[ends] - stops[ends - per_piece]
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
        self.counts = np.r_[self.counts, counts]
        self.ids = np.r_[self.ids, ids]

    def encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts without special tokens."""
        if len(self.pieces) > MAX_PIECES:
            self.forget()
        numbers: list[int] = []
        ends, pieces = [0], self.pieces
        for text in texts:
            if not text.isascii():
                # Lower case is taken character by character: no special form of sigma at a word's end.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            text = text.lower()
            split = regex.split(r"\s+", text) if NOT_SPACE.search(text) else text.split()
            numbers += map(pieces.__getitem__, split)
            ends.append(len(numbers))
        if pieces.new:
            self.learn(pieces.new)
            pieces.new = []
        number = np.array(numbers, np.int64)
        ids = rows_of(self.ids, self.starts, self.counts, number)
        stops = np.r_[0, np.cumsum(self.counts[number])]
        return [ids[stops[a] : stops[b]] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts. Special tokens written out in a text become their own ids."""
        out: list[np.ndarray] = []
        group: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if self.special_pattern and "<|" in text and self.special_pattern.search(text):
                out += self.encode_plain(group)
                marks = [self.special[m] for m in self.special_pattern.findall(text)]
                parts = self.encode_plain(self.special_pattern.split(text))
                out.append(np.concatenate([parts[0], *(np.r_[np.int32(m), p] for m, p in zip(marks, parts[1:], strict=True))]).astype(np.int32))
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > GROUP_CHARS:
                out += self.encode_plain(group)
                group, size = [], 0
        return out + self.encode_plain(group)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with a space between them: the tokenizer file names no decoder that would join them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def parts(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The arrays in short pieces, so that results leave the worker before the next ones are made."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


_LOADED: dict[int, WordBpe] = {}


def loaded(content) -> WordBpe:
    """The broadcast tokenizer, built once per Python worker."""
    key = content.id if hasattr(content, "id") else id(content)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(content.value)
    return _LOADED[key]


def read_tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcasts a tokenizer file of fixed size (under 2 MB) that the driver can read.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, tokenizer) -> Column:
    """Token ids of whole texts as binary: little-endian unsigned 32-bit integers in a row.

    ``tokenizer`` comes from :func:`read_tokenizer`. Null text gives empty binary.
    """

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(tokenizer)
        for texts in parts(batches):
            yield pa.array([x.astype("<u4").tobytes() for x in bpe.encode(texts.to_pylist())], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer) -> Column:
    """Text of ids packed as :func:`encode` returns them, special tokens included. Null ids give an empty string."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(tokenizer)
        for packed in parts(batches):
            yield pa.array([bpe.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in packed], pa.string())

    return texts(ids)
