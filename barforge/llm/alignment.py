"""Which tokens of two tokenizers stand for the same bytes of a text.

A byte-level vocabulary (A) and one of word pieces (B) cut the same text at different places. Where a token of both
ends at the same byte, the text falls into groups, and the A tokens and B tokens of a group are linked. How
often two ids are linked over a corpus shows which tokens correspond, say to carry embeddings over from one vocabulary to another.

Groups come from merging the two sorted lists of token ends. The merge path is cut into pieces of
equal length; where a piece starts in either list is found by binary search along a diagonal. All
pieces then advance in step, each emitting the pairs of tokens that overlap, and groups that reach over
the edge of a piece are put together by adding up the groups that start.

No token of either vocabulary reaches over a single space between two other characters. Texts are cut there,
and parts that recur are encoded and aligned once.

Null and empty texts have no tokens, nor have texts whose tokens don't spell them exactly.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.batches import by_size
from barforge.llm.bpe import byte_characters, rows_of
from barforge.session import materialize

#: Bytes of text aligned together, and steps of a piece of the merge path.
SLICE = 3_000_000
STEPS = 512
#: Longer parts may hold white space of a length that tiktoken's pattern can't match.
LONG_PART = 5000
PARTS = regex.compile(r"(?<=\S) (?=\S)")
SPACE = r"[\s\x{b}\x{1c}-\x{1f}\x{85}\p{Z}]"
ODD_SPACE = rf"^ | $|{SPACE} | {SPACE}"
#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = np.iinfo(np.int64).max


def merged_groups(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and of every B token, from the rising byte offsets at which they end. Both lists end at the same offset."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    # With an end after the last token, no step needs a check of the lists' bounds.
    a, b = np.r_[a, END], np.r_[b, END]
    i, j = low, diagonal - low
    path = np.empty((steps, len(diagonal)), np.int64)
    for step in range(steps):
        path[step] = i
        first = a[i] <= b[j]
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    # All pieces in a row. Before every step, so many tokens of each list have ended; the next ones overlap if they share a byte.
    i = path.T.ravel()[:total]
    j = np.arange(total) - i
    start_a, start_b = np.r_[0, a][i], np.r_[0, b][j]
    overlap = np.maximum(start_a, start_b) < np.minimum(a[i], b[j])
    i, j, starts = i[overlap], j[overlap], (start_a == start_b)[overlap]
    group = np.cumsum(starts) - 1
    of_a, of_b = np.empty(len(a) - 1, np.int64), np.empty(len(b) - 1, np.int64)
    of_a[i], of_b[j] = group, group
    return of_a, of_b


def tallied(ids: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of every group, group by group; how often each stands there; and how many each group has."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=groups)


@dataclass
class Aligned:
    """Parts of texts in a row, with the tokens and links of each."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    #: Groups as text: ``a1,a2|b1;a3|b2,b3``.
    texts: list[str]
    #: Different linked pairs (A id times 2**32 plus B id), part by part; how often each is linked; how many each part has.
    pairs: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray


class Aligner:
    """Encodes with both vocabularies and aligns their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.slow = Tokenizer.from_str(byte_tokenizer)
        self.slow.encode_special_tokens = True
        special = {t.content for t in self.slow.get_added_tokens_decoder().values()}
        byte = {c: i for i, c in enumerate(byte_characters())}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.slow.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        self.a_size, self.b_size = (np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes))
        #: Every id as text, with what follows it within a group, at the end of its A tokens and at its end.
        self.names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(max(len(self.a_size), len(self.b_size)))], object)

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of parts in a row, each with a space before it; none if they don't spell the parts."""
        text = " ".join(["", *parts])
        slow = len(parts) == 1 and len(text) > LONG_PART
        a = self.slow.encode(text, add_special_tokens=False).ids if slow else self.fast.encode_ordinary(text)
        b = self.pieces.encode(text[1:], num_threads=1)
        if all(b"".join(map(table.__getitem__, ids)) == text.encode() for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return np.array(a, np.int64), np.array(b, np.int64)
        return None

    def align(self, parts: pa.Array) -> Aligned:
        """Aligns parts, each with a space before it."""
        sizes, parts = pc.binary_length(parts).to_numpy().astype(np.int64) + 1, parts.to_pylist()
        # Long parts alone, and those with white space at an end, which would meet the next part's space; the others in groups of some kilobytes.
        runs = np.cumsum(np.where(sizes > LONG_PART, LONG_PART, sizes)) // LONG_PART
        alone = (sizes > LONG_PART) | np.fromiter((part.strip() != part for part in parts), bool, len(parts))
        cuts = np.flatnonzero((np.diff(runs, prepend=-1) > 0) | alone | np.r_[False, alone[:-1]])
        whole, found = np.ones(len(parts), bool), []
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(parts)], strict=True):
            if (ids := self.encode(parts[start:stop])) is not None:
                found.append(ids)
                continue
            for i in range(start, stop):
                if (ids := self.encode(parts[i : i + 1])) is not None:
                    found.append(ids)
                else:
                    whole[i] = False
        none = np.zeros(len(parts), np.int64)
        if not found:
            return Aligned(whole, none, none, none, [""] * len(parts), none[:0], none[:0], none)
        a, b = map(np.concatenate, zip(*found, strict=True))
        ends = [np.cumsum(size[ids]) for size, ids in ((self.a_size, a), (self.b_size, b))]
        # Both vocabularies have a token's end at the end of every part.
        stops = np.cumsum(np.where(whole, sizes, 0))
        n_a, n_b = (np.diff(np.searchsorted(x, stops, side="right"), prepend=0) for x in ends)
        of_a, of_b = merged_groups(*ends)
        groups = int(of_a[-1]) + 1
        part_of = np.empty(groups, np.int64)
        part_of[of_a] = np.repeat(np.arange(len(parts)), n_a)

        (a_ids, a_times, a_size), (b_ids, b_times, b_size) = tallied(a, of_a, groups), tallied(b, of_b, groups)
        size = a_size * b_size
        group = np.repeat(np.arange(groups), size)
        k = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
        at_a = (np.cumsum(a_size) - a_size)[group] + k // b_size[group]
        at_b = (np.cumsum(b_size) - b_size)[group] + k % b_size[group]
        n_pairs = np.bincount(part_of, weights=size, minlength=len(parts)).astype(np.int64)

        # In the text, the A tokens of a group stand after the B tokens of all groups before it.
        last_a, last_b = np.diff(of_a, append=groups) > 0, np.diff(of_b, append=groups) > 0
        count_a, count_b = np.bincount(of_a), np.bincount(of_b)
        order = np.r_[np.arange(len(a)) + (np.cumsum(count_b) - count_b)[of_a], np.arange(len(b)) + np.cumsum(count_a)[of_b]]
        tokens = np.empty(len(order), object)
        tokens[order] = self.names[np.r_[a, b], np.r_[np.where(last_a, 1, 0), np.where(last_b, 2, 0)]]
        tokens = tokens.tolist()
        stops = np.cumsum(n_a + n_b)
        texts = ["".join(tokens[x:y])[:-1] for x, y in zip((stops - n_a - n_b).tolist(), stops.tolist(), strict=True)]
        return Aligned(whole, n_a, n_b, np.bincount(part_of, minlength=len(parts)), texts, a_ids[at_a] << 32 | b_ids[at_b], a_times[at_a] * b_times[at_b], n_pairs)


@lru_cache(maxsize=1)
def built(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner, built once per Python worker."""
    return Aligner(byte_tokenizer, piece_model)


def read_vocabularies(spark: SparkSession, byte_tokenizer: str | None = None, piece_model: str | None = None):
    """Broadcasts the two tokenizer files, of fixed size (about 2 MB), that the driver can read.

    They default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    with open(byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    with open(piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return spark.sparkContext.broadcast((content, f.read()))


def groups(text: Column, vocabularies) -> Column:
    """The groups of a text's tokens in order, as ``a1,a2|b1;a3|b2,b3``: the ids of both sides. Empty without tokens."""

    @F.arrow_udf("string")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = built(*vocabularies.value)
        for batch in batches:
            pieces = by_size(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), 0, SLICE)
            yield pa.array([t for piece in pieces for t in documents(aligner, piece.column(0))[1]], pa.string())

    return aligned(text)


def documents(aligner: Aligner, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str]]:
    """Of every text its numbers of tokens, groups and links, with its linked pairs, and its groups as text."""
    texts = pc.fill_null(texts, "")
    # Without white space beside a space or a space at an end, a plain split is the same and quicker.
    odd = pc.match_substring_regex(texts, ODD_SPACE).to_numpy(zero_copy_only=False)
    lists = pa.concat_arrays([pc.split_pattern(texts.filter(~odd), " "), pa.array([PARTS.split(t) for t in texts.filter(odd).to_pylist()], pa.list_(pa.string()))])
    text_of, sizes = np.r_[np.flatnonzero(~odd), np.flatnonzero(odd)], lists.value_lengths().to_numpy()
    parts = lists.flatten().dictionary_encode()
    aligned, part = aligner.align(parts.dictionary), parts.indices.to_numpy()
    spoilt = np.zeros(len(texts), bool)
    spoilt[np.repeat(text_of, sizes)[~aligned.whole[part]]] = True
    spoilt[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = True

    spelled, stops = [""] * len(texts), np.cumsum(sizes).tolist()
    numbers = part.tolist()
    for text, start, stop in zip(text_of.tolist(), [0, *stops], stops, strict=False):
        if not spoilt[text]:
            spelled[text] = ";".join(map(aligned.texts.__getitem__, numbers[start:stop]))
    doc = np.repeat(text_of, sizes)
    part, doc = part[~spoilt[doc]], doc[~spoilt[doc]]
    out = {c: np.bincount(doc, weights=getattr(aligned, c)[part], minlength=len(texts)).astype(np.int64) for c in ("n_a", "n_b", "n_groups")}

    starts = np.cumsum(aligned.n_pairs) - aligned.n_pairs
    used, pair = np.unique(aligned.pairs, return_inverse=True)
    of_doc = np.repeat(doc, aligned.n_pairs[part]) << 32 | rows_of(pair, starts, aligned.n_pairs, part)
    times = rows_of(aligned.times, starts, aligned.n_pairs, part)
    order = np.argsort(of_doc)
    of_doc, times = of_doc[order], times[order]
    first = np.flatnonzero(np.diff(of_doc, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    doc, pair = of_doc[first] >> 32, of_doc[first] & 0xFFFFFFFF
    held = np.bincount(pair, minlength=len(used))
    # Pairs of parts that stand only in texts without tokens are in no document.
    place = np.cumsum(held > 0) - 1
    return out | {
        "n_links": np.bincount(doc, weights=times, minlength=len(texts)).astype(np.int64),
        "of_doc": doc.astype(np.uint32), "of_pair": place[pair].astype(np.uint32), "times": times, "pairs": used[held > 0], "held": held[held > 0],
    }, spelled


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def agreement(docs: DataFrame, vocabularies) -> DataFrame:
    """How the tokens of ``docs`` (doc_id, text) align, and how common their links are over all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256. The count of a pair of ids is the number of documents in which it is linked.
    ``n_best`` are the links whose count is the highest of their A id, ``count_sum`` adds up the counts of all links. ``groups_sha256``
    is the hash of the groups as text (``a1,a2|b1;a3|b2,b3``), empty without tokens.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"ids array<{kind}>, digests array<string>, {', '.join(f'{c} array<long>' for c in COUNTS)}, of_doc binary, of_pair binary, times binary, pairs array<long>, held array<long>"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = built(*vocabularies.value)
        for batch in by_size(batches, 1, SLICE):
            found, spelled = documents(aligner, batch.column(1))
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in spelled]
            lists = {"ids": batch.column(0), "digests": pa.array(digests, pa.string())} | {c: pa.array(found[c]) for c in (*COUNTS, "pairs", "held")}
            lists = {c: pa.ListArray.from_arrays([0, len(x)], x) for c, x in lists.items()}
            lists |= {c: pa.array([found[c].tobytes()], pa.binary()) for c in ("of_doc", "of_pair", "times")}
            yield pa.RecordBatch.from_pydict({c.split()[0]: lists[c.split()[0]] for c in schema.split(", ")})

    # One row per slice of documents. A pair stands once in each, however many of its documents hold it.
    slices = materialize(docs.mapInArrow(aligned, schema).withColumn("slice", F.monotonically_increasing_id()), large_rows=True)
    pairs = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair")).select("slice", "place", "pair.pairs", "pair.held")
    counts = materialize(pairs.groupBy("pairs").agg(F.sum("held").alias("n")))
    a = F.shiftright("pairs", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    counts = counts.withColumn("a", a).join(most, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    counted = pairs.join(counts, "pairs").select(F.col("slice").alias("of_slice"), "place", "n", "best")

    def summed(rows: pa.Table, counted: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        doc, pair, times = (np.frombuffer(row[c], t) for c, t in (("of_doc", np.uint32), ("of_pair", np.uint32), ("times", np.int64)))
        out = {"doc_id": rows["ids"].combine_chunks().flatten(), **{c: row[c] for c in COUNTS}}
        place = counted["place"].to_numpy()
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            value = np.zeros(len(place), np.int64)
            value[place] = counted[column].to_numpy()
            sums = np.zeros(len(row["ids"]), np.int64)
            np.add.at(sums, doc, times * value[pair])
            out[name] = sums
        return pa.table(out | {"groups_sha256": pa.array(row["digests"], pa.string())})

    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in (*COUNTS, 'n_best', 'count_sum'))}, groups_sha256 string"
    return slices.drop("pairs", "held").groupBy("slice").cogroup(counted.groupBy("of_slice")).applyInArrow(summed, schema)
