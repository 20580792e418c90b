"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits: bit b is set where over half of the document's shingle hashes have it
set. Documents link where their fingerprints differ in at most four bits, and a group is
everything reachable over links.

Links are found without comparing all pairs. A fingerprint is cut into six blocks, of which four
differing bits leave two untouched. The other four blocks form two segments, and one of them
holds two or fewer of the differing bits. The perfect Golay code of length 23 gives every
segment one to six codeword numbers so that segments two or fewer bits apart share one. Two
blocks as they are and a codeword number of a segment make a key. Fingerprints that
share a key are compared. No group of near copies is spelled out as pairs: each
key yields a spanning forest of its members' links, and very frequent keys are
compared in pairs of blocks.

Null and empty texts, and texts of white space alone, have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import materialize

MAX_BITS = 4
#: Members of a key that are compared at once; more are compared block by block.
BLOCK = 2000
#: The Golay code's generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of a whole text's shingles of so many words, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)], "<u8")
    count = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for part in np.array_split(hashes, n // 100_000 + 1))
    return int(np.packbits(2 * count > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Fingerprints of whole texts as signed 64-bit integers."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def syndrome(word: int) -> int:
    """The remainder of a 23-bit word on division by the generator; zero for codewords."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


HIGH_PART = np.array([syndrome(high << 11) for high in range(4096)], np.int64)


def syndromes(words: np.ndarray) -> np.ndarray:
    words = words.astype(np.int64)
    return words & 2047 ^ HIGH_PART[words >> 11]


def golay_patterns() -> np.ndarray:
    """For each of the 2048 syndromes the (up to six) bit patterns that lead from a word to the codewords whose numbers it gets.

    These are the codewords nearest to the word itself and to its 23 neighbours one bit away.
    Missing entries repeat the first.
    """
    error = np.full(2048, -1, np.int64)
    singles = [1 << i for i in range(23)]
    for a in [0, *singles]:
        for b in [0, *singles]:
            for c in [0, *singles]:
                if a <= b <= c and (word := a | b | c).bit_count() == sum(x > 0 for x in (a, b, c)):
                    error[syndrome(word)] = word
    column = np.array([syndrome(x) for x in singles])
    rows = []
    for s in range(2048):
        found = dict.fromkeys([int(error[s]), *(int(x ^ error[s ^ h]) for x, h in zip(singles, column, strict=True))])
        rows.append([*found, *[int(error[s])] * (6 - len(found))])
    return np.array(rows, np.uint64)


def keys_of(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (key, fingerprint) rows of the given fingerprints, without repeats."""
    code = prints.view(np.uint64)
    wide = np.uint64(11)
    blocks = [code >> np.uint64(at) & np.uint64((1 << size) - 1) for at, size in ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))]
    keys = []
    for number, (i, j) in enumerate(combinations(range(6), 2)):
        a, b, c, d = (blocks[k] for k in range(6) if k not in (i, j))
        same = (blocks[i] << wide | blocks[j]) << np.uint64(12)
        for side, segment in enumerate((a << wide | b, c << wide | d)):
            near = (segment[:, None] ^ patterns[syndromes(segment)]) >> wide
            keys.append(same[:, None] | near | np.uint64((2 * number + side) << 34))
    keys = np.sort(np.concatenate(keys, axis=1), axis=1).astype(np.int64)
    new = np.c_[np.ones(len(code), bool), keys[:, 1:] != keys[:, :-1]]
    return keys[new], np.repeat(prints, new.sum(axis=1))


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smallest fingerprint of its group) that connect what the members' own links connect."""
    rest, members, roots = np.unique(prints), [], []
    while len(rest) > 1:
        root, rest, open_ = rest[0], rest[1:], [rest[0]]
        while open_ and len(rest):
            near = np.bitwise_count((rest ^ open_.pop()).view(np.uint64)) <= max_bits
            found = rest[near]
            if len(found):
                members.append(found)
                roots.append(np.full(len(found), root))
                open_ += found.tolist()
                rest = rest[~near]
    return (np.concatenate(members), np.concatenate(roots)) if members else (np.empty(0, np.int64), np.empty(0, np.int64))


def links_of(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a > b, that connect the distinct fingerprints (``print``) as all links of up to ``max_bits`` (4 at most) do."""
    if max_bits > 4:
        raise ValueError("the keys find links of up to 4 bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = golay_patterns()
        for batch in batches:
            column = batch.column(0).to_numpy()
            for i in range(0, len(column), 2000):
                key, code = keys_of(np.ascontiguousarray(column[i : i + 2000]), patterns)
                yield pa.RecordBatch.from_pydict({"key": key, "print": code})

    keys = materialize(prints.select("print").mapInArrow(keyed, "key bigint, print bigint"))
    # Only keys with more members than a block are split. Keys of a print share few places (two blocks as they are),
    # so places are counted over all keys, and single keys only in places that are crowded enough to hold a large one.
    side = 1 << 34
    place = F.shiftright("key", 12)
    crowded = keys.where(F.col("key").bitwiseAND(side) == 0).groupBy(place.alias("place")).agg(F.count("*").alias("n"))
    crowded = materialize(crowded.where(F.col("n") > BLOCK).select("place"))
    placed = keys.select("key", place.bitwiseAND(~(side >> 12)).alias("place")).join(crowded, "place", "left_semi")
    large = materialize(placed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK))
    shared = keys.join(large, "key", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int"))
    mine = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    compared = shared.select("key", "print", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    compared = compared.select("key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "print")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)  # of the last key so far, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], axis=1)])
            first = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)])
            held = rows[first[-1] :]
            yield from found(rows[: first[-1]], first[:-1])
        if len(held):
            yield from found(held, np.zeros(1, np.int64))

    def found(rows: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links within runs of equal keys. Pairs and triples are compared for all runs at once."""
        size = np.diff(np.r_[first, len(rows)])
        code, a, b = rows[:, 3], [], []
        for i, j in ((0, 1), (0, 2), (1, 2)):
            at = first[(size <= 3) & (size > j)]
            x, y = code[at + i], code[at + j]
            near = (x != y) & (np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits)
            a.append(np.maximum(x, y)[near])
            b.append(np.minimum(x, y)[near])
        for at, n in zip(first[size > 3], size[size > 3], strict=True):
            member, root = forest(code[at : at + n], max_bits)
            a.append(member)
            b.append(root)
        yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    dealt = compared.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
    return dealt.mapInArrow(linked, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b), a > b: the smallest node that it is connected to (``print``, ``root``).

    Alternates two steps until nothing changes: every node tells its larger neighbours, then its
    smaller ones, of the smallest neighbour it knows. Each step is a join with one row per node.
    """
    def stars(edges: DataFrame) -> DataFrame:
        """Joins each edge (u, v) with the smallest v of its u."""
        least = materialize(edges.groupBy("u").agg(F.min("v").alias("least")))
        return edges.join(least, "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        large = stars(both).where("v > u").select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
        large = materialize(large.distinct())
        small = stars(large)
        passed = small.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = materialize(passed.union(small.select("u", "least")).distinct())
    return edges.select(F.col("u").alias("print"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text): doc_id, print, component_id.

    ``component_id`` is the smallest doc_id of the group, null where all its ids are null.
    """
    coded = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    prints = materialize(coded.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(links_of(prints, max_bits))
    rooted = materialize(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    groups = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    return coded.join(rooted.join(groups, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
