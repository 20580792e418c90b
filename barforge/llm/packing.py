"""Packing of tokenized documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: every length is placed, longest first,
into the packs that are emptiest so far, many packs at once. The packs are described by
patterns (a list of lengths and how many packs look like that), so the work depends on
the sequence length and not on the number of documents. Documents then find their place
by their rank among the documents of equal length.

Documents longer than a sequence are cut into full sequences and a rest, and only the rest
is packed. Null and empty texts still hold one end-of-document id and get a place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm import bpe
from barforge.session import materialize

SEQUENCE = 2048
END_ID = 1


def shortest_pack_first(histogram: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (number of packs, lengths in each pack) that hold every item of the histogram once.

    Lengths are taken longest first. Those items go to the emptiest open packs where they
    fit, else to new packs holding as many of them as possible.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by space left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, p in packs.items() if p and s >= length), default=0)
            if not space:
                each = min(capacity // length, left)
                packs.setdefault(capacity - each * length, []).append((left // each, (length,) * each))
                left -= left // each * each
                continue
            count, lengths = packs[space].pop()
            used = min(count, left)
            if used < count:
                packs[space].append((count - used, lengths))
            packs.setdefault(space - length, []).append((used, (*lengths, length)))
            left -= used
    return [p for _, same in sorted(packs.items()) for p in same]


def pieces_of(text: Column, tokenizer, capacity: int = SEQUENCE) -> Column:
    """Pieces of each document's ids (its text's ids, then the end id): start, length, CRC-32 and the document's id count."""

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = bpe.loaded(tokenizer)
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]))
        for texts in bpe.parts(batches):
            rows = []
            for ids in coder.encode(texts.to_pylist()):
                ids = np.r_[ids, END_ID].astype("<u4")
                rows.append([(s, len(p := ids[s : s + capacity]), zlib.crc32(p.tobytes()), len(ids)) for s in range(0, len(ids), capacity)])
            yield pa.array(rows, kind)

    return cut(text)


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (any columns, with ``length`` from 1 to ``capacity``).

    Pieces of one sequence lie one after another from offset 0. Equal rows get places of
    their own. ``pieces`` is read three times and should be stored.
    """
    spark = pieces.sparkSession
    # Ranks among equal lengths: counted within shares of the rows, so that a common length is never ranked in one task.
    shares = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*pieces.columns), F.lit(shares)))
    counts = shared.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    # At most one row per length up to the capacity.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, rank = [], 0, dict.fromkeys(histogram, 0)
    for count, lengths in shortest_pack_first(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, rank[length], rank[length] + count, sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    slots = spark.createDataFrame(slots, "length bigint, _from bigint, _to bigint, _sequence bigint, offset bigint")

    ranked = shared.join(counts, ["length", "_share"]).withColumn(
        "_rank",
        F.col("_before") + F.row_number().over(Window.partitionBy("length", "_share").orderBy(F.xxhash64(*pieces.columns))) - 1,
    )
    # The slot table is as small as the patterns, whatever the number of documents.
    placed = ranked.join(F.broadcast(slots), "length").where("_rank >= _from and _rank < _to")
    return placed.select(*[pieces[c] for c in pieces.columns], (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer, capacity: int = SEQUENCE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokenizes ``docs.text`` and packs all documents: one row per piece with the ``keep`` columns.

    Columns: ``keep``, start, length, ids_crc32, doc_tokens, sequence_id, offset. An empty table
    gives an empty result.
    """
    cut = docs.select(*keep, F.explode(pieces_of(F.col("text"), tokenizer, capacity)).alias("piece"))
    return pack(materialize(cut.select(*keep, "piece.*")), capacity)
