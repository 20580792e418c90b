"""A positional inverted index of documents, and phrases looked up in it.

Documents are indexed in shards of some megabytes: for every word of a shard, the sorted list of the places where
it stands. The index is stored and can be searched again and again.

A phrase is looked up from its rarest word: each place of that word says where the phrase would
have to start, and the list of the next rarer word must hold the place that follows from it, and so on until all words
are found. Words that stand close together, in whatever order, are found from the same lists.

A word is a run of digits, letters a-z (A-Z count as these) and characters beyond ASCII. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.batches import by_size
from barforge.llm.bpe import Numbered, rows_of
from barforge.session import materialize

#: Bytes of text in a shard, of phrases that are broadcast at once, and places looked at together.
SHARD = 4_000_000
BATCH = 16_000_000
TOGETHER = 2_000_000
#: Places left free between documents, so that no phrase and no neighbourhood reaches from one into the next.
GAP = 64
#: For every byte its lower-case form, or a space where it is in no word.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, as the index has them."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text), one row per shard. Its ``rows`` number the documents, as ids may be null or repeated."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2, SHARD):
            texts = [(t or b"").translate(LETTERS).split() for t in batch.column(2).cast(pa.binary()).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            every = list(dict.fromkeys(chain.from_iterable(texts)))
            number = dict(zip(every, range(len(every)), strict=True))
            words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int32, sizes.sum())
            places = np.arange(len(words)) + np.repeat(np.arange(len(texts)) * GAP, sizes)
            lists = places[np.argsort(words, kind="stable")]
            columns = [batch.column(0), batch.column(1), pa.array(sizes), pa.array(every, pa.binary())]
            lists = [pa.ListArray.from_arrays([0, len(c)], c) for c in columns] + [
                pa.array([a.tobytes()], pa.binary()) for a in (np.bincount(words, minlength=len(every)), lists.astype(np.uint32))
            ]
            yield pa.RecordBatch.from_arrays(lists, ["rows", "ids", "sizes", "words", "counts", "places"])

    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.mapInArrow(indexed, f"rows array<long>, ids array<{kind}>, sizes array<long>, words array<binary>, counts binary, places binary"), large_rows=True)


class Shard:
    """The posting lists of one shard."""

    def __init__(self, shard: dict):
        self.rows, self.sizes = np.array(shard["rows"], np.int64), np.array(shard["sizes"], np.int64)
        self.counts = np.frombuffer(shard["counts"], np.int64)
        self.places = np.frombuffer(shard["places"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.number = {word: i for i, word in enumerate(shard["words"])}
        #: All lists in a row, each place with its word before it: sorted, so that any list is searched here.
        self.keys = np.repeat(np.arange(len(self.counts)) << 32, self.counts) | self.places
        self.first = np.cumsum(self.sizes + GAP) - self.sizes - GAP

    def has(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the lists of the words hold a place from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, word << 32 | np.maximum(low, 0))
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= (word << 32 | high)) & (high >= 0)

    def find(self, phrases: np.ndarray, within: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, place) of all matches of ``phrases``, a matrix of this shard's word numbers.

        The place is the match's first word; with ``within`` the place of the rarest word, if the others stand at most so far away on either side.
        """
        rarest = np.argsort(self.counts[phrases], axis=1, kind="stable")
        lead = phrases[np.arange(len(phrases)), rarest[:, 0]]
        group = np.cumsum(self.counts[lead]) // TOGETHER
        for g in np.unique(group):
            some = np.flatnonzero(group == g)
            phrase, place = np.repeat(some, self.counts[lead[some]]), rows_of(self.places, self.starts, self.counts, lead[some])
            if within is None:
                place = place - rarest[phrase, 0]
            for k in range(1, phrases.shape[1]):
                offset = rarest[phrase, k]
                low, high = (place + offset,) * 2 if within is None else (place - within, place + within)
                found = self.has(phrases[phrase, offset], low, high)
                phrase, place = phrase[found], place[found]
            yield phrase, place


def find_phrases(index: DataFrame, phrases: DataFrame, within: int = 20) -> DataFrame:
    """Matches of ``phrases`` (phrase: array<string> of words) in an index: row, phrase_id (their xxhash64), start, n_words.

    ``start`` counts the document's words before the match. A document that doesn't hold the phrase, but has all its words up to
    ``within`` words (64 at most) around the rarest of them, gets one row whose ``start`` is null.
    """
    if within > GAP:
        raise ValueError(f"documents are only {GAP} places apart")
    spark = index.sparkSession
    phrases = materialize(phrases.where(F.size("phrase") > 0).select("phrase").distinct())
    size = phrases.agg(F.sum(F.octet_length(F.array_join("phrase", " ")))).first()[0] or 0
    batches, out = -(-size // BATCH), []
    for number in range(batches):
        batch = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(batches)) == number).select("phrase", F.xxhash64("phrase").alias("id")).toArrow()
        vocabulary = Numbered()
        lists = [[vocabulary[w.encode()] for w in words] for words in batch["phrase"].to_pylist()]
        by_length = {n: [i for i, words in enumerate(lists) if len(words) == n] for n in set(map(len, lists))}
        ids = batch["id"].to_numpy()
        asked = spark.sparkContext.broadcast((vocabulary.new, [(ids[some], np.array([lists[i] for i in some])) for some in by_length.values()]))

        def matches(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            words, groups = asked.value
            for row in chain.from_iterable(batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))):
                shard = Shard(row)
                known = np.array([shard.number.get(w, -1) for w in words])
                for ids, matrix in groups:
                    held = (known[matrix] >= 0).all(axis=1)
                    ids, matrix = ids[held], known[matrix[held]]
                    exact = set()
                    for near in (None, within):
                        for phrase, place in shard.find(matrix, near):
                            doc = np.searchsorted(shard.first, place, side="right") - 1
                            start = place - shard.first[doc]
                            pairs = list(zip(doc.tolist(), phrase.tolist(), strict=True))
                            if near is None:
                                exact.update(pairs)
                            else:
                                new = [i for i, pair in enumerate(pairs) if pair not in exact and not exact.add(pair)]
                                doc, phrase, start = doc[new], phrase[new], start[new]
                            start = pa.array(start, pa.int64(), mask=np.full(len(start), near is not None))
                            yield pa.RecordBatch.from_arrays([pa.array(shard.rows[doc]), pa.array(ids[phrase]), start, pa.array(np.full(len(doc), matrix.shape[1]))], ["row", "phrase_id", "start", "n_words"])

        out.append(materialize(index.drop("ids").mapInArrow(matches, "row long, phrase_id long, start long, n_words long")))
    return reduce(DataFrame.union, out) if out else spark.createDataFrame([], "row long, phrase_id long, start long, n_words long")


def covered(spans: Column) -> Column:
    """How many words an array of (start, end) spans covers together."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda acc, s: F.struct(F.greatest(acc["at"], s["end"]).alias("at"), (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["at"], s["start"]))).alias("n")),
        lambda acc: acc["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, within: int = 20) -> DataFrame:
    """Which documents (doc_id, text) hold passages of ``benchmark`` (item_id, text): doc_id, n_words, n_hit, items, near_items.

    A passage is any run of ``window`` words of an item, or all of a shorter one. ``n_hit`` counts the document's words inside such passages and ``items`` lists
    the items as sorted strings. ``near_items`` lists those of which only the words of a passage stand together, as after a change of order.
    Items without an id count in ``n_hit`` alone.
    """
    index = build_index(docs)
    words = words_of(F.col("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    items = materialize(items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(window)))).alias("phrase")).distinct())
    found = find_phrases(index, items, within)

    spans = found.where("start is not null").groupBy("row").agg(covered(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("end")))).alias("n_hit"))
    named = found.select("row", "phrase_id", F.col("start").isNotNull().alias("exact")).distinct().join(items.select("item_id", F.xxhash64("phrase").alias("phrase_id")), "phrase_id")
    named = named.groupBy("row", "item_id").agg(F.bool_or("exact").alias("exact"))
    named = named.groupBy("row").agg(*[F.sort_array(F.collect_list(F.when(F.col("exact") == exact, F.col("item_id")))).alias(name) for name, exact in (("items", True), ("near_items", False))])

    every = index.select(F.inline(F.arrays_zip("rows", "ids", "sizes"))).toDF("row", "doc_id", "n_words")
    none = F.array().cast("array<string>")
    every = every.join(spans, "row", "left").join(named, "row", "left")
    return every.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), *[F.coalesce(c, none).alias(c) for c in ("items", "near_items")])
