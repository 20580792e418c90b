"""Document quality by the vote of the nearest labelled documents.

Documents become latent-semantic vectors: TF-IDF weights of hashed terms, projected on the
leading singular vectors of a labelled sample. Terms describe how a text is written and not
what it is about: n-grams of character kinds (capitals, lower case, digits, gaps, each symbol
by itself) and words that repeat a recent one. Every document is compared with every
labelled vector by exact cosine products, in blocks, and the most similar ones vote with
weights that grow with the similarity.

Document frequencies cover all documents; the vectors that vote are a random sample of at
most about ``max_rows`` labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm import ngrams

BITS = 13
ORDERS = range(1, 5)
VOTERS = 15
_KINDS: list[np.ndarray] = []


def kinds() -> np.ndarray:
    """The kind of each code point: 0 gap, 1 capital, 2 other letter, 3 digit; symbols keep a number of their own."""
    if not _KINDS:
        table = np.arange(10, 0x11000A, dtype=np.uint32)
        chars = list(map(chr, range(0x110000)))
        for kind, test in ((2, str.isalpha), (1, str.isupper), (3, str.isnumeric), (0, str.isspace)):
            table[np.fromiter(map(test, chars), bool, len(chars))] = kind
        _KINDS.append(table)
    return _KINDS[0]


def repeats(text: str) -> tuple[int, int]:
    """Words equal to the one before, and further words of five letters or more seen within the last 30 words."""
    words = text.split()
    near = sum(map(str.__eq__, words[1:], words))
    last: dict[str, int] = {}
    far = 0
    for i, word in enumerate(words):
        if len(word) > 4 and i - last.get(word, -99) <= 30:
            far += 1
        last[word] = i
    return near, far - min(near, far)


def counts_of(texts: list[str]) -> np.ndarray:
    """Term counts of each text."""
    points, text = ngrams.code_points(texts)
    kind = kinds()[points]
    # A run of lower-case letters or digits counts as three at most: word lengths vary, their shape does not.
    same = np.r_[False, (kind[1:] == kind[:-1]) & (text[1:] == text[:-1])] & np.isin(kind, (0, 1, 2, 3))
    deep = same.copy()
    for back in (1, 2):
        deep[back:] &= same[:-back]
        deep[:back] = False
    counts = ngrams.hashed_counts(kind[~deep], text[~deep], len(texts), ORDERS, BITS)
    counts[:, :2] += np.array([repeats(t) for t in texts], np.int64).reshape(-1, 2)
    return counts


@dataclass
class NeighbourModel:
    idf: np.ndarray
    projection: np.ndarray  # term x latent dimension
    vectors: np.ndarray  # labelled vectors of unit length
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        x = ngrams.weighted(counts, self.idf) @ self.projection
        norm = np.linalg.norm(x, axis=1, keepdims=True)
        return x / np.where(norm > 0, norm, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of the vote for label 1; the share of label 1 among all labels where a text has no term."""
        out = [np.empty(0)]
        for group in ngrams.groups([t or "" for t in texts]):
            counts = counts_of(group)
            if not len(self.labels):
                out.append(np.full(len(group), self.prior))
                continue
            likeness = self.embed(counts) @ self.vectors.T
            k = min(VOTERS, len(self.labels))
            near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
            # Similarities are close together, so the distance to the best one decides the weight.
            gap = 1 - np.take_along_axis(likeness, near, 1)
            weight = 1 / (gap + 0.1 * gap.mean(axis=1, keepdims=True) + 1e-6)
            share = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
            out.append(np.where(counts.any(axis=1), share, self.prior))
        return np.clip(np.concatenate(out), 0, 1)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each term. Each task sums its documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for group in ngrams.groups([t or "" for t in batch.column(0).to_pylist()]):
                holding += (counts_of(group) > 0).sum(axis=0)
                total += len(group)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.r_[-1, at].astype(np.int32), "docs": np.r_[total, holding[at]]})

    # At most 2**BITS + 1 rows come back.
    summed = docs.select("text").mapInArrow(count, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros((1 << BITS) + 1, np.int64)
    out[summed["term"].to_numpy()] = summed["docs"].to_numpy()
    return int(out[-1]), out[:-1]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, dimensions: int = 48) -> NeighbourModel:
    """Learns from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs`` (doc_id, text).

    Rows with a null label or text teach nothing. Without any labelled row every score is 0.5.
    """
    labels = labels.where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = sum(sizes.values())
    share = min(1.0, max_rows / max(total, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    documents, containing = document_frequencies(docs)
    idf = ngrams.inverse_frequency(documents, containing)

    @F.arrow_udf("struct<at: array<int>, n: array<int>>")
    def terms(texts: pa.Array) -> pa.Array:
        found = [(np.flatnonzero(row).astype(np.int32), row[row > 0].astype(np.int32)) for g in ngrams.groups(texts.to_pylist()) for row in counts_of(g)]
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int32())) for x in ([a for a, _ in found], [n for _, n in found])], names=["at", "n"])

    # The chosen labels number max_rows at most, so they are sent to the documents and not the other way round.
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", terms("text").alias("terms")).toArrow()
    label = np.array(rows.column("label").to_pylist(), np.float64)
    if not len(label):
        return NeighbourModel(idf, np.zeros((1 << BITS, 1), np.float32), np.zeros((0, 1), np.float32), label, 0.5)
    counts = np.zeros((len(label), 1 << BITS), np.int32)
    for row, found in zip(counts, rows.column("terms"), strict=True):
        row[found["at"].values.to_numpy()] = found["n"].values.to_numpy()
    x = np.concatenate([ngrams.weighted(counts[i : i + 500], idf) for i in range(0, len(counts), 500)])
    # Leading right singular vectors by subspace iteration: the matrix is only multiplied.
    basis = np.linalg.qr(x.T @ np.random.default_rng(0).standard_normal((len(x), min(dimensions, len(x)))).astype(np.float32))[0]
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    model = NeighbourModel(idf, basis.astype(np.float32), np.empty(0), label, sizes.get(1, 0) / total)
    model.vectors = np.concatenate([model.embed(counts[i : i + 500]) for i in range(0, len(counts), 500)]).astype(np.float32)
    return model


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher where label 1 is likelier), from the whole ``text`` alone.

    Null and empty texts get the labels' mean. A column of this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size set by max_rows, dimensions and BITS

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return docs.withColumn("score", vote("text"))
