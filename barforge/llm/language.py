"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (orders 1 to 3 of lower-case letters,
anything else counts as a gap). Weights are trained with follow-the-regularised-leader
(per-coordinate rates, elastic-net penalty), which leaves most of them zero, and a
temperature fitted on rows kept from training turns scores into probabilities.

Document frequencies cover every labelled document. The regression itself sees a random
sample of at most about ``max_rows`` labelled documents, an equal share of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm import bpe, ngrams
from barforge.llm.columns import unused

BITS = 15
ORDERS = range(1, 4)
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Which code points are letters."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def counts_of(texts: list[str]) -> np.ndarray:
    """N-gram counts of each text; all zero where it has no letter."""
    points, text = ngrams.code_points([t.lower() for t in texts])
    letter = letters()[points]
    # One gap between words, whatever stood there; none in texts without letters.
    keep = letter | np.r_[False, letter[:-1] & (text[1:] == text[:-1])][: len(letter)]
    return ngrams.hashed_counts(np.where(letter, points, 32)[keep], text[keep], len(texts), ORDERS, BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram column x language
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; ``und`` and 0 where it has no letter."""
        names, sure = [], []
        for group in ngrams.groups([t or "" for t in texts]):
            counts = counts_of(group)
            p = softmax(self.scores(ngrams.weighted(counts, self.idf)) / self.temperature)
            some = counts.any(axis=1)
            names += [self.languages[k] if s else UNKNOWN for k, s in zip(p.argmax(axis=1), some, strict=True)]
            sure += np.where(some, p.max(axis=1), 0.0).tolist()
        return names, sure


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, width: int,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, epochs: int = 3,
) -> np.ndarray:
    """Weights (width x classes) of a softmax regression on sparse rows (columns, values).

    Each coordinate keeps its summed gradients ``z`` and squared gradients ``n``; its weight
    is the closed-form minimum of the regularised sum, and zero while ``|z|`` stays within ``l1``.
    """
    z, n = np.zeros((width, classes), np.float32), np.zeros((width, classes), np.float32)

    def weight(zc: np.ndarray, nc: np.ndarray) -> np.ndarray:
        return -np.sign(zc) * np.maximum(np.abs(zc) - l1, 0) / ((beta + np.sqrt(nc)) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            zc, nc = z[at], n[at]
            w = weight(zc, nc)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] = zc + g - (np.sqrt(nc + g * g) - np.sqrt(nc)) / alpha * w
            n[at] = nc + g * g
    return weight(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels of kept rows are likeliest."""
    if not len(labels):
        return 1.0
    # Labels count as slightly unsure, so that a few perfectly separated rows don't make every later row certain.
    classes = scores.shape[1]
    aim = np.full(scores.shape, 1 / (len(labels) + 2) / classes)
    aim[np.arange(len(labels)), labels] += 1 - aim.sum(axis=1)
    candidates = np.geomspace(0.02, 20, 200)
    loss = [-(aim * np.log(softmax(scores / t) + 1e-12)).sum() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each n-gram column. Each task sums its documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(1 << BITS, np.int64)
        for texts in bpe.parts(batch.column(0) for batch in batches):
            for group in ngrams.groups([t or "" for t in texts.to_pylist()]):
                holding += (counts_of(group) > 0).sum(axis=0)
                total += len(group)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.r_[-1, at].astype(np.int32), "docs": np.r_[total, holding[at]]})

    # At most 2**BITS + 1 rows come back.
    summed = docs.select("text").mapInArrow(count, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    out = np.zeros((1 << BITS) + 1, np.int64)
    out[summed["term"].to_numpy()] = summed["docs"].to_numpy()
    return int(out[-1]), out[:-1]


def train(labelled: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of the labelled rows; rows where either is null are left out.

    Without any usable row the model knows no language and predicts ``und`` for every text.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    documents, containing = document_frequencies(labelled)
    idf = ngrams.inverse_frequency(documents, containing)
    if not languages:
        return LanguageModel([UNKNOWN], idf, np.zeros((1 << BITS, 1), np.float32), np.zeros(1, np.float32))

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows / len(languages) / sizes[k]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows, labels = [], []
    number = {k: i for i, k in enumerate(languages)}

    @F.arrow_udf("struct<at: array<int>, x: array<float>>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in bpe.parts(batches):
            found = [(np.flatnonzero(row).astype(np.int32), row[row != 0]) for g in ngrams.groups(texts.to_pylist()) for row in ngrams.weighted(counts_of(g), idf)]
            yield pa.StructArray.from_arrays([pa.array([a for a, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))], names=["at", "x"])

    for r in chosen.select("lang", features("text").alias("f")).toArrow().to_batches():
        at, x = r.column("f").field("at"), r.column("f").field("x")
        rows += [(a.values.to_numpy(), v.values.to_numpy()) for a, v in zip(at, x, strict=True)]
        labels += [number[k] for k in r.column("lang").to_pylist()]
    labels = np.array(labels, np.int64)
    bias = 1 << BITS  # a last column that is always 1
    rows = [(np.r_[a, bias], np.r_[x, np.float32(1)]) for a, x in rows]
    kept = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([r for r, k in zip(rows, kept, strict=True) if not k], labels[~kept], len(languages), bias + 1)
    scores = np.array([x @ weights[a] for (a, x), k in zip(rows, kept, strict=True) if k]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights[:-1], weights[-1], fit_temperature(scores, labels[kept]))


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Adds the language and its probability (0 to 1) to ``docs`` under ``names``, from the whole ``text`` alone.

    Null texts and texts without a letter give ``und`` and 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # size set by BITS and the number of languages

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in bpe.parts(batches):
            names, sure = shared.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], names=["lang", "score"])

    both = unused(docs, "_language")
    found = docs.withColumn(both, predict("text"))
    return found.withColumns({names[0]: F.col(both)["lang"], names[1]: F.col(both)["score"]}).drop(both)


def held_out(key: Column) -> Column:
    """The quarter of rows that models never learn labels from: CRC-32 of the key's text leaves 2 on division by 4."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2
