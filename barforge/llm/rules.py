"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule (a conjunction of thresholds) is grown on two thirds of the
labelled statistics, condition by condition by information gain, then pruned on the rest;
the rows it covers leave and the next rule is learned, until no rule is precise enough. The
list reads as "drop the document if ... else if ... else keep it" and is applied as one Spark
conditional expression.

The rules see a random sample of at most about ``max_rows`` labelled documents. Null texts have
no words; all their statistics are zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stammers", "n_lines")
#: What rules may test: each is a ratio of two counts, zero where the second is zero.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "stammers_per_word": ("n_stammers", "n_words"),
    "duplicates_per_line": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words which the text holds at least twice."""
    if len(words) < 4:
        return 0
    number: dict = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pair = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pair[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[window] > 1)
    return len(np.unique(np.concatenate([again, again + 1, again + 2])))


def counts_of(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.isupper, text)),
        sum(map(bytes.__eq__, words[1:], words)),
        len(lines),
    )


def statistics(text: Column) -> Column:
    """The COUNTS of whole texts as a struct of longs."""

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([counts_of(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=list(COUNTS))

    return count(text)


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.ratio] > self.threshold if self.above else x[self.ratio] <= self.threshold

    def expression(self) -> Column:
        part, whole = (F.col(c) for c in RATIOS[self.ratio])
        value = F.when(whole > 0, part / whole).otherwise(0.0)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(next(iter(x.values()))), bool), *(c.covers(x) for c in rule)])


def grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Adds the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for ratio, values in x.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 99)))
            seen, of_bad = np.sort(values[inside]), np.sort(values[inside & bad])
            low = np.searchsorted(seen, cuts, "right"), np.searchsorted(of_bad, cuts, "right")
            for above, (all_, hits) in ((False, low), (True, (n - low[0], p - low[1]))):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(hits > 0, hits * (np.log2(hits / all_) - np.log2(p / n)), 0)
                if len(gains) and gains.max() > gain:
                    best, gain = Condition(ratio, above, float(cuts[gains.argmax()])), gains.max()
        if best is None:
            break
        rule += (best,)
        inside &= best.covers(x)
    return rule


def learn(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """An ordered list of rules that cover bad rows, each at least so precise on rows it wasn't grown on."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    part = np.random.default_rng(0).permutation(len(bad)) % 3 == 2
    while len(rules) < most and bad[left & ~part].sum() >= 5:
        rule = grow({k: v[left & ~part] for k, v in x.items()}, bad[left & ~part])
        test, truth = {k: v[left & part] for k, v in x.items()}, bad[left & part]

        def worth(r: Rule) -> float:
            hit = covered(r, test)
            return (truth[hit].sum() - (~truth[hit]).sum()) / max(hit.sum(), 1)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        hit = covered(rule, test)
        if not rule or hit.sum() == 0 or truth[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered(rule, x)
    return rules


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Rules from ``labels`` (doc_id, label: 0 marks bad documents) and ``docs`` (doc_id, text). No labels, no rules."""
    labels = labels.where("label in (0, 1)")
    share = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen labels number max_rows at most, so they are sent to the documents and not the other way round.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", statistics(F.col("text")).alias("s")).select("label", "s.*").toPandas()
    x = {k: np.where(rows[b] > 0, rows[a] / np.maximum(rows[b], 1), 0.0) for k, (a, b) in RATIOS.items()}
    return learn(x, (rows["label"] == 0).to_numpy())


def kept(rules: list[Rule]) -> Column:
    """True unless a rule covers the row. Reads the COUNTS as columns."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        hit = F.lit(True)
        for condition in rule:
            hit &= condition.expression()
        verdict = F.when(hit, False).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds the COUNTS, ``base_failed`` (under 50 words, or over half of them repeated) and ``kept`` to ``docs``.

    Columns of these names are replaced.
    """
    counted = docs.withColumn("_counts", statistics(F.col("text")))
    counted = counted.withColumns({c: F.col(f"_counts.{c}") for c in COUNTS}).drop("_counts")
    counted = counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return counted.withColumn("kept", ~F.col("base_failed") & kept(rules))
