"""Hashed character n-gram counts of whole documents, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters counted together: bounds the memory of a group of ordinary documents.
GROUP_CHARS = 500_000
GROUP_DOCS = 64


def groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in groups of bounded size; a longer text is a group by itself."""
    group, size = [], 0
    for text in texts:
        if group and (size + len(text) > GROUP_CHARS or len(group) == GROUP_DOCS):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts in a row, and the number of the text each belongs to."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return points, np.repeat(np.arange(len(texts)), [len(t) for t in texts])


def hashed_counts(symbols: np.ndarray, text: np.ndarray, texts: int, orders: range, bits: int) -> np.ndarray:
    """Counts of the n-grams of the given orders in 2**bits hashed columns, one row per text."""
    counts = np.zeros(texts << bits, np.int64)
    code = np.zeros(len(symbols), np.uint64)
    row = text.astype(np.int64) << bits
    for n in range(1, orders.stop):
        if len(symbols) < n:
            break
        code = code[: len(symbols) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + symbols[n - 1 :] + np.uint64(1)
        if n in orders:
            mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            whole = row[: len(code)] == row[n - 1 :]
            at = row[: len(code)] + (mixed >> np.uint64(64 - bits)).astype(np.int64)
            counts += np.bincount(at[whole], minlength=len(counts))
    return counts.reshape(texts, -1)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF rows with logarithmic term frequencies; empty rows stay zero."""
    x = np.log1p(counts, dtype=np.float32) * idf
    norm = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x / np.where(norm > 0, norm, 1)[:, None]


def inverse_frequency(documents: int, containing: np.ndarray) -> np.ndarray:
    """Smoothed inverse document frequencies."""
    return (np.log((1 + documents) / (1 + containing)) + 1).astype(np.float32)
