"""Phrase index, manifest and token alignment against brute-force versions, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm import alignment, manifest, phrases

ODD = [None, "", " ", "A", "a a a a a a a a a a a a", "é日本 x-y 42\n\n b  c ", "same text", "same text", "w " * 9000, " " * 6000 + "end", "▁ under"]
WORD = re.compile(phrases.WORD)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(n, size, letters="abcdeF", seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choice(letters) + rng.choice(letters) for _ in range(rng.randrange(size))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(None if i == 3 else i, t, "de" if i % 3 else None, i) for i, t in enumerate(ODD + random_texts(150, 120))]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, size int").repartition(3)


def test_passages_equal_a_plain_search(spark, documents):
    docs = documents.collect()
    items = [(1, None), (2, "a"), (None, "same text")] + [(i, t) for i, t in enumerate(random_texts(20, 30, seed=4), 10)]
    items += [(100 + i, " ".join(words(r["text"])[5:17])) for i, r in enumerate(docs) if len(words(r["text"])) > 30]
    found = phrases.contamination(documents, spark.createDataFrame(items, "item_id long, text string"), window=4, within=5).collect()
    held = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 3) if w else 0):
            held.setdefault(tuple(w[i : i + 4]), set()).add(str(item))
    want = []
    for r in docs:
        w, hit, names = words(r["text"]), set(), set()
        for n in range(1, 5):
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in held:
                    hit.update(range(i, i + n))
                    names |= held[tuple(w[i : i + n])]
        want.append((r["doc_id"], len(w), len(hit), sorted(names - {"None"})))
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_words"], r["n_hit"], r["items"])) for r in found)
    assert phrases.contamination(documents.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert phrases.contamination(documents, spark.createDataFrame([], "item_id long, text string")).agg(F.sum("n_hit")).first()[0] == 0


def test_words_that_stand_together_in_another_order(spark):
    docs = spark.createDataFrame([(1, "the red fox runs far"), (2, "fox the red"), (3, "red x x x x x x x x fox the"), (4, "fox red")], "doc_id long, text string")
    index = phrases.build_index(docs)
    asked = spark.createDataFrame([(["the", "red", "fox"],)], "phrase array<string>")
    found = phrases.find_phrases(index, asked, within=3).join(index.select(F.inline(F.arrays_zip("rows", "ids"))).toDF("row", "doc_id"), "row")
    assert {(r["doc_id"], r["start"]) for r in found.collect()} == {(1, 0), (2, None)}


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 12])
def test_proofs_equal_trees_built_at_once(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(5)
    leaves = [(None if i == 4 else i % 40, rng.choice([None, "", "a", "a", "b"]), hashed(str(i)), hashed("new") if i % 5 == 0 else None) for i in range(47)]
    leaves.append(leaves[7])
    found = manifest.prove(spark.createDataFrame(leaves, "id long, tree string, digest string, candidate string").repartition(3)).drop("verified").collect()

    def climb(nodes):
        """The root, and for each node the siblings on both sides, level by level."""
        ways, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for way, i in zip(ways, at, strict=True):
                way.append(("", "".join(nodes[i + 1 : i + 2])) if i % 2 == 0 else (nodes[i - 1], ""))
            nodes, at = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
        return nodes[0], ways

    trees = {}
    for leaf in sorted(leaves, key=lambda x: (x[0] is not None, x[0] or 0, x[2])):
        trees.setdefault(leaf[1], []).append(leaf)
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    within = {name: climb([leaf[2] for leaf in trees[name]]) for name in names}
    root, above = climb([within[name][0] for name in names])
    want = []
    for name, top in zip(names, above, strict=True):
        for leaf, way in zip(trees[name], within[name][1], strict=True):
            folded = leaf[3] or leaf[2]
            for left, right in way + top:
                folded = hashed(left, folded, right)
            want.append((leaf[0], leaf[2], within[name][0], root, hashed(*[side for sides in way + top for side in sides]), folded))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found)


def test_manifest_of_nothing_and_of_one_row(spark):
    leaf = spark.createDataFrame([(1, None, "x", None)], "id long, tree string, digest string, candidate string")
    assert manifest.prove(leaf.limit(0)).count() == 0
    assert manifest.prove(leaf).select("root", "proof_sha256", "verified").collect() == [("x", hashed(), True)]


def test_a_row_hash_tells_null_from_text_and_columns_apart(spark):
    rows = spark.createDataFrame([("é", None), ("-", "1"), (None, None)], "a string, b string").select(manifest.row_hash([F.col("a"), F.col("b")])).collect()
    assert [r[0] for r in rows] == [hashed("2:é", "-"), hashed("1:-", "1:1"), hashed("-", "-")]


@pytest.fixture(scope="module")
def vocabularies(spark):
    return alignment.read_vocabularies(spark)


def test_groups_of_merged_ends():
    rng = np.random.default_rng(1)
    for steps in (1, 3, 64):
        for _ in range(60):
            n = int(rng.integers(1, 80))
            a, b = (np.unique(np.r_[rng.integers(1, n + 1, int(rng.integers(0, 60))), n]) for _ in range(2))
            both = np.intersect1d(a, b)
            of_a, of_b = alignment.merged_groups(a, b, steps)
            assert of_a.tolist() == np.searchsorted(both, a).tolist() and of_b.tolist() == np.searchsorted(both, b).tolist()


def parsed(listed):
    pairs = [g.split("|") for g in listed.split(";")] if listed else []
    return [{"a": list(map(int, a.split(","))), "b": list(map(int, b.split(",")))} for a, b in pairs]


def test_alignment_equals_whole_texts_compared_by_the_libraries(spark, documents, vocabularies):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligner = alignment.built(*vocabularies.value)
    texts = documents.select("doc_id", "text", alignment.groups(F.col("text"), vocabularies).alias("groups")).collect()
    counts, linked = {}, []
    for r in ({"doc_id": i, "text": text, "groups": parsed(listed)} for i, text, listed in texts):
        a = first.encode(f" {r['text']}", add_special_tokens=False).ids if r["text"] else []
        b = second.encode(r["text"]) if r["text"] else []
        spelled = [b"".join(table[i] for i in ids) for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        if not a or spelled != [f" {r['text']}".encode()] * 2:
            assert r["groups"] == []
            linked.append((r["doc_id"], 0, 0, []))
            continue
        assert [i for g in r["groups"] for i in g["a"]] == a and [i for g in r["groups"] for i in g["b"]] == b
        ends = [set(np.cumsum([sum(len(table[i]) for i in g[side]) for g in r["groups"]]).tolist()) for table, side in ((aligner.a_bytes, "a"), (aligner.b_bytes, "b"))]
        every = [set(np.cumsum([len(table[i]) for i in ids]).tolist()) for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        assert ends[0] == ends[1] == every[0] & every[1]
        links = [(x, y) for g in r["groups"] for x in g["a"] for y in g["b"]]
        linked.append((r["doc_id"], len(a), len(b), links))
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
    assert sum(1 for x in linked if x[1]) > 150
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    want = [(i, a, b, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links)) for i, a, b, links in linked]
    found = alignment.agreement(documents, vocabularies)
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found.select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum").collect())
    assert alignment.agreement(documents.limit(0), vocabularies).count() == 0
