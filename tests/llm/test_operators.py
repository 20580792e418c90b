"""Each corpus operator against a brute-force version or a known answer, on small rows with odd ones among them.

All texts, addresses, numbers and pages here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barforge.llm import article, boilerplate, bpe, disclosure, language, neighbours, packing, rules, simhash, topk

ODD_TEXTS = [None, "", " \n\t ", "a", "é" * 3000, "same text here again", "same text here again", "don't 42 <|endoftext|> ΣΑΣ 日本 😀", "x " * 20_000]


def documents(spark, texts, **extra):
    """Rows with ids, null among them, and columns whose names operators also use."""
    rows = [(None if i == 3 else i, t, "en" if i % 2 else None, f"s{i % 12}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.read_tokenizer(spark)


def test_ids_and_texts_equal_the_tokenizer_library(spark, tokenizer):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(0)
    texts = ODD_TEXTS + ["".join(rng.choice("aAbe thing's.,!?-12 é\n") for _ in range(rng.randrange(300))) for _ in range(200)] + ["ab" * 900]
    coded = documents(spark, texts).select("text", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    for r in coded.select("text", "ids", bpe.decode(F.col("ids"), tokenizer).alias("back")).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)


def test_packs_hold_every_piece_once_without_gaps(spark, tokenizer):
    docs = documents(spark, ODD_TEXTS * 3)
    rows = packing.pack_documents(docs, tokenizer, capacity=64, keep=("doc_id", "score")).toPandas()
    assert rows.groupby("score")["length"].sum().eq(rows.groupby("score")["doc_tokens"].max()).all()
    assert rows["score"].nunique() == len(ODD_TEXTS) * 3
    for _, pack in rows.sort_values("offset").groupby("sequence_id"):
        assert pack["length"].sum() <= 64
        assert (pack["length"].cumsum() - pack["length"]).tolist() == pack["offset"].tolist()
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_patterns_keep_the_histogram():
    rng = np.random.default_rng(0)
    histogram = Counter(rng.integers(1, 2049, 5000).tolist())
    patterns = packing.shortest_pack_first(histogram)
    placed = Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == histogram


WORDS = {"en": "the of and house water green morning", "de": "der und nicht haus wasser grün morgen", "fr": "le et dans maison eau verte matin"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[k].split(), k=12)), k) for i, k in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs.where(language.held_out(F.col("doc_id"))), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    odd = language.identify(documents(spark, [*ODD_TEXTS, "12 34 !!"]), model).toPandas().set_index("text")
    assert odd["lang_pred"].get("12 34 !!") == "und" and odd["score"].get("") == 0.0 and odd["score"].between(0, 1).all()
    untaught = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs.limit(5), untaught).collect()} == {"und"}


class CountsTexts:
    """Stands in for a language model: the score is the number of texts that it was given at once."""

    def predict(self, texts):
        return ["en"] * len(texts), [float(len(texts))] * len(texts)


def test_language_is_told_for_few_texts_at_once(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").cast("string").alias("text"))
    scores = [r["score"] for r in language.identify(docs, CountsTexts()).collect()]
    assert len(scores) == 3000 and max(scores) <= 256


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS["en"].split(), k=60)) if i % 3 else "&&& ".join(rng.choices(WORDS["en"].upper().split(), k=60)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    taught = ~language.held_out(F.col("doc_id"))
    labels = docs.where(taught).select("doc_id", "label")
    found = neighbours.score(docs.where(~taught), neighbours.train(docs.drop("label"), labels)).toPandas()
    assert ((found["score"] >= 0.7) == (found["label"] == 1)).mean() > 0.95
    odd = neighbours.score(documents(spark, ODD_TEXTS), neighbours.train(docs.drop("label"), labels)).toPandas()
    assert len(odd) == len(ODD_TEXTS) and odd["score"].between(0, 1).all()
    assert neighbours.train(docs.drop("label"), labels.limit(0)).prior == 0.5

    learned = rules.train(docs.drop("label"), labels)
    judged = rules.judge(docs.where(~taught), learned).toPandas()
    assert not judged["kept"][judged["label"] == 0].any()
    assert not rules.train(docs.drop("label"), labels.limit(0))
    odd = rules.judge(documents(spark, ODD_TEXTS), learned).toPandas()
    assert len(odd) == len(ODD_TEXTS) and not odd["kept"][odd["n_words"] < 50].any()


def test_repeated_words_are_counted_once():
    assert rules.repeated_words("a b c d a b c".split()) == 6
    assert rules.repeated_words("a a a a".split()) == 4
    assert rules.counts_of("x\nx\n\n\ny")[3] == 1


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijkl", k=60)) for _ in range(40)]
    texts = ODD_TEXTS + base + [t[:-1] + "z" for t in base] + base[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = simhash.near_duplicates(docs).toPandas().set_index("doc_id")
    prints = [simhash.fingerprint_of(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == group:
            break
        group = new
    assert [got["component_id"][i] for i in range(len(texts))] == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_of_copies_stays(spark):
    rows = [(7, "one text that was loaded twice"), (7, "one text that was loaded twice"), (9, "one text that was loaded twice"), (None, "one text that was loaded twice")]
    rows += [(None, "another text without any id at all")] * 3 + [(5, "a third text that stands alone here")]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[7]], key=str)


def test_fingerprints_four_bits_apart_share_a_key():
    rng = np.random.default_rng(0)
    patterns = simhash.golay_patterns()
    a = rng.integers(-(2**63), 2**63 - 1, 3000)
    for _ in range(3):
        b = a ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), rng.integers(0, 64, (4, len(a)))), axis=0)
        keys = [dict.fromkeys(a.tolist(), frozenset()), dict.fromkeys(b.tolist(), frozenset())]
        for side, values in zip(keys, (a, b), strict=True):
            key, code = simhash.keys_of(values, patterns)
            order = np.argsort(code, kind="stable")
            names, starts = np.unique(code[order], return_index=True)
            side.update(zip(names.tolist(), map(frozenset, np.split(key[order], starts[1:])), strict=True))
        assert all(keys[0][x] & keys[1][y] for x, y in zip(a.tolist(), b.tolist(), strict=True))


def test_personal_data_is_masked_with_the_terms_that_reveal_it(spark):
    rng = random.Random(4)
    filler = "please write again today about the green house by the water soon".split()

    def text(i):
        near = "Zebulon zq.one@mail.example.com" if i % 10 == 0 else "nobody"
        return " ".join([*rng.choices(filler, k=12), near, *rng.choices(filler, k=12)])

    texts = [*ODD_TEXTS, "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.256 or 10.0.0.25; +1 (555) 010-9999", *map(text, range(200))]
    clean = disclosure.sanitise(documents(spark, texts)).toPandas().set_index("score")["text"]
    assert clean[9] == "card <CARD>, not 4111 1111 1111 1112; 10.0.0.256 or <IP>; <PHONE>"
    assert clean[0] is None and clean[7] == ODD_TEXTS[7] and len(clean) == len(texts)
    assert "<TERM> <EMAIL>" in clean[10] and "Zebulon" not in "".join(clean.dropna())
    found = disclosure.find(documents(spark, texts)).where("score = 9").first()
    assert [(s["kind"], s["start"]) for s in found["entities"]] == [("ip", texts[9].index("10.0.0.25;")), ("card", 5), ("phone", texts[9].index("+"))]


def test_no_key_is_missed_by_the_bitmap(spark):
    docs = spark.range(3000).select(F.struct(F.col("id").alias("a"), (F.col("id") * 7).alias("b")).alias("of"), "id")
    keys = docs.where("id % 3 = 0").select(F.col("of").alias("key"))
    flags = {r["id"]: r["maybe"] for r in disclosure.with_membership(docs, "of", keys, "maybe").collect()}
    assert len(flags) == 3000 and all(flags[i] for i in range(0, 3000, 3))
    assert sum(flags.values()) < 1010
    assert not any(r["maybe"] for r in disclosure.with_membership(docs, "of", keys.limit(0), "maybe").collect())


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    rng = random.Random(5)
    filler = "please write again today about the green house by the water soon".split()
    letters = [" ".join(["Dear Zebulon", *rng.choices(filler, k=40), "zq.one@mail.example.com"]) for _ in range(5)]
    texts = [*letters, "Zebulon was here", *(" ".join(rng.choices(filler, k=40)) for _ in range(200))]
    docs = documents(spark, texts)
    clean = disclosure.sanitise(docs).toPandas().set_index("score")["text"]
    assert "Zebulon" not in "".join(clean) and clean[5] == "<TERM> was here" and clean[0].endswith(" <EMAIL>")
    found = disclosure.find(docs).where("score = 5").first()
    assert [(s["value"], s["start"], s["end"]) for s in found["terms"]] == [("zebulon", 0, 7)]
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_entities_are_masked_whole_where_spans_overlap(spark):
    rng = random.Random(6)
    filler = "please write again today about the green house by the water soon".split()
    texts = [" ".join([*rng.choices(filler, k=9), "anna +1 555 010 9999 anna.k99@mail.example", *rng.choices(filler, k=9)]) for _ in range(5)]
    texts += ["10.0.0.25@mail.example or +1 555 0109999.k@mail.example", *(" ".join(rng.choices(filler, k=40)) for _ in range(200))]
    clean = disclosure.sanitise(documents(spark, texts)).toPandas().set_index("score")["text"]
    assert all("<TERM> <PHONE> <EMAIL>" in clean[i] for i in range(5))
    assert clean[5] == "<EMAIL> or <PHONE>"


def test_lines_of_many_sites_go_but_copies_stay_whole(spark):
    texts = [f"own words of page {i} which are long enough\n  Read our newsletter \nmore of page {i}" for i in range(24)] + ["Read our newsletter", None, ""]
    clean = boilerplate.remove_shared_lines(documents(spark, texts), removed="gone").toPandas().set_index("score")
    assert clean["text"][5] == "own words of page 5 which are long enough\nmore of page 5" and clean["gone"][5] == 1
    assert clean["text"][24] == "Read our newsletter" and clean["text"][25] is None and clean["text"][26] == ""
    assert boilerplate.remove_shared_lines(documents(spark, texts), sites=13).where("text like '%newsletter%'").count() == 25


def test_shared_lines_go_from_short_pages_and_stay_in_syndicated_texts(spark):
    notice, story = "All of this long notice stands on every one of our pages", "first line of a story\nsecond line of a story"
    texts = [f"{notice}\npage {i}" for i in range(12)] + [f"{story}\n{notice}" if i % 2 else story for i in range(12)] + [f"{story}\nseen here"] + [f"first line of a story\nby {i}" for i in range(12)]
    texts += [f"Contact\nown {i}" for i in range(12)] + ["Contact\n\nfirst line of a story"]
    clean = boilerplate.remove_shared_lines(documents(spark, texts), removed="gone").toPandas().set_index("score").sort_index()
    assert clean["text"][:12].tolist() == [f"page {i}" for i in range(12)] and clean["gone"][:12].eq(1).all()
    # The story is on twelve sites, with the notice on only six of them.
    assert clean["text"][12] == story and clean["gone"][12] == 0 and clean["text"][13] == "" and clean["gone"][13] == 3
    assert clean["text"][24] == "seen here" and clean["text"][len(texts) - 1] == "" and clean["gone"][len(texts) - 1] == 2


def test_article_text_without_page_furniture():
    prose = "The cat sat on the mat and it was the best of all the mats that were in the house of the man."
    page = f"""<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on the site to give you the best of it and for the ads that we show</div>
    <article><h1>A&amp;B</h1><p>{prose}<p>Short &eacute;.<br>End</article><section id=comments><p>{prose}</section><footer>&copy; us</footer>"""
    assert article.main_text(page) == f"A&B\n{prose}\nShort é. End"
    assert article.main_text(None) == article.main_text("") == ""


def test_scripts_and_open_heads_hide_no_article():
    prose = "The cat sat on the mat and it was the best of all the mats that were in the house of the man."
    script = "<script>for(i=0;i<a.length;i++){f(i)}</script>"
    assert article.main_text(f"<html><head><title>a <b</title></head><body>{script}<article><p>{prose}</p></article>{script}</body>") == prose
    assert article.main_text(f"<html><head><meta charset=utf-8><title>T</title>{script}<body><article><p>{prose}</p></article>") == prose
    assert article.main_text(f"<head><title>T</title><article><p>{prose}</p></article>") == prose


def test_prose_in_languages_without_listed_stop_words():
    for prose in ("Кошка сидела на коврике у окна и смотрела, как во дворе медленно падает первый снег этой зимы.", "猫坐在窗边的垫子上看着院子里慢慢落下的今年冬天的第一场雪。" * 4):
        page = f"<body><nav><a href=/>Home</a></nav><div><p>{prose}</p><p>2027</p><p>{prose}</p></div><footer>{prose}</footer>"
        assert article.main_text(page) == f"{prose}\n2027\n{prose}"


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=9).round(1).tolist()) for i in range(300)] + [(i, [0.5] * 9) for i in range(300, 340)]
    odd = [(900, None), (901, [None] * 9), (902, [float("nan")] * 9), (903, [float("inf")] * 9), (904, []), (None, [9.0] * 9), (905, [1.0, 2.0])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    got = topk.top_scores(rows, rows.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 340, 50):
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want
    assert topk.top_scores(rows, rows.limit(0), k=5).count() == 0


def test_digest_of_no_ids(spark, tokenizer):
    row = documents(spark, [None]).select(F.sha2(bpe.encode(F.col("text"), tokenizer), 256).alias("d")).first()
    assert row["d"] == hashlib.sha256(b"").hexdigest()


def test_layout_classes_and_page_wide_forms_hide_no_article():
    prose = "Many people walked to the river in the morning and they saw that it was high, so the path by the water was closed for all of them."
    assert article.main_text(f'<div class="has-sidebar"><article><p>{prose}</p></article></div>') == prose
    form = f'<form id="page"><nav>To the menu</nav><article><p>{prose}</p><form>{prose}</form></article><footer>{prose}</footer></form>'
    assert article.main_text(form) == prose
    assert article.main_text(f'<article><header class="entry-header"><h1>River</h1></header><p>{prose}</p></article>') == f"River\n{prose}"


def test_language_stage_keeps_the_columns_of_documents(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr", 7, "x", "y") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, _language string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
