"""The operators applied to a folder of corpus tables, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import alignment, article, boilerplate, bpe, disclosure, language, manifest, neighbours, packing, phrases, rules, simhash, topk


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizer builds."""
    tokenizer = bpe.read_tokenizer(spark)
    coded = table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), bpe.read_tokenizer(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = table(spark, folder, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from the nearest labelled ones outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~language.held_out(F.col("doc_id")))
    scored = neighbours.score(docs, neighbours.train(docs, labels))
    return scored.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~language.held_out(F.col("doc_id")))
    return rules.judge(docs, rules.train(docs, labels)).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities' spans, and all spans."""
    found = disclosure.find(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("entities", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, other)) for other in disclosure.PATTERNS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for kind, n in zip(disclosure.PATTERNS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(F.concat("entities", "terms")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", article.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share, and how many lines it lost."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(docs, removed="n_removed").select("doc_id", "text", "n_removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, and whether a check notices that ``n_chars`` was raised by one in about a seventh of them."""
    docs = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    raised = [(F.col(c).cast("decimal(38,0)") + 1) if c == "n_chars" else F.col(c) for c in columns]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, manifest.row_hash(raised))
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), manifest.row_hash([F.col(c) for c in columns]).alias("digest"), tampered.alias("candidate"))
    return manifest.prove(leaves).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of ten words that benchmark items hold too, and which items these are."""
    found = phrases.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are in the corpus."""
    return alignment.agreement(table(spark, folder, "documents"), alignment.read_vocabularies(spark))
