"""A training corpus from raw documents: language filter, boilerplate lines, near copies, personal data, packing.

Each stage takes (spark, docs, folder) and returns the documents it keeps with the columns it
got; the last one returns packed sequences. ``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import boilerplate, bpe, disclosure, language, packing, simhash
from barforge.llm.columns import unused
from barforge.session import fresh_folder, materialize


def with_sizes(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those whose language the model can't tell (probability under 0.35)."""
    predicted, sure = unused(docs, "_predicted"), unused(docs, "_sure")
    scored = language.identify(docs, language.train(docs), (predicted, sure))
    return scored.where((F.col(predicted) != language.UNKNOWN) & (F.col(sure) >= 0.35)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that ten or more sources share. No document goes."""
    return with_sizes(boilerplate.remove_shared_lines(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id, or any where no id is set or several rows share it."""
    row = unused(docs, "_row")
    # Stored, so that every later read sees the same numbers.
    docs_by_row = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = simhash.near_duplicates(docs_by_row.select(rank.alias("doc_id"), "text"))
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("first_row"))
    # A hash table of rows for each partition: sorting whole texts for a merge join would spill them.
    return docs_by_row.join(first.hint("shuffle_hash"), F.col(row) == F.col("first_row"), "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data and the terms that reveal it. No document goes."""
    return with_sizes(disclosure.sanitise(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packing.pack_documents(docs, bpe.read_tokenizer(spark))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
