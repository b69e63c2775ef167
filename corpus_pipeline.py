"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and each table in
between is written, so a run can be followed and continued stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.llm import contamination, language, near_text, packing, substrings
from riskfold.llm.queries import tokenizer_definition
from riskfold.llm.tables import packed, unpacked, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letters go.

    If no row names its language, none can be learned, and every text with letters stays.
    """
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(language.has_letters())
    return docs.where(language.language_of(model)["lang"] != language.UNDETERMINED)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, with the smallest id in the group."""
    return near_text.without_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; a document may end up empty."""
    return substrings.remove_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = contamination.find_passages(packed(docs, "text"), benchmark)
    return unpacked(found.where("found.n_hit = 0"), docs.columns, "text")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    # Workers still hold memory of the stages before, so they remember fewer words here.
    return packing.pack_documents(docs, tokenizer_definition(), words=150_000)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
