"""The corpus operators applied to whole tables; each function takes a session and the tables' folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    collocations,
    contamination,
    language,
    licenses,
    near_text,
    near_vectors,
    packing,
    passages,
    quality,
    substrings,
    token_files,
    toxicity,
)
from riskfold.llm.tables import id_remainder
from riskfold.session import new_run_dir

#: A score from which a label counts as 1.
ACCEPTED_SCORE = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """What each document shares with the benchmark items."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    found = contamination.find_passages(documents, _table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.starts").alias("passage_starts"),
        F.col("found.ends").alias("passage_ends"),
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each document is toxic; a third of the labels is held out."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, _table(spark, base, "labels").where(~held_out))
    return _scored(toxicity.with_toxicity(documents, model), held_out, F.col("score"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each document is of good quality; a quarter of the labels is held out."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 4) == 2
    model = quality.fit_quality(documents, _table(spark, base, "labels").where(~held_out))
    return _scored(documents, held_out, quality.quality_score(model))


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def stated_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document; a fifth of the known languages is held out."""
    documents = _table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    model = language.fit_language(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and group of each document among exact and near copies."""
    return near_text.near_duplicates(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of each document without byte strings that stand more than once."""
    return substrings.repeat_report(_table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of each embedding."""
    return near_vectors.link_vectors(_table(spark, base, "embeddings"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(_table(spark, base, "documents"), tokenizer_definition(), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold of each."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, base, "documents"), path, tokenizer_definition())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def word_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of each document without passages of 50 words that an earlier one holds."""
    found = passages.without_known_passages(_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations.collocations(_table(spark, base, "documents"))
