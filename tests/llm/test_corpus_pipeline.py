"""Stages of the corpus pipeline on odd corpora."""

from __future__ import annotations

import corpus_pipeline


def test_texts_stay_if_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "123 ?!", None), (4, None, None), (None, "слова", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert {row.doc_id for row in kept.collect()} == {1, 2, None}


def test_columns_of_any_name_and_odd_rows_pass_through(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(60))
    benchmark = " ".join(f"item{k}" for k in range(12))
    texts = [
        (1, f"first {passage} end one"), (2, f"{' '.join(f'own{k}' for k in range(60))} {passage} with another end"), (3, " ".join(f"same{k}" for k in range(30))),
        (4, " ".join(f"same{k}" for k in range(30))), (4, " ".join(f"same{k}" for k in range(30))), (5, f"it holds {benchmark} indeed"),
        (None, "no id at all"), (6, None), (7, ""), (8, "123 ?!"), (9, "long " * 100_000),
    ]
    clashing = ("repeats", "repeats_key", "near_text_row", "benchmark_passages", "found", "others", "row", "a b")
    names = ", ".join(f"`{name}` string" for name in clashing)
    documents = spark.createDataFrame([(*row, "en", *clashing) for row in texts], f"doc_id long, text string, lang string, {names}")
    spark.createDataFrame([("q1", benchmark)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    rows = kept.collect()
    assert sorted(str(row.doc_id) for row in rows) == ["1", "2", "3", "9", "None"]
    assert all(tuple(row)[3:] == clashing for row in rows)
    assert passage not in "".join(row.text for row in rows)
