"""The corpus pipeline on whole tables, without rows or labels, and with columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lineflow.llm import language_evidence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_give_an_empty_table_for_an_empty_one(spark, scratch, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), scratch).collect() == []


def test_rows_without_any_label_are_kept_without_a_language(spark):
    docs = spark.createDataFrame([(1, "the and of", None, "a", 10), (2, None, None, None, None)], SCHEMA)
    found = language_evidence.identify(docs, language_evidence.fit_text_model(docs), ["doc_id"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, None, None, False), (2, None, None, False)]


def test_whole_pipeline_keeps_the_training_order(spark, sf001):
    found = corpus_pipeline.run(spark, sf001).orderBy("moment", "doc_id").collect()
    documents = {r.doc_id: r for r in spark.read.parquet(sf001 + "/documents.parquet").collect()}
    assert len(found) > 300 and all(r.decoded_text == documents[r.doc_id].text and r.piece_ids for r in found)
    assert 0 <= found[0].moment < 0.05 and 0.95 < found[-1].moment <= 1


def test_columns_named_like_the_stages_own_stay(spark, sf001):
    own = {name: f"own {name}" for name in ("n_words", "size", "accepted", "_text", "language", "source_size")}
    docs = spark.read.parquet(sf001 + "/documents.parquet").withColumns({name: F.lit(value) for name, value in own.items()})
    docs = docs.withColumn("n_words", F.concat(F.lit("own "), F.col("doc_id"))).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        rows = found.select("doc_id", *own).distinct().collect()
        assert set(docs.columns) <= set(found.columns) and rows
        assert all(r.asDict() == {**own, "doc_id": r.doc_id, "n_words": f"own {r.doc_id}"} for r in rows)
