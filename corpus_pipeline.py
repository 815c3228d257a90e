"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as a table with the
columns of ``documents``, and hands on those it keeps; the last one encodes
them. ``run`` stores every stage's result in the session's shared folder, so a
lost executor costs one stage at most. The rows of the result are read in the
order of ``moment``.

An empty table passes all stages as an empty one. Columns beside those of
``documents`` stay as they are up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm import curriculum, language_evidence, piece_transducer, quality_cascade, simhash_groups, words
from lineflow.llm.queries import tokenizer_path
from lineflow.llm.stored import stored
from lineflow.sources.tables import read_table


def packed(docs: DataFrame, *names: str | Column) -> DataFrame:
    """All columns but the text as ``_doc`` beside those that a stage reads, so that its own columns replace none of them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), "text", *names)


def unpacked(found: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` again, and ``added`` ones."""
    return found.select(*["text" if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns], *added)


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified; those without letters or between languages go."""
    model = language_evidence.fit_text_model(docs)
    found = language_evidence.identify(packed(docs, "source"), model, ["_doc", "text"], host=F.col("source"))
    return unpacked(found.where("accepted"), docs)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule; null and empty texts do."""
    return unpacked(quality_cascade.judge(packed(docs), ["_doc", "text"]).where("broken_rule IS NULL"), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most four bits apart; of repeated rows, one."""
    groups = simhash_groups.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    firsts = groups.where("is_first").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    kept = hashed.join(firsts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for, with the ``moment`` of the training, 0 to 1, at which it is read."""
    docs = docs.drop("moment")
    sized = packed(docs, "doc_id", "source", words.word_count(F.col("text")).alias("size"))
    mixed = curriculum.mix(sized, curriculum.repeating_weights(docs), ends=(0.5, 1.0))
    return unpacked(curriculum.training_order(mixed), docs, "moment")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, lang, moment, piece_ids, decoded_text`` of every document; null texts have no pieces."""
    kept = [c for c in ("doc_id", "source", "lang", "moment") if c in docs.columns]
    return piece_transducer.with_pieces(docs.select(*kept, "text"), tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language ID", in_a_known_language),
    ("quality rules", of_good_quality),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", mixed_by_weight),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
