"""The training-text operators applied to the tables of one data folder.

Each function takes the session and the folder and returns one row per
document (or conversation, or page) with the columns its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm import (
    byte_merges,
    curriculum,
    language_evidence,
    length_histogram,
    piece_transducer,
    quality_cascade,
    sharding,
    simhash_groups,
    target_sampling,
    token_files,
    words,
)
from lineflow.llm.stored import stored
from lineflow.sources.tables import read_table
from lineflow.workspace import run_folder


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: near-duplicate group of every document.

    Four-word shingles; fingerprints link at four or fewer differing bits.
    """
    groups = simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash_groups.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, the base test and the verdict of every document.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken_rule``.
    """
    judged = quality_cascade.judge(read_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("*", F.col("broken_rule").isNull().alias("kept"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every page.

    ``doc_id`` (documents) or ``page_id`` (pages), ``language, confidence,
    accepted``. A document's source stands for its host; pages add the
    language that their markup declares and the suffix of their address. The
    text model is fitted on a bounded sample of labelled documents.
    """
    documents, pages = read_table(spark, folder, "documents"), read_table(spark, folder, "pages")
    no_id, nothing = F.lit(None).cast("long"), F.lit(None).cast("string")
    host, html = language_evidence.host_of(F.col("url")), F.col("html")
    rows = documents.select("doc_id", no_id.alias("page_id"), "text", F.col("source").alias("host"), nothing.alias("declared")).unionByName(
        pages.select(
            no_id.alias("doc_id"),
            "page_id",
            language_evidence.visible_text(html).alias("text"),
            host.alias("host"),
            language_evidence.declared_in(html).alias("declared"),
        )
    )
    model = language_evidence.fit_text_model(documents)
    return language_evidence.identify(rows, model, ["doc_id", "page_id"], host=F.col("host"), declared=F.col("declared"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order.

    ``doc_id, size, source_size, target, taken, moments``; documents that the
    mix leaves out come last. Sources weigh 1, 2 and 3 in turn.
    """
    documents = read_table(spark, folder, "documents")
    sized = stored(documents.select("doc_id", "source", words.word_count(F.col("text")).alias("size")), "word-counts")
    mixed = curriculum.mix(sized, curriculum.repeating_weights(sized), ends=(0.5, 1.0))
    taken = (F.col("size") * F.size("moments")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "moments").orderBy(
        F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes that keep equal texts together.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A document's
    size is that of its text in UTF-8 plus one for the end.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    shards = sharding.balanced_shards(stored(digests, "text-digests"), "text_hash", "size", ["doc_id", "text_hash"])
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the documents' token counts, with what truncation to each length would keep."""
    counts = length_histogram.token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return length_histogram.length_histogram(counts)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its token file."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    rows = token_files.read_token_files(spark, path)
    summed = token_files.with_starts(token_files.with_checksums(rows), rows)
    return summed.select("doc_id", "start", "n_tokens", "ids_crc32")


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_pieces, piece_ids, decoded_text`` of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = piece_transducer.with_pieces(documents, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded_text")


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, in byte-level tokens.

    The hashes are those of the decimal ids joined by commas and of the decoded text.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_merges.with_byte_tokens(documents, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: a tenth of the longer documents, drawn by likeness to ``benchmark``."""
    drawn = target_sampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
