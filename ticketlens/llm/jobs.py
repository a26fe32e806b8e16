"""Jobs over whole tables, each a function of the session and the folder that
holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import byte_pairs, filter_audit, mixing, ngram_join, personal_data, pieces, quality, repeats, resampling, vectors, warc
from ticketlens.sources.sinks import output_path
from ticketlens.sources.tables import read_table


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge_documents(read_table(spark, tables_dir, "documents"), with_text=False)
    return judged.select("doc.doc_id", *(c for c in judged.columns if c != "doc"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what stands
    there as written, and all spans with the disguised ones."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"), with_masked=False)
    plain = F.filter("spans", lambda s: s["as_written"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc.doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives
    back the text (NULL for a NULL text)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.sha1("text").alias("text_sha1"))
    decoded = pieces.decode(pieces.encode(docs, piece_model_path()), piece_model_path())
    return decoded.select(
        "doc.doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        "pieces",
        (F.sha1("decoded") == F.col("doc.text_sha1")).alias("lossless"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read the archives back and report
    each page's payload and whether it is a response or revisits another."""
    path = output_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    number = lambda column: F.substring_index(column, ":", -1).cast("long")
    return (
        warc.read_archives(spark, path)
        .where("problem IS NULL")
        .select(
            number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            number("refers_to").alias("refers_to"),
        )
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sizes(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with similar sets of word 4-grams."""
    return ngram_join.join_by_ngrams(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest
    of the others."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return vectors.link_vectors(read_table(spark, tables_dir, "embeddings"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes per source, in every order and step."""
    failed = filter_audit.failed_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(failed, "ABCDE")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the bytes that
    they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc.doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution of words,
    and the rank of those drawn by it."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
