"""From raw documents to token ids, in stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last returns token ids. Between stages
the rows are written to the shared folder and read again, so a lost executor
costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import mixing, ngram_join, personal_data, pieces, quality
from ticketlens.llm.jobs import piece_model_path
from ticketlens.sources.sinks import stored
from ticketlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and common lines."""
    return quality.apply_quality_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word n-grams."""
    return ngram_join.keep_one_of_each(docs, ngram=5, threshold=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put labels in place of personal data."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled token ids of every document."""
    encoded = pieces.encode(docs, piece_model_path())
    return encoded.select("doc.doc_id", "doc.source", "pieces")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
