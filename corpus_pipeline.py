"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashrisk.llm import mixing, near_duplicates, packing, quality, secrets
from crashrisk.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, SIMHASH_MAX_DISTANCE, SIMHASH_SHINGLE_WORDS, SOURCE_WEIGHTS, documents_in
from crashrisk.llm.tokens import tokenizer_json
from crashrisk.workspace import materialize

ROW_ID = "__row_id"


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs, docs.columns).where("verdict.kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents go by a hash of id and text, so that different texts with one id, or without any, count as different documents.
    """
    row_id = F.xxhash64("doc_id", "text")
    prints = near_duplicates.simhash_fingerprints(docs.withColumn(ROW_ID, row_id), SIMHASH_SHINGLE_WORDS, id_col=ROW_ID)
    groups = near_duplicates.near_duplicate_groups(prints, SIMHASH_MAX_DISTANCE, id_col=ROW_ID)
    first = groups.where(F.col(ROW_ID) == F.col("component_id")).select(ROW_ID)
    return docs.withColumn(ROW_ID, row_id).join(first, ROW_ID, "left_semi").dropDuplicates([ROW_ID]).drop(ROW_ID)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its weight."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_json(), END_OF_DOCUMENT, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; the last one's result."""
    docs = documents_in(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
