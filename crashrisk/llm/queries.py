"""Jobs over the ``documents``, ``pages`` and ``embeddings`` tables, one per operator: (spark, data folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashrisk.llm import language, mixing, near_duplicates, packing, quality, repeated_passages, secrets, token_alignment, token_counts, url_rules, whitening
from crashrisk.llm.tokens import tokenizer_json

SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 3
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
BASE_SECRET_KINDS = ("assign", "access", "hex")
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
WHITENED_COMPONENTS = 8


def documents_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    prints = near_duplicates.simhash_fingerprints(documents_in(spark, data_dir), SIMHASH_SHINGLE_WORDS)
    groups = near_duplicates.near_duplicate_groups(prints, SIMHASH_MAX_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens each context limit holds, from the exact lengths of all documents."""
    lengths = token_counts.token_lengths(documents_in(spark, data_dir), tokenizer_json())
    return token_counts.length_histogram(lengths)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(documents_in(spark, data_dir), tokenizer_json(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's size and target."""
    plan = mixing.planned_copies(documents_in(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document: counts by kind, and their places."""
    found = secrets.scan_secrets(documents_in(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRET_KINDS]
    base = listed(of_kinds(*BASE_SECRET_KINDS))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    judged = quality.judge_quality(documents_in(spark, data_dir), ["doc_id"])
    return judged.select("row.doc_id", *(f"verdict.{c}" for c in (*quality.COUNTS, "base_failed", "kept", "bits")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labels outside a held-out quarter."""
    docs = documents_in(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    predicted = language.predicted_languages(docs, ~F.col("held_out"))
    return predicted.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    kept = repeated_passages.remove_repeated_passages(documents_in(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual its pairs of tokens are in the corpus."""
    vocabularies = map(token_alignment.vocabulary_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    report = token_alignment.alignment_report(documents_in(spark, data_dir), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return report.withColumn("groups_sha256", digest).drop("groups")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by a list of hosts and paths and by rules mined from it."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "confidence")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, with mean 0, variance 1 and no correlation."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return whitening.whiten(vectors, WHITENED_COMPONENTS).withColumn("deviation", F.col("deviation").try_cast("long"))
