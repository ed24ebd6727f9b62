"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontaminate import benchmark_leaks
from .html_text import extract_pages
from .mixing import mixing_plan
from .outlier_rules import quality_verdicts
from .repeated_passages import remove_repeats
from .rule_ensemble import score_quality
from .secret_scan import scan_secrets
from .simhash import near_duplicates
from .token_alignment import align_documents
from .toxicity import score_toxicity
from .word_classes import score_texts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 400 bytes that occur twice are removed."""
    cut = remove_repeats(spark, _table(spark, root, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from learned rules over its statistics."""
    return score_quality(spark, _table(spark, root, "documents"), _table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document from its nearest labelled examples."""
    return score_toxicity(spark, _table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to read how often, and in what order, for evenly weighted sources."""
    return mixing_plan(spark, _table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the fixed limits and the outlier test on each document."""
    return quality_verdicts(spark, _table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(spark, _table(spark, root, "documents"), shingle=3, radius=2)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document."""
    return scan_secrets(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur inside documents."""
    return benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return extract_pages(_table(spark, root, "pages"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a bigram model of word classes."""
    return score_texts(spark, _table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document.

    ``tokenizers`` is the folder of the vocabulary files, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(
        spark,
        _table(spark, root, "documents"),
        byte_level=f"{folder}/byte_bpe_50k.json",
        pieces=f"{folder}/piece_bpe_32k.model",
    )
