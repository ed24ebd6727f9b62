"""Cleaning a corpus in stages: quality, near duplicates, benchmark leaks, secrets, mixture.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it kept and ``root``
the folder of all tables, and returns the documents it keeps. ``run`` applies the stages one after
the other to the documents of a folder; every stage's result is written as Parquet below the shared
checkpoint folder and read again by the next, so a lost executor never repeats an earlier stage. It is
removed once the next stage is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontaminate import drop_contaminated
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.outlier_rules import keep_good_documents
from ledgerloom.llm.secret_scan import redact_secrets
from ledgerloom.llm.simhash import keep_one_per_group
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources.sinks import remove_own_folder


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a fixed limit or are outliers of their language and source."""
    return keep_good_documents(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(spark, docs, shingle=3, radius=2)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut secrets out of the texts."""
    return redact_secrets(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_documents(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` after all stages; only the last stage's table stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
    return docs
