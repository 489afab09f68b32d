"""Prepares a training corpus from the documents table, stage by stage.

Every stage takes the documents that its predecessor kept and returns the same
columns; the last adds how often each document is to be seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.decontamination import find_contamination
from stratus.llm.line_templates import drop_recurring_lines
from stratus.llm.mixing import mix_to_targets
from stratus.llm.quality_rules import apply_quality_rules
from stratus.llm.queries import BENCHMARK, DOCUMENTS, DOMAIN_TARGETS, labelled_domains
from stratus.llm.simhash import one_per_group
from stratus.session import job_folder
from stratus.sources.tables import read_table


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the text taken from column ``text`` and ``n_chars`` counted anew."""
    docs = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's boilerplate lines."""
    return with_text(apply_quality_rules(docs).where("kept"), "clean_text", docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return with_text(drop_recurring_lines(docs), "text", docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = find_contamination(docs, read_table(spark, folder, BENCHMARK))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the rate at which they are to be seen; those with a rate of zero are left out."""
    return mix_to_targets(docs, labelled_domains(spark, folder), DOMAIN_TARGETS).where("rate > 0").select(
        *docs.columns, "posteriors", "rate")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages applied to the documents of ``folder``, each written to the shared work folder and read again."""
    work = job_folder(spark, "corpus")
    docs = read_table(spark, folder, DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{work}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{work}/{number}")
    return docs
