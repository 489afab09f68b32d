"""The text operators applied to the stored tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (decontamination, filter_audit, html_text, language_id, license_index, mixing,
                         pivot_clusters, quality_rules, secret_scan, simhash, subword_model)
from stratus.sources.tables import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

# Shares of the tokens that a training mix should have per domain of labelled documents.
DOMAIN_TARGETS = {"good": 0.85, "plain": 0.14, "toxic": 0.01}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(read_table(spark, folder, DOCUMENTS))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "boilerplate_words")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, DOCUMENTS))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and from how many items."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, folder, BENCHMARK))
    items = F.array_sort(F.array_distinct(F.transform("hits.item_id", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: toxic, or else good or plain by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return read_table(spark, folder, LABELS).select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is to be seen so that the corpus meets the domain targets."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    return mixing.mix_to_targets(docs, labelled_domains(spark, folder), DOMAIN_TARGETS).select(
        "doc_id", "n_tokens", "posteriors", "rate")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under word counts and under the subword model."""
    return subword_model.score_documents(read_table(spark, folder, DOCUMENTS), subword_model.vocabulary_weights())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and how closely it follows a known notice."""
    found = license_index.find_licenses(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.pos").alias("first_word"), F.array_max("phrases.pos").alias("last_word"),
                        joined(F.col("phrases.label")).alias("base_labels"),
                        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
                        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """Where every document holds credentials, by known patterns and by learned formats.

    Formats are learned from the pattern matches and from ``labelled`` (``kind``, ``value``), if given.
    """
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    examples = secret_scan.pattern_credentials(docs)
    if labelled is not None:
        examples = examples.unionByName(labelled.select("kind", "value"))
    automata = secret_scan.learn_formats(examples)
    # Out of a generator, so that the columns below do not scan the texts again.
    found = secret_scan.find_secrets(docs, automata).select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(spans(known), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(read_table(spark, folder, PAGES).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, and how closely the clusters fit."""
    found = pivot_clusters.cluster_vectors(read_table(spark, folder, EMBEDDINGS))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from the other documents' labels."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "lang")
    return language_id.identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes per language, at every step of every order."""
    return filter_audit.audit_filters(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS))
