"""Quality rules for documents, with boilerplate lines found by their frequency within a host.

A document fails the base rules if it is short or repeats itself. Beyond
these, its lines are normalised and hashed, and each line's distinct texts are
counted per host. Lines that many texts of a host share are boilerplate (menus,
notices, sign-offs) and are removed, whatever their length; a document of which
too little remains is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import BLANK_CLASS, BLANKS, DIGIT_WORD, NOT_BLANK_CLASS, let, split_lines, split_words


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate in a host if it occurs in more than ``min_texts`` texts. Lines of fewer than
    ``min_words`` words recur by chance on large hosts: they must also be in more than ``min_share`` of the
    host's texts. A document that keeps less than ``keep_share`` of its words is depleted."""

    min_texts: int = 20
    min_share: float = 0.005
    min_words: int = 4
    keep_share: float = 0.5


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, white space and digits.

    A line made up mostly of words with digits is data, not a notice with a date or number, and keeps its digits.
    """
    folded = F.regexp_replace(F.lower(F.btrim(line, F.lit(BLANKS))), BLANK_CLASS + "+", " ")
    data = 2 * F.length(F.regexp_replace(line, DIGIT_WORD, "")) < F.length(line)
    return F.xxhash64(F.when(~line.rlike("[0-9]") | data, folded).otherwise(F.regexp_replace(folded, "[0-9]+", "0")))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array."""

    def covered(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # Equal windows are neighbours after sorting by hash.
        repeated = let(F.sort_array(numbered), lambda s: F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])),
            lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(F.sort_array(repeated), start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                             lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))

    return let(words, count)


def text_measures(text: Column) -> dict[str, Column]:
    """The measures of one text that the base rules use; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(split_lines(text), lambda line: line.rlike(NOT_BLANK_CLASS))
    words = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")))
    return {
        "measured": words,
        "word_chars": F.length(F.regexp_replace(text, BLANK_CLASS + "+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def frequent_lines(lines: DataFrame, docs: DataFrame, limits: LineLimits) -> DataFrame:
    """Lines above the limits: ``host``, ``line`` and ``first_doc``, the document that keeps the line."""
    # Exact copies of a document count once, so copying a text does not make its lines boilerplate.
    hosts = (docs.where("text is not null").select("host", F.xxhash64("text").alias("boilerplate_text")).distinct()
             .groupBy("host").agg(F.count("*").alias("host_texts")))
    texts = lines.groupBy("host", "line", "boilerplate_text").agg(F.min("doc_id").alias("doc_id"), F.max("words").alias("words"))
    counts = (texts.groupBy("host", "line")
              .agg(F.count("*").alias("n_texts"), F.min("doc_id").alias("first_doc"), F.max("words").alias("line_words"))
              .where(F.col("n_texts") > limits.min_texts))
    return (counts.join(hosts, "host")
            .where((F.col("line_words") >= limits.min_words) | (F.col("n_texts") > limits.min_share * F.col("host_texts")))
            .select("host", "line", "first_doc"))


def boilerplate_by_document(docs: DataFrame, limits: LineLimits, host: str = "source") -> DataFrame:
    """Per text with boilerplate: ``doc_id``, ``boilerplate_host``, ``boilerplate_text``, ``boilerplate`` (line keys) and ``boilerplate_words``."""
    docs = docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), "text").where("doc_id is not null")
    # Built inside the generator, so that the hash of a text and the split of a line are computed once.
    filled = let(F.xxhash64("text"), lambda key: F.transform(
        F.filter(split_lines(F.col("text")), lambda line: line.rlike(NOT_BLANK_CLASS)),
        lambda line, i: F.struct(key.alias("boilerplate_text"), i.alias("place"), line.alias("raw"), F.size(split_words(line)).alias("words"))))
    lines = (docs.select("doc_id", "host", F.explode(filled).alias("x"))
             .select("doc_id", "host", "x.boilerplate_text", "x.place", "x.words", line_key(F.col("x.raw")).alias("line")))
    frequent = frequent_lines(lines, docs, limits)
    # A set of places, so that repeated rows of a document do not add up.
    found = (lines.join(frequent, ["host", "line"]).where(F.col("doc_id") != F.col("first_doc"))
             .groupBy("doc_id", F.col("host").alias("boilerplate_host"), "boilerplate_text")
             .agg(F.collect_set(F.struct("place", "line", "words")).alias("found")))
    return found.select("doc_id", "boilerplate_host", "boilerplate_text", F.array_distinct("found.line").alias("boilerplate"),
                        F.aggregate("found.words", F.lit(0).cast("long"), lambda total, n: total + n).alias("boilerplate_words"))


def apply_quality_rules(docs: DataFrame, limits: LineLimits = LineLimits(), host: str = "source") -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``kept`` and ``clean_text``, the text without boilerplate lines.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; other columns
    pass through; those named like a result or ``boilerplate_...`` are replaced. Null
    text counts as empty and fails the base rules; a null host is a host of its
    own. A row without a doc_id is judged by the base rules alone. Every row gives
    one row and is judged by its own text, also where rows repeat or share a doc_id.
    """
    keys = ["doc_id", "boilerplate_host", "boilerplate_text"]
    results = ["boilerplate_host", "boilerplate_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "measured", "boilerplate",
               "boilerplate_words", "base_failed", "kept", "clean_text"]
    docs = docs.drop(*[c for c in results if c != host])
    removed = boilerplate_by_document(docs, limits, host)
    n_words, n_repeat = F.col("measured.n_words"), F.col("measured.n_repeat_words")
    rest = n_words - F.coalesce(F.col("boilerplate_words"), F.lit(0))
    judged = docs.withColumns(text_measures(F.col("text"))).withColumns(
        {"boilerplate_host": F.coalesce(F.col(host), F.lit("")), "boilerplate_text": F.xxhash64("text")}).join(removed, keys, "left").withColumns({
        "n_words": n_words, "n_repeat_words": n_repeat,
        "base_failed": (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)})
    clean = F.array_join(F.filter(split_lines(F.col("text")),
                                  lambda line: ~F.array_contains("boilerplate", line_key(line))), "\n")
    return judged.withColumns({
        "kept": ~F.col("base_failed") & (rest >= limits.keep_share * n_words),
        "clean_text": F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(clean),
    }).select(*docs.columns, *[c for c in results if c not in (*keys, "measured", "boilerplate", *docs.columns)])
