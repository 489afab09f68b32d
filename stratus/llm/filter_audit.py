"""How document filters interact, audited for every order in which they can run.

Each document is reduced to a mask: the set of filters that it fails. The mask
alone decides at which step of each order the document is removed, so a mask
stands for one wide integer with a counter for every step of every order: one
at the steps that remove it, zero elsewhere. The integers of a part's
documents are added, and the counters are read from the sum. A counter has as
many bits as a row count can need, so none runs over into its neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import let, split_words

FIELD_BYTES = 8  # a count of rows fits in 63 bits
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: Column) -> Column:
    """Mask of the filters that a text fails alone: too short (A), repeats its words (B), many capitals (C), symbols (D)."""
    text = F.coalesce(text, F.lit(""))
    bit = lambda fails, k: fails.cast("int") * (1 << k)
    words = let(split_words(text), lambda w: let(F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")), lambda c: (
        bit(c["n"] < MIN_WORDS, 0) + bit(100 * c["distinct"].cast("long") < MIN_DISTINCT_PERCENT * c["n"].cast("long"), 1))))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    shouted = 100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text).cast("long")
    return words + bit(shouted, 2) + bit(text.rlike("[#$%&*|]"), 3)


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` per document; bit k of the mask is the filter of letter k.

    The last filter, E, removes texts that a document with a smaller doc_id has too.
    """
    text_key = F.md5(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")
    # The document that has a text first is found by its id: a text with many copies makes no large group.
    first = (docs.select("doc_id", text_key).groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
             .where("doc_id is not null").withColumn("is_first", F.lit(True)))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_key,
                         failed_text_filters(F.col("text")).alias("own"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (judged.join(first, ["doc_id", "text_key"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("own") + copy.cast("int") * 16).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def removal_counters(n_filters: int, orders: Sequence[Sequence[int]]) -> list[int]:
    """Per mask the integer whose counter of each order and step is one if that step removes the document."""
    counters = []
    for mask in range(1 << n_filters):
        total = 0
        for number, order in enumerate(orders):
            step = next((s for s, k in enumerate(order) if mask >> k & 1), None)
            if step is not None:
                total += 1 << (8 * FIELD_BYTES * (number * n_filters + step))
        counters.append(total)
    return counters


def audit_orders(failed: DataFrame, filters: str) -> DataFrame:
    """What every step removes, per part and order of ``filters`` (one letter each, in the order of the mask's bits).

    ``failed`` has a ``part``, ``mask``, ``good`` and ``toxic`` per document. The
    result has one row per part, ``filter_order`` and ``step``, with the columns of
    ``RESULT``. Equal rows are counted before any integer is added, so a part is
    never more than a few rows per mask. No rows in, no rows out.
    """
    size = len(filters)
    orders = list(permutations(range(size)))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counters = removal_counters(size, orders)

        def removed(chosen: pd.DataFrame) -> np.ndarray:
            total = sum(int(n) * counters[m] for m, n in zip(chosen["mask"], chosen["n"]))
            return np.frombuffer(total.to_bytes(FIELD_BYTES * size * len(orders), "little"), "<i8").reshape(-1, size)

        gone = removed(rows)
        fails = np.array([rows["n"][rows["mask"].to_numpy() >> k & 1 == 1].sum() for k in range(size)], dtype=np.int64)
        alone = np.array([rows["n"][rows["mask"] == 1 << k].sum() for k in range(size)], dtype=np.int64)
        used = np.array(orders)
        shapley = np.array([gone[used == k].sum() for k in range(size)])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[k] for k in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (rows["n"].sum() - gone.cumsum(axis=1)).ravel(),
            "removed": gone.ravel(),
            "redundant": (fails[used] - gone).ravel(),
            "unique_fails": alone[used].ravel(),
            "good_lost": removed(rows[rows["good"]]).ravel(),
            "toxic_lost": removed(rows[rows["toxic"]]).ravel(),
            "shapley": shapley[used].ravel(),
        })

    counted = failed.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    return counted.groupBy("part").applyInPandas(audit, RESULT)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The audit of the five document filters A to E, per value of column ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Other columns are left out. Null text counts as
    empty, a null part as the empty string. Rows that repeat a doc_id are
    counted each, and none of them is a copy of another; a row without a doc_id is never a copy
    and has no labels. A document with several labels is good or toxic if one of them says so.
    """
    return audit_orders(failed_filters(docs, labels, part), "ABCDE")
