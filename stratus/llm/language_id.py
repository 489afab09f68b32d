"""The language of a text, by the nearest of several centroids per language.

A text is a vector of its letter n-grams, weighted by how rare they are in the
training documents and scaled to length one. The vectors of each language are
clustered, so that a language can have several kinds of text. A new text gets
the language of the centroid with the highest cosine. If it lies further from
that centroid than nearly all of the centroid's own texts, it is marked as
rejected: it is probably in none of the known languages, or too short to tell.

N-gram statistics cover all training documents. Centroids are fitted on a
bounded sample of each language, one language per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
HELD_OUT_OF = 5  # one document in so many is held out
NGRAMS = 3  # longest n-gram, in letters and the gaps between words
FEATURES = 1 << 12
MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)  # odd numbers that spread n-grams over the features
GROUP_CHARS = 1 << 20  # characters of the texts turned into vectors together


@dataclass(frozen=True)
class LanguagePlan:
    """``sample``: documents per language that its centroids are fitted on, at most. ``centroids``: per language.
    ``own_share``: the share of a centroid's own texts that lie within its radius."""

    sample: int = 2000
    centroids: int = 4
    own_share: float = 0.99


@cache
def folded_letters() -> np.ndarray:
    """Per code point its lower-case letter, or a blank for everything else."""
    folded = np.full(sys.maxunicode + 1, ord(" "), dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        letter = chr(i)
        if letter.isalpha():
            lower = letter.lower()
            folded[i] = ord(lower) if len(lower) == 1 else i
    return folded


def letters_of(text: str | None) -> np.ndarray:
    """The letters of a text in lower case, with one blank before, between and after words; empty without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = np.concatenate(([32], folded_letters()[codes], [32])).astype(np.uint32)
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    return letters[keep] if keep.sum() > 1 else letters[:0]


def ngram_counts(texts: list[np.ndarray]) -> np.ndarray:
    """How often each text has the n-grams of each feature."""
    counts = np.zeros((len(texts), FEATURES))
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    for row, letters in enumerate(texts):
        hashed = np.zeros(len(letters), dtype=np.uint32)
        for n in range(min(NGRAMS, len(letters))):
            hashed = (hashed[:len(letters) - n] + letters[n:]) * np.uint32(MULTIPLIERS[n % len(MULTIPLIERS)])
            counts[row] += np.bincount(hashed >> shift, minlength=FEATURES)
    return counts


def text_groups(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring texts with their n-gram counts and whether each has letters; a group holds few characters."""
    start, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append(letters_of(text))
        size += len(group[-1]) + FEATURES
        if size >= GROUP_CHARS or i == len(texts) - 1:
            yield slice(start, i + 1), ngram_counts(group), np.array([len(x) > 0 for x in group])
            start, group, size = i + 1, [], 0


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted counts, damped and scaled to length one; a row without any weight stays zero."""
    vectors = np.log1p(counts) * weights
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=vectors, where=length > 0)


def rarity_weights(training: DataFrame) -> np.ndarray:
    """The weight of each feature: the log of the share of training documents with it, negated."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for _, counts, _ in text_groups(batch["text"]):
                found += (counts > 0).sum(axis=0)
                total += len(counts)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"feature": np.append(used, -1), "n": np.append(found[used], total)})

    rows = training.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = {r["feature"]: r["n"] for r in rows}
    return np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(FEATURES)])))


def cluster_units(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length one, and the number of the centroid nearest to each vector."""
    centroids = vectors[:k]  # the sample is in random order
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[own == j].sum(axis=0) for j in np.unique(own)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def sampled(training: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows per language with ``place``, by the hash of their doc_id and text.

    Rows are drawn at twice the rate needed before they are ranked, so a common language makes no large group.
    """
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    counts = training.groupBy("lang").agg(F.count("*").alias("lang_rows"))
    drawn = (training.join(F.broadcast(counts), "lang").withColumn("draw", hashed)
             .where(F.col("draw") / (1 << 30) * F.col("lang_rows") <= 2 * size))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    return drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)


def language_centroids(training: DataFrame, weights: np.ndarray, plan: LanguagePlan) -> pd.DataFrame:
    """``lang``, ``centroid`` and ``radius``, the least cosine of most of the centroid's own texts."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        vectors = np.concatenate([unit_vectors(counts, weights) for _, counts, _ in text_groups(rows["text"])])
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "radius": []})
        centroids, own = cluster_units(vectors, plan.centroids)
        cosine = np.einsum("ij,ij->i", vectors, centroids[own])
        used = np.unique(own)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [centroids[j].tolist() for j in used],
                             "radius": [float(np.quantile(cosine[own == j], 1 - plan.own_share)) for j in used]})

    return sampled(training, plan.sample).groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, radius double").toPandas()


def identify_languages(docs: DataFrame, plan: LanguagePlan = LanguagePlan()) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, which is read from the
    training documents only: those with text and a known ``lang`` whose hashed
    doc_id does not hold them out. Other columns pass through, except that
    columns named like a result are replaced. Null text and text without
    letters is ``und`` with score 0 and rejected; so is every text if there is
    nothing to learn from. A row without a doc_id is not held out. Each row, repeated or not, gives one row.
    """
    results = ["held_out", "lang_pred", "score", "rejected"]
    docs = docs.drop(*results).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False)))
    training = docs.where(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    weights = rarity_weights(training)
    known = language_centroids(training, weights, plan).sort_values(["lang", "radius"], ignore_index=True)
    centroids = np.array(known["centroid"].tolist()).reshape(-1, FEATURES)
    names, radius = np.array([*known["lang"], UNKNOWN], dtype=object), np.array([*known["radius"], 2.0])

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = np.full(len(texts), len(centroids)), np.zeros(len(texts))
            for place, counts, lettered in text_groups(texts):
                if len(centroids):
                    cosine = unit_vectors(counts, weights) @ centroids.T
                    best[place] = np.where(lettered, cosine.argmax(axis=1), len(centroids))
                    score[place] = np.where(lettered, cosine.max(axis=1).clip(0, 1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "rejected": score < radius[best]})

    predicted = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return docs.withColumn("found", predicted("text")).select(*docs.columns, "found.*")
