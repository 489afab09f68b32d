"""Mixing a corpus to target domain weights, with soft domain membership.

A classifier trained on a labelled table gives each document a probability per
domain. Each document then gets a rate, the number of times it is to be seen,
such that the expected tokens per domain meet their targets. The rates are the
nonnegative least-squares solution nearest to one, found by projected gradient
steps; each step is one aggregate over the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import split_words
from stratus.session import job_folder

FEATURES = 1 << 13
MAX_STEPS = 40
TOLERANCE = 1e-4


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``mix_features``, which words a text has, hashed to ``FEATURES`` places."""
    words = docs.withColumn("mix_words", split_words(F.lower("text"))).withColumn("n_tokens", F.size("mix_words").cast("long"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="mix_words", outputCol="mix_features").transform(words).drop("mix_words")


def train_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int) -> LogisticRegressionModel:
    """A classifier of ``domains`` from ``labelled`` (``doc_id``, ``domain``), fitted on up to ``max_rows`` of its rows.

    The rows with the smallest hash of their doc_id are taken, so the choice does not depend on the layout.
    """
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    sample = (labelled.select("doc_id", number.cast("double").alias("label")).where("label >= 0")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    path = f"{job_folder(docs.sparkSession, 'domains')}/rows"
    # The sample is small whatever the corpus, so the texts stay where they are.
    with_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("label", "mix_features").write.parquet(path)
    return LogisticRegression(regParam=0.01, maxIter=60, family="multinomial", featuresCol="mix_features",
                              probabilityCol="mix_probability", rawPredictionCol="", predictionCol="",
                              ).fit(docs.sparkSession.read.parquet(path))


def with_posteriors(docs: DataFrame, model: LogisticRegressionModel, domains: list[str]) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``posteriors``; a domain that no labelled row has gets probability zero."""
    probability = vector_to_array("mix_probability")
    posteriors = F.array(*[F.coalesce(F.get(probability, F.lit(d)), F.lit(0.0)) for d in range(len(domains))])
    # Out of a generator, so that expressions on the posteriors do not run the classifier again.
    return (model.transform(with_features(docs)).withColumn("posteriors", F.explode(F.array(posteriors)))
            .drop("mix_features", "mix_probability"))


def fit_rates(members: DataFrame, targets: Mapping[str, float]) -> Column:
    """The rate of a row as an expression on its ``posteriors``.

    ``members`` has ``n_tokens`` and ``posteriors`` (one probability per target,
    in order). A step follows the gradient, scaled by the domains' overlap among
    the documents whose rate is above zero: while no rate reaches zero, one step
    is enough. If that scale overshoots, the overlap of all documents is used,
    which never does.
    """
    weights = np.array(list(targets.values()), dtype=float)
    weights /= weights.sum()
    size = range(len(weights))
    p = [F.col("posteriors")[d] for d in size]
    tokens = F.col("n_tokens").cast("double")
    rate: Column = F.lit(1.0)
    everything, total, error, active = None, 0.0, np.inf, True
    for _ in range(MAX_STEPS):
        live = F.when(rate > 0, tokens).otherwise(0.0)
        sums = members.agg(F.sum(tokens), *[F.sum(tokens * rate * x) for x in p],
                           *[F.sum(live * p[a] * p[b]) for a in size for b in size]).first()
        total = sums[0] or 0.0
        if not total:
            return F.lit(1.0)
        excess = np.array(sums[1:len(weights) + 1]) / total - weights
        overlap = np.array(sums[len(weights) + 1:]).reshape(len(weights), -1) / total
        everything = overlap if everything is None else everything
        active = active and np.abs(excess).max() < error
        error = np.abs(excess).max()
        if error < TOLERANCE:
            break
        step = np.linalg.pinv(overlap if active else everything, rcond=1e-6) @ excess
        rate = F.greatest(F.lit(0.0), rate - sum((F.lit(float(g)) * x for g, x in zip(step, p)), F.lit(0.0)))
    return rate


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], max_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``n_tokens``, ``posteriors`` (a probability per domain) and ``rate``.

    ``labelled`` (``doc_id``, ``domain``) trains the classifier; rows with other
    domains, null labels or no document are left out. ``targets`` has each
    domain's share of the tokens; the total number of tokens stays as it is.
    Null and blank texts have no tokens: they get the rate of their posteriors,
    which changes no total. Without any labelled document all domains are
    equally likely and every rate is one. A rate of zero leaves a document out.
    Columns named like a result are replaced.
    """
    domains = list(targets)
    docs = docs.drop("n_tokens", "posteriors", "rate")
    known = labelled.where(F.col("domain").isin(domains)).join(docs.select("doc_id"), "doc_id", "left_semi")
    if known.isEmpty():
        even = F.array(*[F.lit(1.0 / len(domains)) for _ in domains])
        return docs.withColumns({"n_tokens": F.size(split_words(F.col("text"))).cast("long"), "posteriors": even, "rate": F.lit(1.0)})
    model = train_domains(docs, known, domains, max_rows)
    # Classified once; the steps read two columns of the result.
    path = f"{job_folder(docs.sparkSession, 'mixing')}/members"
    members = with_posteriors(docs, model, domains)
    members.write.parquet(path)
    members = docs.sparkSession.read.schema(members.schema).parquet(path)
    return members.withColumn("rate", fit_rates(members, targets))
