"""Text probability under a unigram model of subwords, summed over all segmentations.

The pieces and their first weights come from an existing vocabulary. One pass
of expectation over the words of the training documents gives each piece its
probability. A word's probability is the sum over all its segmentations, found
by a forward recursion in log space; a text's is the product over its words and
one end. Each distinct word is scored once. Words of more than a fixed share
of the corpus, so a bounded number, are handed to every task; the scores of the
others are joined by word.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.lattice import Lattice
from stratus.session import job_folder

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
START = "▁"  # begins the first piece of a word
END = ""  # the end of a text, as a token
SMOOTHING = 0.1
HELD_OUT_OF = 10  # one document in so many is held out
FREQUENT = 200_000  # a token with at least this fraction of the corpus is frequent: at most so many are
BUFFER = 500_000  # distinct tokens that a task counts before it passes them on
BLOCK = 200_000  # tokens looked up together


def vocabulary_weights(path: str | None = None) -> dict[str, float]:
    """Piece to log weight from a SentencePiece file (default: the 32k vocabulary in TOKENIZER_DIR).

    The file scores a piece by its negated rank; the weight falls with the rank as in Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    return {model.id_to_piece(i): -math.log(2 - model.get_score(i)) for i in pieces}


def tokens_of(text: bytes | None) -> list[bytes]:
    """The tokens of a text: its words with A-Z in lower case, and one end."""
    return [*WORD.findall((text or b"").lower()), END.encode()]  # bytes.lower() changes A-Z only


def subword_text(token: bytes) -> str:
    return START + token.decode("utf-8", "surrogatepass")


def token_keys(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), dtype=np.uint64, count=len(tokens)).view(np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token``, ``c`` (uses in training documents) and ``uses`` (in all) of ``docs`` (``text`` as bytes, ``held_out``)."""

    def rows(counts: Counter, trained: bool) -> pa.RecordBatch:
        uses = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(uses * trained), pa.array(uses)], ["token", "c", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}  # by whether the documents are for training
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                own = counts[not held_out]
                own.update(tokens_of(text.as_py()))
                if len(own) > BUFFER:
                    yield rows(own, not held_out)
                    own.clear()
        for trained, own in counts.items():
            yield rows(own, trained)

    return (docs.select("text", "held_out").mapInArrow(count, "token binary, c long, uses long")
            .groupBy("token").agg(F.sum("c").alias("c"), F.sum("uses").alias("uses")))


def train_pieces(words: DataFrame, start: dict[str, float]) -> dict[str, float]:
    """Log probability of every piece, and of the end, from expected counts over the training words."""
    shared = words.sparkSession.sparkContext.broadcast(start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(shared.value), Counter()
        for batch in batches:
            tokens, c = batch["token"].to_pylist(), batch["c"].to_numpy()
            word = np.array([t != END.encode() for t in tokens], dtype=bool)
            counts[END] += float(c[~word].sum())
            counts.update(lattice.expected_counts([subword_text(t) for t in tokens if t], c[word]))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], ["piece", "n"])

    # One row per piece of the vocabulary at most.
    rows = (words.where("c > 0").select("token", "c").mapInArrow(expect, "piece string, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    counts = {**dict.fromkeys(start, 0.0), END: 0.0, **{r.piece: r.n for r in rows}}
    total = sum(counts.values()) + SMOOTHING * len(counts)
    return {piece: math.log((n + SMOOTHING) / total) for piece, n in counts.items()}


def token_blocks(texts: pa.Array) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """The tokens of consecutive texts, about ``BLOCK`` at a time: the first text, the texts' sizes, and the tokens."""
    first, sizes, tokens = 0, [], []
    for text in texts:
        own = tokens_of(text.as_py())
        sizes.append(len(own))
        tokens += own
        if len(tokens) >= BLOCK:
            yield first, sizes, tokens
            first, sizes, tokens = first + len(sizes), [], []
    if sizes:
        yield first, sizes, tokens


def score_documents(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability under smoothed word counts, ``score``
    under the subword model. Both learn from the documents that are not held out;
    a row without a doc_id is a training document. Null and blank texts consist of
    their end alone. Rows with an equal doc_id each give a row. Words are told
    apart by 64-bit hashes when scores are joined.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "subwords")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), held_out.alias("held_out"))
    count_tokens(docs).write.parquet(f"{folder}/words")
    words = spark.read.schema("token binary, c long, uses long").parquet(f"{folder}/words")
    totals = words.agg(F.sum("c").alias("n"), F.sum("uses").alias("uses"), F.count(F.when(F.col("c") > 0, 1)).alias("v")).first()
    n, uses, v = totals.n or 0, totals.uses or 0, totals.v or 0
    spaced = n + SMOOTHING * (v + 1)
    pieces = spark.sparkContext.broadcast(train_pieces(words, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = pieces.value[END]
        lattice = Lattice({p: w for p, w in pieces.value.items() if p != END})
        for batch in batches:
            tokens, c = batch["token"].to_pylist(), batch["c"].to_numpy()
            logs = lattice.log_probabilities([subword_text(t) for t in tokens])
            logs[[not t for t in tokens]] = end
            columns = {"token": batch["token"], "key": token_keys(tokens), "known": c > 0, "uses": batch["uses"],
                       "base": np.log10((c + SMOOTHING) / spaced), "log": logs / math.log(10)}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "token binary, key long, known boolean, uses long, base double, log double"
    words.mapInArrow(score, schema).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(schema).parquet(f"{folder}/scores")
    frequent = F.col("uses") * FREQUENT >= uses
    table = list(scores.where(frequent).select("token", "known", "base", "log").toLocalIterator())
    common = spark.sparkContext.broadcast((
        {bytes(r.token): i for i, r in enumerate(table)}, np.array([r[1:] for r in table], dtype=float).reshape(-1, 3)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text the sums over its frequent tokens, and the keys of its other tokens."""
        numbers, values = common.value
        for batch in batches:
            for first, sizes, tokens in token_blocks(batch["text"]):
                number = np.fromiter(map(numbers.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                text, found = np.repeat(np.arange(len(sizes)), sizes), number >= 0
                known, base, log = (np.bincount(text[found], values[number[found], k], len(sizes)) for k in range(3))
                rare = token_keys([tokens[i] for i in np.flatnonzero(~found).tolist()])
                ends = np.cumsum(np.bincount(text[~found], minlength=len(sizes)))
                own = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_pydict({
                    "row": own["row"], "doc_id": own["doc_id"], "held_out": own["held_out"], "n_tokens": np.array(sizes, dtype=np.int64),
                    "known_sum": known.astype(np.int64), "base_sum": base, "log_sum": log,
                    "rare": pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), rare)})

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, "row long, doc_id long, held_out boolean, n_tokens long, known_sum long, base_sum double, log_sum double, rare array<long>")
    path = f"{folder}/parts"
    parts.write.parquet(path)
    parts = spark.read.schema(parts.schema).parquet(path)
    rare = (parts.select("row", F.explode("rare").alias("key")).join(scores.where(~frequent).select("key", "known", "base", "log"), "key")
            .groupBy("row").agg(F.count_if("known").alias("known_more"), F.sum("base").alias("base_more"), F.sum("log").alias("log_more")))
    more = lambda name: F.col(f"{name}_sum") + F.coalesce(F.col(f"{name}_more"), F.lit(0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", more("known").cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        more("base").alias("base_score"), more("log").alias("score"))
