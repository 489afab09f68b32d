"""Benchmark decontamination: test questions and answers found in documents by one Aho-Corasick automaton.

Texts are normalised to lower-case words, and each benchmark word is written as
one character. An item is cut into pieces of 7 words, which are the patterns:
any 13 words in a row hold a whole piece, so a hit and the words around it tell
every common run of 13 words. The automaton has at most one node per benchmark
word, and a document is scanned once. Hits are mapped back to word positions and
to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import job_folder

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is hit.
CONTAMINATED_SHARE = 20
# Letters, digits and every character beyond ASCII, after A-Z became lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Characters of benchmark text that one automaton takes, some 100 MB of memory; a larger benchmark takes several.
BLOCK_CHARS = 5_000_000
OTHER_WORD = "\x00"

HITS = "array<struct<item_id:long,first_word:long,last_word:long,start:long,end:long>>"


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower() changes A-Z only


def word_code(number: int) -> str:
    """The character that stands for a benchmark word; surrogates are left out."""
    return chr(number + 1 if number < 0xD7FF else number + 0x801)


class BenchmarkIndex:
    """The automaton of a set of benchmark items.

    A pattern's value has, per different surroundings of the piece in the items, the words before it (nearest
    first), those after it and the items. Only the words that a window around the piece can reach are kept.
    """

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW_WORDS):
        self.codes: dict[bytes, str] = {}
        self.window = window
        piece = (window + 1) // 2
        reach = window - piece
        patterns: dict[str, dict[tuple[str, str], set[int]]] = {}
        for item_id, text in items:
            line = "".join([self.codes.setdefault(w, word_code(len(self.codes))) for w in WORD.findall(normalised(text))])
            if 0 < len(line) < window:  # found as a whole only
                patterns.setdefault(line, {}).setdefault(("", ""), set()).add(item_id)
                continue
            for i in range(0, len(line) - piece + 1, piece):
                around = line[max(0, i - reach):i][::-1], line[i + piece:i + window]
                patterns.setdefault(line[i:i + piece], {}).setdefault(around, set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, places in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), [(before, after, tuple(ids)) for (before, after), ids in places.items()]))
        if patterns:
            self.automaton.make_automaton()
        self.empty = not patterns

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, int]]]:
        """The number of words, and (item, first word, last word) per place, joined where an item's places touch."""
        words = WORD.findall(normalised(text))
        if self.empty:
            return len(words), []
        line = "".join([self.codes.get(w, OTHER_WORD) for w in words])
        runs: dict[int, set[tuple[int, int]]] = {}
        for end, (size, places) in self.automaton.iter(line):
            start = end - size + 1
            before_text, after_text = line[max(0, start - self.window):start][::-1], line[end + 1:end + 1 + self.window]
            for before, after, ids in places:
                first, last = start - common_start(before, before_text), end + common_start(after, after_text)
                if last - first + 1 >= self.window or not (before or after):
                    for item in ids:
                        runs.setdefault(item, set()).add((first, last))
        return len(words), [(item, a, b) for item, found in runs.items() for a, b in joined_runs(found)]


def common_start(a: str, b: str) -> int:
    """How many characters two strings share at their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def joined_runs(runs: set[tuple[int, int]]) -> list[list[int]]:
    """Runs in order, those that overlap or touch as one."""
    joined: list[list[int]] = []
    for a, b in sorted(runs):
        if joined and a <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], b)
        else:
            joined.append([a, b])
    return joined


def character_offsets(text: str, places: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Places with the start and end of their words as characters of the original text."""
    data = normalised(text)
    spans = [m.span() for m in WORD.finditer(data)]
    size = lambda stop: len(data[:stop].decode("utf-8", "surrogatepass"))
    return [(item, a, b, size(spans[a][0]), size(spans[b][1])) for item, a, b in places]


def covered_words(hits: Column) -> Column:
    """How many words lie in at least one of the hits."""
    places = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"].alias("first"), h["last_word"].alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    return F.aggregate(places, start, lambda acc, h: F.struct(
        (acc["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(h["first"] - 1, acc["last"]))).alias("n"),
        F.greatest(acc["last"], h["last"]).alias("last")), lambda acc: acc["n"])


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``block_chars`` characters; a first, perhaps empty, block always comes."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hits`` and ``contaminated``.

    ``hits`` has, per place where windows of an item occur, the item, its first
    and last word (from 0) and the character offsets in the original text (end
    exclusive). Null and empty texts have no words and are clean; items without
    words match nothing; repeated items count once. Other columns pass through,
    columns named like a result or ``contamination_...`` are replaced. A benchmark beyond ``block_chars``
    characters is searched for in blocks, each with one automaton in memory and
    one scan of the texts; only the hits of further blocks are stored.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "hits", "contaminated", "contamination_scan", "contamination_key", "contamination_more")
    blocks = benchmark_blocks(benchmark, block_chars)
    out = docs.withColumn("contamination_scan", scan_for(spark, next(blocks))("text"))
    hits = F.col("contamination_scan.hits")
    folder = None
    for k, items in enumerate(blocks):
        folder = folder or job_folder(spark, "contamination")
        found = docs.select(text_key().alias("contamination_key"), scan_for(spark, items)("text").alias("scan")).where("size(scan.hits) > 0")
        found.select("contamination_key", "scan.hits").distinct().write.parquet(f"{folder}/block={k}")
    if folder:
        more = spark.read.schema(f"contamination_key string, hits {HITS}").parquet(f"{folder}/block=*")
        more = more.groupBy("contamination_key").agg(F.flatten(F.collect_list("hits")).alias("contamination_more"))
        out = out.withColumn("contamination_key", text_key()).join(more, "contamination_key", "left")
        hits = F.concat(hits, F.coalesce("contamination_more", F.array().cast(HITS)))
    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    return (out.withColumns({"n_words": F.col("contamination_scan.n_words"), "hits": hits}).withColumn("n_hit", covered_words(F.col("hits")))
            .withColumn("contaminated", (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= n_words))
            .select(*docs.columns, "n_words", "n_hit", "hits", "contaminated"))


def text_key() -> Column:
    return F.sha2("text", 256)


def scan_for(spark: SparkSession, items: list[tuple[int, str]]) -> Callable[[str], Column]:
    """A function that gives the ``n_words`` and ``hits`` of a text column for a block of items."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(f"n_words long, hits {HITS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = BenchmarkIndex(shared.value)
        keys = ("item_id", "first_word", "last_word", "start", "end")
        for texts in batches:
            rows = []
            for text in texts:
                n_words, places = index.scan(text)
                rows.append((n_words, [dict(zip(keys, hit)) for hit in character_offsets(text, places)] if places else []))
            yield pd.DataFrame(rows, columns=["n_words", "hits"])

    return scan
