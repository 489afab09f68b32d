"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has one bit per column of the 64-bit hashes of a text's word
shingles: 1 if more than half of the hashes have it. Documents are linked if
their fingerprints differ in at most ``MAX_BITS`` bits.

Equal fingerprints are merged first. The rest are dealt into tiles: two
fingerprints within two bits agree in at least one of three bit blocks, and
their population counts differ by two at most, so a tile holds the
fingerprints with one block value and a narrow range of population counts.
Tile pairs that lie further apart never meet. Within a tile all pairs are
compared with exclusive-or and bit counts, so no link is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.session import job_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Bit blocks that cover the fingerprint: one more than the bits that may differ.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CHUNK = 1 << 14  # hashes unpacked to single bits at a time
SIDE = 1 << 11  # fingerprints on one side of a compared square


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as an unsigned 64-bit number; zero for a text without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, per row of ``docs``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, bits long")


def tile_links(bits: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one tile within ``MAX_BITS``; pairs of two guests belong to another tile."""
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    ranked, counts, mine = bits[order], np.bitwise_count(bits[order]).astype(int), own[order]
    for i in range(0, len(bits), SIDE):
        for j in range(i, len(bits), SIDE):
            if counts[j] - counts[min(i + SIDE, len(bits)) - 1] > MAX_BITS:
                break  # every later square is further apart
            near = np.bitwise_count(ranked[i:i + SIDE, None] ^ ranked[None, j:j + SIDE]) <= MAX_BITS
            near &= mine[i:i + SIDE, None] | mine[None, j:j + SIDE]
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            yield order[a + i], order[b + j]


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """The pairs that join two parts not yet connected: at most ``n - 1``, with the same components."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in pairs:
        for a, b in zip(left.tolist(), right.tolist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                yield a, b


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all within ``MAX_BITS`` bits of each other."""
    ones = F.bit_count("bits")
    width = MAX_BITS + 1
    tile = F.floor(ones / width).cast("int")
    block = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.shiftrightunsigned("bits", start).bitwiseAND((1 << size) - 1).alias("v"))
                                for k, (start, size) in enumerate(BLOCKS)]))
    # A fingerprint is at home in the tile of its own count and a guest in the one below.
    places = F.explode(F.array(F.struct(tile.alias("t"), F.lit(True).alias("own")),
                               F.struct((tile - 1).alias("t"), F.lit(False).alias("own"))))
    dealt = (prints.select("bits", block.alias("block")).select("bits", "block", places.alias("place"))
             .select(F.xxhash64("block.k", "block.v", "place.t").alias("tile"), "bits", "place.own"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["tile"].iloc[-1] if len(rows) else None
            whole = rows["tile"] != last  # the last tile may go on in the next batch
            yield links_of(rows[whole])
            rest = rows[~whole]
        if rest is not None:
            yield links_of(rest)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        tiles, bits, own = rows["tile"].to_numpy(), rows["bits"].to_numpy(), rows["own"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], tiles[1:] != tiles[:-1]))) if len(tiles) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(tiles)))
        found_a, found_b = [], []
        pairs = starts[sizes == 2]  # most tiles hold one or two rows
        near = (np.bitwise_count((bits[pairs] ^ bits[pairs + 1]).view(np.uint64)) <= MAX_BITS) & (own[pairs] | own[pairs + 1])
        found_a.append(bits[pairs[near]])
        found_b.append(bits[pairs[near] + 1])
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            part = bits[start:start + size]
            links = list(forest(size, tile_links(part.view(np.uint64), own[start:start + size])))
            if links:
                a, b = np.array(links).T
                found_a.append(part[a])
                found_b.append(part[b])
        return pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document's own included. Null and blank texts have fingerprint zero and
    are linked like any other. Rows with an equal doc_id each give a row. A
    null doc_id is never a component's id unless all of it are null.
    """
    spark = docs.sparkSession
    path = f"{job_folder(spark, 'fingerprints')}/documents"
    with_fingerprints(docs).write.parquet(path)
    prints = spark.read.schema("doc_id long, bits long").parquet(path)
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_links(distinct.select("bits")))
    classes = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_doc", F.coalesce("root", "bits").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(classes.join(lowest, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Of rows that repeat a kept doc_id, one stays. Rows without a doc_id stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)
