"""Clusters, languages and filter audits against brute-force versions and held-out rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np

from stratus.llm import filter_audit, language_id, pivot_clusters, queries
from tests.llm.rows import ODD_TEXTS, blank_words, documents

SIZE = 64


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, cluster string")


def lloyd(rows, clusters=16, rounds=3):
    """The clusters of (id, vector) rows in plain Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[v for (_, v), k in zip(kept, [nearest(v)[1] for _, v in kept]) if k == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    return Counter((i, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in kept)


def test_clusters_match_plain_integers(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, SIZE))
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + rng.normal(size=SIZE) * (0.05 if i % 3 else 0.6))]) for i in range(400)]
    rows += [(7, rows[7][1])] * 40 + [(None, rows[8][1]), (500, None), (501, []), (502, [0.5] * 63), (503, [None] + [0.5] * 63),
                                     (504, [math.nan] * SIZE), (505, [math.inf] * SIZE), (506, [0.0] * SIZE), (507, [-1000.5] * SIZE)]
    found = pivot_clusters.cluster_vectors(vectors(spark, rows)).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == lloyd(rows)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster) for r in found)


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.25] * SIZE) for i in range(5)]
    found = pivot_clusters.cluster_vectors(vectors(spark, rows)).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in found} == {(0, 0, 0)} and len(found) == 5
    assert pivot_clusters.cluster_vectors(vectors(spark, [])).count() == 0


def test_bounds_never_exceed_distances_and_rule_centroids_out():
    rng = np.random.default_rng(2)
    centres = rng.integers(-2000, 2000, (9, SIZE))
    values = centres[rng.integers(0, 9, 3000)] + rng.integers(-60, 60, (3000, SIZE))
    pivots = pivot_clusters.Pivots(centres + rng.integers(-40, 40, centres.shape))
    cached = pivot_clusters.squared_distances(values, pivots.points)
    exact = pivot_clusters.squared_distances(values, centres)
    bounds = pivots.lower_bounds(cached, centres)
    assert (bounds <= np.sqrt(exact)).all()
    assert (bounds > np.sqrt(exact.min(axis=1, keepdims=True))).mean() > 0.8
    cluster, distance = pivot_clusters.nearest(values, centres, pivots, cached)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_languages_of_held_out_documents(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "nh", "lha", "que"]}
    langs = [rng.choice(list(syllables)) for _ in range(600)]
    texts = [" ".join("".join(rng.choices(syllables[x], k=rng.randrange(1, 5))) for _ in range(rng.randrange(3, 80))) for x in langs]
    rows = list(enumerate(zip(texts, langs))) + [(600 + i, (t, None)) for i, t in enumerate(ODD_TEXTS + ["123 ?!", "жук " * 30])]
    docs = spark.createDataFrame([(i, t, x, "clash") for i, (t, x) in rows] + [(None, texts[0], "aa", "clash")], "doc_id long, text string, lang string, score string")
    found = language_id.identify_languages(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not lettered)
    judged = [r for r in found if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in judged) >= 0.98 * len(judged) > 50
    assert sum(r.rejected for r in judged) <= 0.1 * len(judged)
    assert [r.rejected for r in found if r.text == "жук " * 30] == [True]
    # The label of a held-out document is never read.
    hidden = docs.selectExpr("doc_id", "text", "if(crc32(cast(doc_id as string)) % 5 = 0, 'zz', lang) as lang")
    assert {(r.doc_id, r.lang_pred) for r in language_id.identify_languages(hidden).collect()} == {(r.doc_id, r.lang_pred) for r in found}


def test_languages_without_labels(spark):
    docs = documents(spark, ["some text", None]).selectExpr("*", "cast(null as string) as lang")
    assert {(r.lang_pred, r.score, r.rejected) for r in language_id.identify_languages(docs).collect()} == {("und", 0.0, True)}
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def audited(rows, marks):
    """The audit of (doc_id, text, lang) rows, one document, order and step at a time."""
    out = {}
    for order in map("".join, permutations("ABCDE")):
        for doc, text, lang in rows:
            text = text or ""
            words = blank_words(text)
            fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                     "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                     "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)}
            gone = False
            for step, letter in enumerate(order, 1):
                row = out.setdefault((lang or "", order, step), Counter())
                here = fails[letter] and not gone
                row["redundant"] += fails[letter] and gone
                gone |= here
                row["removed"] += here
                row["kept"] += not gone
                row["unique_fails"] += fails[letter] and sum(fails.values()) == 1
                row["good_lost"] += here and marks.get(doc, (0, 0))[0] == 1
                row["toxic_lost"] += here and marks.get(doc, (0, 0))[1] == 1
    for (part, order, step), row in out.items():
        letter = order[step - 1]
        row["shapley"] = sum(r["removed"] for (p, o, s), r in out.items() if p == part and o[s - 1] == letter) if order == "ABCDE" else 0
    for (part, order, step), row in out.items():
        row["shapley"] = out[part, "ABCDE", "ABCDE".index(order[step - 1]) + 1]["shapley"]
    return out


def test_audit_matches_one_document_at_a_time(spark):
    rng = random.Random(4)
    make = lambda: " ".join(rng.choice(["the", "Cat", "x%", "sat"] + [f"w{i}" for i in range(rng.choice([5, 900]))]) for _ in range(rng.choice([150, 199, 200, 260])))
    pool = [make() for _ in range(14)] + ODD_TEXTS
    rows = [(i, rng.choice(pool), rng.choice(["en", "fr", None, ""])) for i in range(50)] + [(3, pool[0], "en"), (3, pool[0], "en"), (None, pool[0], "fr")]
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 50, 2)}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (2, *marks[2])], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).collect()
    expected = audited(rows, marks)
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert {k: r[k] for k in expected["en", "ABCDE", 1]} == dict(expected[r.part, r.filter_order, r.step])
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_counters_hold_large_counts(spark):
    failed = spark.createDataFrame([("", 3, True, False, 2**61), ("", 1, False, False, 2**61)], "part string, mask int, good boolean, toxic boolean, n long")
    counters = filter_audit.removal_counters(2, [(0, 1), (1, 0)])
    total = sum(r.n * counters[r["mask"]] for r in failed.collect())
    assert [total >> 64 * i & (2**64 - 1) for i in range(4)] == [2**62, 0, 2**61, 2**61]


def test_cluster_query_hashes_the_centroids(spark, tmp_path):
    rows = [(i, [i / 100] * SIZE) for i in range(3)]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r.centroid_sha256 for r in queries.embedding_clusters(spark, str(tmp_path)).collect()}
    assert found[0] == hashlib.sha256(",".join(["0"] * SIZE).encode()).hexdigest()
