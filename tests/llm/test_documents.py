"""Operators on single documents and their lines, against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm import decontamination, license_index, quality_rules, queries, secret_scan
from tests.llm.rows import ODD_TEXTS, blank_words, documents, plain_words


def measures(text):
    words = blank_words(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if blank_words(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choice("ab# cd$ ef g".split()) for _ in range(rng.randrange(9))) for _ in range(12)) for _ in range(40)]
    rows = quality_rules.apply_quality_rules(documents(spark, texts, source="s", n_words="clash", kept="clash")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])


def test_boilerplate_goes_but_copies_stay(spark):
    menu = "Home About Contact Terms Privacy Imprint"
    unique = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]
    depleted = [f"{menu}\n{' '.join(f'v{i}y{k}' for k in range(50))}\n" + "\n".join([f"{menu} {j}" for j in range(12)]) for i in range(30)]
    copies = [" ".join(f"copy{k}" for k in range(60))] * 30
    texts = [f"{menu}\n{u}" for u in unique] + depleted + copies
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, texts, source=None)).collect()}
    assert rows[0].clean_text == texts[0]  # the first document keeps the line
    assert all(rows[i].kept and rows[i].clean_text == unique[i] for i in range(1, 40))
    assert not any(rows[i].kept for i in range(41, 70))
    assert all(rows[i].kept for i in range(70, 100))


def test_repeated_rows_change_no_verdict(spark):
    notice = "Subscribe to our letter for more news every day"
    texts = [f"{notice}\n{' '.join(chr(97 + i) + 'x' * (k % 9) + chr(97 + k) for k in range(26))}\n" + " ".join(f"own{i}x{k}" for k in range(24 + i))
             for i in range(26)]
    docs = documents(spark, texts, source="s")
    judge = lambda rows: {tuple(r) for r in quality_rules.apply_quality_rules(rows).collect()}
    once = judge(docs)
    assert sum(notice not in r[-1] for r in once) == 25  # the first document keeps the line
    assert judge(docs.union(docs).union(docs.where("doc_id % 3 = 0"))) == once
    # Another text under the same doc_id is judged by itself.
    other = spark.createDataFrame([(5, "short", "s")], docs.schema)
    assert once < judge(docs.union(other))


def test_lines_of_data_are_no_boilerplate_at_any_length(spark):
    texts = [f"{i} 2024-01-{i:02} 17:{i:02}\nPage {i} of the great catalogue\n" + " ".join(f"own{i}x{k}" for k in range(60)) for i in range(30)]
    rows = {r.doc_id: r.clean_text for r in quality_rules.apply_quality_rules(documents(spark, texts, source="s")).collect()}
    assert all(rows[i].split("\n") == [texts[i].split("\n")[0], texts[i].split("\n")[2]] for i in range(1, 30))


def test_long_notices_are_boilerplate(spark):
    notice = " ".join(f"notice{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(100))
    texts = [f"{notice} {1990 + i}\n{' '.join(f'w{i}x{k}' for k in range(60 + 60 * (i % 2)))}" for i in range(40)]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, texts, source="s")).collect()}
    assert all(rows[i].clean_text == texts[i].split("\n")[1] and rows[i].kept == bool(i % 2) for i in range(1, 40))


def test_boilerplate_limit_does_not_rise_with_the_host(spark):
    notice, short = "All prices include value added tax", "Read more"
    texts = [f"{notice}\n{short}\nown{i}" for i in range(25)] + [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(6000)]
    docs = documents(spark, texts, source="s")
    rows = {r.doc_id: r.clean_text for r in quality_rules.apply_quality_rules(docs).where("doc_id < 25").collect()}
    assert all(notice not in rows[i] and short in rows[i] for i in range(1, 25))
    # Exact copies do not raise the limit of short lines either.
    copies = documents(spark, texts[:25] + ["copy"] * 6000, source="s")
    rows = {r.doc_id: r.clean_text for r in quality_rules.apply_quality_rules(copies).where("doc_id < 25").collect()}
    assert all(short not in rows[i] for i in range(1, 25))


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)] + ["Ä", "42"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([5, 13, 20, 30, 30])] + [(7, None), (8, ""), (None, "w1 w2")]
    texts = ODD_TEXTS + [f"{sentence(20)}, {rng.choice(items[:5])[1].upper()}! {sentence(rng.randrange(300))}" for _ in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = plain_words(text)
        for i in range(max(0, len(own) - 13) + 1 if own and item is not None else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(item)
    for block in (1_000_000, 60):  # one automaton, and several
        rows = decontamination.find_contamination(documents(spark, texts, hits="clash"), benchmark, block).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = plain_words(texts[r.doc_id])
            hit, found = set(), set()
            for window, ids in windows.items():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= ids
            assert (r.n_words, r.n_hit, {h.item_id for h in r.hits}) == (len(own), len(hit), found)
            assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
            for h in r.hits:
                assert plain_words(texts[r.doc_id][h.start:h.end]) == own[h.first_word:h.last_word + 1]


def test_license_phrases_and_notices(spark):
    texts = ODD_TEXTS + ["Under the MIT License. mit-license, Licensed under CC BY-NC 4.0.",
                         "x y Licensed under the Apache License, Version 2.0.", "license apache mit", "license " * 3000]
    rows = {r.doc_id: r for r in license_index.find_licenses(documents(spark, texts, notices="clash")).collect()}
    for i, text in enumerate(texts):
        own = plain_words(text)
        places = sorted((label, k) for phrase, label in license_index.PHRASES.items() for k in range(len(own))
                        if own[k:k + len(phrase.split())] == phrase.split())
        assert rows[i].n_words == len(own) and sorted(map(tuple, rows[i].phrases)) == places
    first = len(ODD_TEXTS)
    assert {n.label for n in rows[first].notices} == {"cc-by-nc-4.0", "mit-release"} - ({"mit-release"} if "released" in texts[first] else set())
    assert [(n.label, n.pos, n.score) for n in rows[first + 1].notices] == [("apache-2.0", 2, 1.0)]
    assert not rows[first + 2].notices and not rows[first + 3].notices


def test_licence_words_are_split_off_the_text(spark):
    texts = [*ODD_TEXTS, " ,MIT license.", "mit", "...", "a\x00b\x7f", "`A`-\U0001F600 x\n\nÉ2_", "\n" * 50 + "z"]
    docs = documents(spark, texts)
    words = docs.select("doc_id", license_index.lower_words(F.col("text")).alias("words"))
    for r in words.collect():
        assert r.words == plain_words((texts[r.doc_id] or "").lower())
    # Extracting the words match by match takes several times the CPU time.
    plan = license_index.find_licenses(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" in plan and "regexp_extract_all" not in plan


def test_notices_match_a_search_at_every_place(spark):
    """A notice is where its key phrase stands and at least two of its rarest words are in place."""
    rng = random.Random(12)
    notices = license_index.NOTICES
    texts = list(ODD_TEXTS)
    for _ in range(90):
        parts = [rng.choice(notices)[1].split() for _ in range(4)]
        for part in parts:  # spoil some, cut others off
            for _ in range(rng.randrange(3)):
                part[rng.randrange(len(part))] = rng.choice(["license", "the", "other"])
        texts.append(" ".join(w for part in parts for w in part[rng.choice([0, 0, 2]):]))
    docs = documents(spark, texts)
    rare = license_index.rarest_words(docs, notices)
    rows = license_index.find_licenses(docs).collect()
    total = 0
    for r in rows:
        own = dict(enumerate(plain_words(texts[r.doc_id])))
        expected = []
        for label, notice, key in notices if len(own) < 1000 else ():
            words = notice.split()
            key_at = f" {notice} ".index(f" {key} ")
            first = len(notice[:key_at].split())
            for start in range(-len(words), len(own)):
                held = [own.get(start + k) == w for k, w in enumerate(words)]
                if all(held[first:first + len(key.split())]) and sum(held[words.index(w)] for w in rare[notice]) >= 2:
                    expected.append((label, start, sum(held) / len(words)))
        assert sorted(map(tuple, r.notices)) == sorted(expected)
        total += len(expected)
    assert total > 100


@pytest.mark.parametrize("label, text", [
    ("bsd-3-clause", "// SPDX-License-Identifier: BSD-3-Clause"), ("apache-2.0", "Licensed under Apache-2.0, see the file."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software and associated "
            "documentation files (the \"Software\"), to deal\n in the Software without restriction"),
    ("gpl-3.0", "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 "
                "of the License, or\n# (at your option) any later version."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.")])
def test_standard_licence_texts_are_found(spark, label, text):
    found = license_index.find_licenses(documents(spark, [f"Some code. {text}"])).first()
    assert [(n.label, n.score) for n in found.notices] == [(label, 1.0)]


def test_learned_formats_find_unlabelled_credentials(spark):
    rng = random.Random(3)
    # Made-up credentials of one format: two letters, then digits and hex letters.
    fake = lambda: "zk" + "".join(rng.choice("0123456789abcdef") for _ in range(22))
    labelled = spark.createDataFrame([("vendor", fake()) for _ in range(300)] + [(None, "x"), ("vendor", None)], "kind string, value string")
    automata = secret_scan.learn_formats(labelled)
    new = [fake() for _ in range(30)]
    texts = [f"see {s} here" for s in new] + ODD_TEXTS + ["call 4111111111111111 or a-long-hyphenated-word-2024", "password = hunter22 and token: abc"]
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents(spark, texts, secrets="clash"), automata).collect()}
    assert sum(any(s.kind == "format" or s.kind == "hex" for s in rows[i]) for i in range(30)) >= 27
    assert not any(rows[i] for i in range(30, len(texts) - 1))
    assert [tuple(s) for s in rows[len(texts) - 1]] == [("assign", 0, 19)]


def test_short_credentials_without_digits_are_scored(spark):
    rng = random.Random(5)
    # Made-up credentials: six times a capital and a small letter.
    fake = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") + rng.choice("ghijklmnopqrstuvwxyz") for _ in range(6))
    automata = secret_scan.learn_formats(spark.createDataFrame([("vendor", fake()) for _ in range(300)], "kind string, value string"))
    texts = [f"see {fake()} here" for _ in range(30)] + ["Extraordinary circumstances ANNOUNCEMENTS international 123456789012"]
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents(spark, texts), automata).collect()}
    assert sum(bool(rows[i]) for i in range(30)) >= 27 and not rows[30]


def test_formats_are_learned_from_a_given_table(spark, scratch):
    rng = random.Random(6)
    # Made-up credentials that never follow a word such as token.
    fake = lambda: "zk" + "".join(rng.choice("0123456789GHJK") for _ in range(18))
    documents(spark, [f"see {fake()} here" for _ in range(20)]).write.parquet(f"{scratch}/documents.parquet")
    labelled = spark.createDataFrame([("vendor", fake()) for _ in range(200)], "kind string, value string")
    found = lambda *given: queries.document_secrets(spark, scratch, *given).where("spans != ''").count()
    assert found() == 0 and found(labelled) > 10  # most of them


@pytest.mark.parametrize("operator", [
    quality_rules.apply_quality_rules, license_index.find_licenses,
    lambda docs: secret_scan.find_secrets(docs, {})])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, [], source="s")).count() == 0
