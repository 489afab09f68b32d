"""Operators over a whole corpus and over pages, against brute-force versions and held-out rows."""

from __future__ import annotations

import gzip
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from stratus.llm import html_text, mixing, simhash, subword_model, warc_derivatives
from stratus.llm.components import connected_components
from stratus.llm.lattice import Lattice
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, blank_words, documents, lower


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        new = {n: min(label[m] for m in nodes if linked(n, m)) for n in nodes}
        changed, label = new != label, new
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    pairs = {frozenset(p) for p in links}
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    expected = smallest_reachable(nodes, lambda a, b: a == b or frozenset((a, b)) in pairs)
    rows = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == expected and len(rows) == len(expected)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.choice("red green blue cyan pink grey".split()) + str(rng.randrange(40)) for _ in range(150)] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(150)] = "other"
            texts.append(" ".join(copy))
    prints = [simhash.fingerprint(t) for t in texts]
    expected = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.near_duplicates(documents(spark, texts, component_id="clash")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", expected[i]) for i in expected}
    kept = simhash.one_per_group(documents(spark, texts, other="x"))
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) and kept.columns == ["doc_id", "text", "other"]


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(6)
    bits = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    bits[1500:] = bits[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64))
    found = {frozenset((a, b)) for left, right in simhash.tile_links(bits, np.ones(3000, bool)) for a, b in zip(left.tolist(), right.tolist())}
    assert found == {frozenset((i, i + 1500)) for i in range(1500)}


def segmentations(text, weights):
    """Sum of the probabilities of all ways to cut a text into pieces."""
    return 1.0 if not text else sum(math.exp(weights[text[:k]]) * segmentations(text[k:], weights)
                                    for k in range(1, len(text) + 1) if text[:k] in weights)


def test_lattice_sums_all_segmentations():
    weights = {p: -0.3 * len(p) - i / 9 for i, p in enumerate(["▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab"])}
    lattice = Lattice(weights)
    words = ["▁a", "▁abab", "▁babaab", "▁" + "ab" * 9]
    for word, log in zip(words, lattice.log_probabilities(words)):
        assert math.isclose(log, math.log(segmentations(word, weights)))
    counts = lattice.expected_counts(words, np.array([3, 1, 0, 2]))
    assert math.isclose(sum(len(p) * n for p, n in counts.items()), 3 * 2 + 5 + 2 * 19)
    # A piece's expected count is the slope of the log probability in its log weight.
    raised = Lattice({**weights, "ab": weights["ab"] + 1e-6}).log_probabilities(words[1:2])
    assert math.isclose((raised - lattice.log_probabilities(words[1:2]))[0] / 1e-6,
                        lattice.expected_counts(words[1:2], np.array([1]))["ab"], rel_tol=1e-4)


def test_characters_without_a_piece_are_spelled_in_bytes():
    lattice = Lattice({"▁": -1.0, "a": -2.0, "<0xC3>": -3.0, "<0xA9>": -4.0})
    assert lattice.log_probabilities(["▁aé", "▁", "é" * 40_000]).tolist() == pytest.approx([-10.0, -1.0, -280_000.0])
    assert lattice.expected_counts(["▁éé"], np.array([2])) == pytest.approx({"▁": 2, "<0xC3>": 4, "<0xA9>": 4})


def test_text_probability_matches_counts(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + [" ".join(rng.choice(["The", "the", "cat", "Ünï", f"w{rng.randrange(300)}"]) for _ in range(30)) for _ in range(60)]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    tokens = [[*blank_words(lower(t)), ""] for t in texts]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    n, v = counts.total(), len(counts)
    rows = subword_model.score_documents(documents(spark, texts, score="clash"), subword_model.vocabulary_weights()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_mixing_meets_its_targets_and_tells_held_out_domains(spark):
    rng = random.Random(8)
    words = {"good": ["fine", "clear", "sound"], "plain": ["list", "menu", "item"]}
    domain = [("good", "plain")[i % 4 == 0] for i in range(400)]
    texts = [" ".join(rng.choice(words[d] + ["and", "the"]) for _ in range(rng.randrange(5, 60))) for d in domain] + [None, ""]
    labelled = spark.createDataFrame([(i, domain[i]) for i in range(200)] + [(1, None), (9999, "good")], "doc_id long, domain string")
    rows = mixing.mix_to_targets(documents(spark, texts, rate="clash"), labelled, {"good": 0.4, "plain": 0.6}).collect()
    assert len(rows) == 402 and all(r.rate >= 0 for r in rows)
    total = sum(r.n_tokens for r in rows)
    assert math.isclose(sum(r.n_tokens * r.rate * r.posteriors[0] for r in rows) / total, 0.4, abs_tol=1e-3)
    assert sum((r.posteriors[0] > 0.5) == (domain[r.doc_id] == "good") for r in rows if 200 <= r.doc_id < 400) >= 190
    even = mixing.mix_to_targets(documents(spark, texts), labelled.limit(0), {"good": 0.4, "plain": 0.6})
    assert {r.rate for r in even.collect()} == {1.0}


# A made-up page with every part that does not belong to the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href="/">Site</a></header>
<nav><ul><li><a href="/a">A</a></li></ul></nav><div id="cookie-notice">We use cookies</div><div class="ad">Buy now</div>
<article><h1>A  title</h1><p>One &amp; two<br>three<p>Last.<script>var x="</p>";</script></article>
<div class="sidebar"><p>%s</p></div><form><label>Name</label></form><section id="comments"><p>%s</p></section><footer>&copy;</footer>""" % (
    "more words " * 40, "nice text " * 40)


def test_main_text_of_pages(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<p>" + "plain words " * 30), (5, "<article>cut &am")]
    rows = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert rows == {1: "A title\n\nOne & two three\n\nLast.", 2: "", 3: "", 4: ("plain words " * 30).strip(), 5: "cut &am"}


PROSE = "Some words of prose that go on for a while, as articles do. " * 4


@pytest.mark.parametrize("html, blocks", [
    ("<div class='layout with-sidebar'><article><h1>T</h1><p>{p}</article><div class='sidebar'>{p}</div></div>", "T|{p}"),
    ("<nav><a>Home</a></nav><article><h1><a href='t'>A linked title of some length</a></h1><p>{p}</article>", "A linked title of some length|{p}"),
    ("<div class='layout-sidebar'><main><p>{p}</main></div>", "{p}"),
    ("<article><p class='share'>Share this<p>{p}<p>Short.<p>{p}</article>", "{p}|Short.|{p}"),
    ("<article><p>One.</p><div class='comments'>{p}</div></article><div id='comments'><article>{p}</article></div>", "One."),
    ("<article><p>{p}<p><a href='r'>The report that this is about</a><p>{p}<ul><li><a>One article to read<li><a>Another article to read"
     "<li><a>The last article to read</ul></article>", "{p}|The report that this is about|{p}"),
    ("<div><a>Home</a><p><a>News</a></div><div><h1>A title</h1><p>{p}<p>Short.<p>{p}</div><div>2020 <a>Terms</a></div>", "A title|{p}|Short.|{p}"),
    ("<ul><li>{p}<li>{p}</ul><table><tr><td>{p}<td><b>{p}<tr><td>{p}</b></table>", "{p}|{p}|{p}|{p}|{p}")])
def test_main_text_of_common_markup(spark, html, blocks):
    """Layout names, unclosed tags, comments, link lists and pages that mark no article."""
    pages = spark.createDataFrame([(html.format(p=PROSE),)], "html string")
    assert html_text.extract_main_text(pages).first().text.split("\n\n") == blocks.format(p=PROSE.strip()).split("|")


@pytest.mark.parametrize("piece", ["<b>x ", "<p>x ", "<div>x ", "<b><i></b>x ", "<a>x ", "<!-- x ", "<div><b>x</div></b>"])
def test_blocks_of_long_pages_with_unclosed_tags(piece):
    """Time grows with the page: a search through all open tags would take hours here."""
    assert html_text.page_blocks(piece * 100_000)


def test_tree_splits_on_text_features():
    def features(tree):
        return set() if isinstance(tree, int) else {tree[0]} | features(tree[2]) | features(tree[3])

    rows = html_text.labelled_features(html_text.LABELLED_PAGES)
    tree = html_text.train_tree(rows)
    assert len(features(tree)) > 2 and all(html_text.classify(tree, r) == r[-1] for r in rows)


def test_derivatives_refer_to_their_response(spark):
    block = b"HTTP/1.1 404 Not Found\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b:c\r\n\r\n<p>caf\xe9</p>"
    source = spark.createDataFrame([("<urn:uuid:1>", "http://a", "d", "sha1:x", bytearray(block)), (None, None, None, None, None)],
                                   "record_id string, target_uri string, date string, payload_digest string, block binary")
    rows = warc_derivatives.build_derivatives(source).collect()
    meta, text = [r for r in rows if r.refers_to == "<urn:uuid:1>"]
    assert (text.type, text.block, text.content_length, text.source_digest) == ("conversion", "café", 5, "sha1:x")
    assert "http-status: 404" in meta.block and "http-header-X-A: b:c" in meta.block
    assert "WARC-Refers-To: <urn:uuid:1>" in text.header and len(rows) == 4 and meta.record_id != text.record_id


@pytest.mark.parametrize("coding, encode", [
    ("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda b: zlib.compress(b)[2:-4]), ("X-GZIP", gzip.compress),
    ("gzip, deflate", lambda b: zlib.compress(gzip.compress(b))), ("identity", bytes)])
@pytest.mark.parametrize("chunked", [False, True])
def test_encoded_bodies_give_the_same_text(coding, encode, chunked):
    page = "<p>café</p>".encode() * 500
    body = encode(page)
    if chunked:
        parts = [body[i:i + 70] for i in range(0, len(body), 70)]
        body = b"".join(b"%X;a=b\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nTrailer: x\r\n\r\n"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {coding}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
    assert warc_derivatives.parse_response(head + body)[3] == "\n".join(["café"] * 500)


def test_unreadable_bodies_give_no_text():
    text = lambda coding, body: warc_derivatives.parse_response(f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\n\r\n".encode() + body)[3]
    assert text("unheard-of", b"abc") == text("gzip", b"") == "" and text("gzip", b"plain after all") == "plain after all"
    whole = "".join(map(str, range(9000)))
    cut = text("gzip", gzip.compress(whole.encode())[:-3000])
    assert cut and whole.startswith(cut)
    assert text("gzip", gzip.compress(b"one ") + gzip.compress(b"two")) == "one two"


def test_pipeline_keeps_columns_and_clean_documents(spark):
    result = corpus_pipeline.run(spark, data_dir("odd"))
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert result.count() > 700


@pytest.mark.parametrize("operator", [simhash.near_duplicates, lambda d: subword_model.score_documents(d, {"a": -1.0})])
def test_empty_corpus(spark, operator):
    assert operator(documents(spark, [])).count() == 0
