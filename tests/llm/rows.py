"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import re

ODD_TEXTS = [None, "", "  \n\t ", "one", "Ünï cödé wörds, here", "same text twice " * 5, "same text twice " * 5, "x" * 5000, "a b c " * 3000]


def documents(spark, texts, **extra):
    """``doc_id`` from 0 and ``text``, with constant extra columns."""
    names = ["doc_id", "text", *extra]
    schema = ", ".join(["doc_id long", "text string", *[f"{c} string" for c in extra]])
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], schema).select(*names)


def lower(text):
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
