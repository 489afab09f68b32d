"""Licence notices found with a positional index of rare words.

Notices are indexed by their words that are rarest in the corpus: each word has
postings of the notices that hold it and its position there. A text's licence
words are looked up in one pass, whatever the number of notices, and postings
that agree on a notice and its start give a candidate place. A place counts if
the notice's key phrase stands where it belongs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.columns import let

# Phrases that name a licence, and the label they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Identifiers of licences as package files and source headers write them, and the words before them.
IDENTIFIERS = """0bsd agpl-3.0 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsl-1.0 cc-by-4.0 cc-by-nc-4.0 cc-by-nc-nd-4.0
    cc-by-nc-sa-4.0 cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mpl-1.1
    mpl-2.0 ofl-1.1 unlicense wtfpl zlib""".split()
IDENTIFIER_OPENINGS = ("spdx license identifier", "licensed under", "licensed under the", "available under the")

# Label, notice and the key phrase that must stand in it; a label has one entry per wording.
WORDINGS = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0",
     "apache org licenses license 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at https www apache org licenses license 2 0",
     "https www apache org licenses license 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
     "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
     "gnu general public license as published by the free software foundation version 2"),
    ("gpl-2.0", "under the terms of the gnu general public license version 2 as published by the free software foundation",
     "gnu general public license version 2 as published"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
     "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license",
     "gnu general public license as published by the free software foundation version 3"),
    ("lgpl", "licensed under the gnu lesser general public license version", "lesser general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license as published"),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation",
     "gnu library general public license as published"),
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license",
     "gnu affero general public license as published"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
     "gnu free documentation license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license version 1 1"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("epl-1.0", "made available under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
    ("cddl", "subject to the terms of the common development and distribution license", "common development and distribution license"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike 4 0"),
    ("cc-by-sa-3.0", "licensed under a creative commons attribution sharealike 3 0 unported license",
     "creative commons attribution sharealike 3 0"),
    ("cc-by-nc-sa-4.0", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
     "creative commons attribution noncommercial sharealike 4 0"),
    ("cc-by-nc-nd-4.0", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
     "creative commons attribution noncommercial noderivatives 4 0"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related or neighboring rights"),
    ("mit-release", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
     "and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
     "modify and distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is",
     "fee is hereby granted the software is provided"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
     "contributors may be used to endorse or promote products"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     "authors be held liable for any damages arising from the use of this software"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", "sil open font license version 1 1"),
    ("artistic", "under the terms of the artistic license", "the artistic license"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def identifier_notices() -> list[tuple[str, str, str]]:
    """A notice per identifier and opening; as they are short, the whole notice is its key phrase."""
    plain = {name: name.replace("-", " ").replace(".", " ") for name in IDENTIFIERS}
    return [(name, f"{opening} {words}", f"{opening} {words}") for name, words in plain.items() for opening in IDENTIFIER_OPENINGS]


NOTICES = (*WORDINGS, *[n for n in identifier_notices() if n[1] not in {notice for _, notice, _ in WORDINGS}])
RARE_WORDS = 3  # rarest words of a template in the index
LEAST_WORDS = 2  # indexed words that must agree on a place

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, in lower case; none for null.

    Splitting takes a fraction of the CPU time that extracting every match does.
    """
    # What stands before the first and after the last separator may be empty.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def at(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether ``phrase`` stands at position ``start``."""
    return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase)) == F.lit(phrase))


def rarest_words(docs: DataFrame, notices: Sequence[tuple[str, str, str]]) -> dict[str, list[str]]:
    """Per notice its ``RARE_WORDS`` words with the highest inverse document frequency in ``docs``.

    Words that a notice repeats are left out, so that a word has one position.
    """
    vocabulary = sorted({w for _, notice, _ in notices for w in notice.split()})
    present = F.array_intersect(F.array(*[F.lit(w) for w in vocabulary]), lower_words(F.col("text")))
    rows = docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()  # one row per licence word
    frequency = {r.word: r["count"] for r in rows}
    rank = lambda word: (math.log1p(frequency.get(word, 0)), word)
    return {notice: sorted([w for w in set(notice.split()) if notice.split().count(w) == 1], key=rank)[:RARE_WORDS]
            for _, notice, _ in notices}


def word_postings(notices: Sequence[tuple[str, str, str]], rare: dict[str, list[str]]) -> dict[str, list[tuple[int, int]]]:
    """Per indexed word the notices that hold it, by number, and its position in them."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, (_, notice, _) in enumerate(notices):
        words = rare[notice]
        # The only indexed word of a short notice is posted twice, so that it agrees with itself.
        for word in words if len(words) >= LEAST_WORDS else words * LEAST_WORDS:
            postings.setdefault(word, []).append((number, notice.split().index(word)))
    return postings


def notice_places(words: Column, licence_words: Column, notices: Sequence[tuple[str, str, str]], postings: dict[str, list[tuple[int, int]]]) -> Column:
    """``label``, ``pos`` and ``score`` (share of the notice's words in place) per place of a notice."""
    posting = lambda number, at: F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at"))
    index = F.create_map(*[c for word, found in postings.items() for c in (F.lit(word), F.array(*[posting(*p) for p in found]))])
    starts = F.flatten(F.transform(F.filter(licence_words, lambda x: x["word"].isin(list(postings))), lambda x: F.transform(
        index[x["word"]], lambda p: F.struct(p["notice"].alias("notice"), (x["pos"] - p["at"]).alias("start")))))
    # Equal places are neighbours after sorting.
    agreed = let(F.sort_array(starts), lambda s: F.array_distinct(
        F.filter(s, lambda x, i: F.coalesce(F.get(s, i + LEAST_WORDS - 1) == x, F.lit(False)))))

    key_start = lambda notice, key: next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
    templates = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(notice.split()).alias("words"), F.lit(key.split()).alias("key"),
                                   F.lit(key_start(notice.split(), key.split())).alias("key_at")) for label, notice, key in notices])

    def keyed(place: Column) -> Column:
        template = F.get(templates, place["notice"])
        first = place["start"] + template["key_at"]
        return (first >= 0) & (F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(template["key"])) == template["key"])

    def scored(place: Column) -> Column:
        template = F.get(templates, place["notice"])
        # Positions before the text read as past its end: nothing stands there.
        word = lambda k: F.get(words, F.when(place["start"] + k >= 0, place["start"] + k).otherwise(F.size(words)))
        held = F.size(F.filter(template["words"], lambda w, k: F.coalesce(word(k) == w, F.lit(False))))
        return F.struct(template["label"].alias("label"), place["start"].cast("long").alias("pos"),
                        (held / F.size(template["words"])).alias("score"))

    return F.transform(F.filter(agreed, keyed), scored)


def phrase_places(words: Column, licence_words: Column, phrase: list[str], label: str) -> Column:
    """``label`` and ``pos`` per place of a phrase."""
    starts = F.filter(licence_words, lambda x: (x["word"] == phrase[0]) & at(words, x["pos"], phrase))
    return F.transform(starts, lambda x: F.struct(F.lit(label).alias("label"), x["pos"].cast("long").alias("pos")))


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` (``label``, ``pos``), ``notices`` (``label``, ``pos``, ``score``).

    ``phrases`` has every place where a licence is named, ``notices`` every
    notice with the share of its words that stand in place. Positions count
    words from 0. Null and blank texts have no words and no places. Every row
    gives one row; other columns pass through, those named like a result are replaced.
    """
    docs = docs.drop("n_words", "phrases", "notices", "license_scan")
    postings = word_postings(notices, rarest_words(docs, notices))
    vocabulary = sorted(set(postings) | {p.split()[0] for p in PHRASES})

    def scan(words: Column) -> Column:
        # Only licence words get a struct; most words are none.
        numbered = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("pos")))))
        return let(numbered, lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"), phrases(words, found).alias("phrases"),
            notice_places(words, found, notices, postings).alias("notices")))

    def phrases(words: Column, found: Column) -> Column:
        return F.concat(*[phrase_places(words, found, phrase.split(), label) for phrase, label in PHRASES.items()])

    scanned = docs.withColumn("license_scan", let(lower_words(F.col("text")), scan))
    return scanned.withColumns({c: F.col(f"license_scan.{c}") for c in ("n_words", "phrases", "notices")}).drop("license_scan")
