"""Credentials in texts: known patterns, and formats learned from labelled examples.

For each kind of labelled credential a prefix tree of its examples is built
over character classes, and states whose continuations are statistically
compatible are merged into a probabilistic automaton. Every candidate string of
a text is scored by how much likelier an automaton makes it than ordinary
strings are; likely ones are reported beside the pattern matches.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import job_folder

# Kind, pattern, the group that holds the credential, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
# A regular expression search for a run of 24 is faster than one for every run; longer runs are the same matches.
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SIGNS = "A-Za-z0-9+/_=-"  # characters of a candidate
LONG = 16  # every automaton scores strings of this length; shorter ones only if an example is as short
LEARNED = "format"
STOP = "$"
ALPHA = 0.05  # the test's chance of keeping equal states apart
LEAST_GAIN = 0.7  # log-likelihood gain per character over ordinary strings
MAX_EXAMPLES = 500  # examples that an automaton learns from, per kind


CLASSES = str.maketrans({c: k for k, members in (("0", string.digits), ("a", "abcdef"), ("g", string.ascii_lowercase[6:]),
                                                 ("A", string.ascii_uppercase)) for c in members})


def classes(value: str) -> str:
    """A string with each character replaced by its class: digit, hex letter, other lower or upper case, or itself."""
    return value.translate(CLASSES) + STOP


class Automaton:
    """A probabilistic automaton: per state, counts and targets of its symbols."""

    def __init__(self, examples: list[str]):
        self.least = min(LONG, *map(len, examples))
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in classes(example):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
        self.merge_states()

    def differ(self, a: int, b: int) -> bool:
        """Whether the symbol shares of two states differ by more than chance (Hoeffding bound)."""
        n, m = self.counts[a].total(), self.counts[b].total()
        if not n or not m:
            return bool(n) != bool(m)
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > bound for s in self.counts[a].keys() | self.counts[b].keys())

    def compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self.differ(a, b):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def merge_states(self) -> None:
        """Takes the tree's states in order of depth: each joins a compatible settled state or is settled itself."""
        settled, waiting = [0], deque((0, s) for s in sorted(self.next[0]))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol]
            if state in settled:
                continue
            target = next((r for r in settled if self.compatible(r, state)), None)
            if target is None:
                settled.append(state)
                waiting.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[parent][symbol] = target
                self.fold(target, state, settled, waiting)

    def fold(self, target: int, state: int, settled: list[int], waiting: deque) -> None:
        """Adds the subtree of ``state`` to ``target``."""
        pairs = [(target, state)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child
                    if a in settled:
                        waiting.append((a, symbol))

    def log_probability(self, symbols: str) -> float:
        """Log probability of a string of character classes; a class never seen in a state leaves it there, at a high price."""
        state, total = 0, 0.0
        for symbol in symbols:
            seen = self.counts[state][symbol]
            if not seen:
                total += math.log(UNSEEN)
                continue
            total += math.log(seen / self.counts[state].total())
            state = self.next[state][symbol]
        return total


# Chance of each class in ordinary strings, which are words with few digits and signs, numbers, or words in capitals.
ORDINARY = ({"0": 0.05, "a": 0.25, "g": 0.6, "A": 0.05, STOP: 0.05}, {"0": 0.94, STOP: 0.05}, {"A": 0.94, STOP: 0.05})
OTHER_CLASS = 0.01
UNSEEN = 0.002  # chance of a class that an automaton's state never had


def format_gain(symbols: str, automata: dict[str, Automaton]) -> float:
    """The best automaton's log-likelihood gain per character over ordinary strings, for a string of character classes."""
    plain = max(sum(math.log(chances.get(s, OTHER_CLASS)) for s in symbols) for chances in ORDINARY)
    fitting = [a for a in automata.values() if len(symbols) > a.least]
    return max((a.log_probability(symbols) - plain for a in fitting), default=-math.inf) / len(symbols)


def candidates(automata: dict[str, Automaton]) -> re.Pattern:
    """Pattern of the strings that are long enough for one of the automata."""
    least = min((a.least for a in automata.values()), default=1)
    return re.compile(f"(?<![{SIGNS}])[{SIGNS}]{{{least},}}")


def pattern_matches(text: str) -> list[tuple[str, int, int]]:
    """``kind``, start and end of the known patterns, by start, then kind."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def pattern_credentials(docs: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of the credentials that the known patterns find: labelled examples of their formats."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                for kind, pattern, group, least in PATTERNS:
                    rows += [(kind, m[group]) for m in (HEX_RUN if kind == "hex" else pattern).finditer(text) if len(m[group]) >= least]
            yield pd.DataFrame(rows, columns=["kind", "value"])

    return docs.select("text").mapInPandas(find, "kind string, value string")


def learn_formats(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict[str, Automaton]:
    """One automaton per kind of ``labelled`` (``kind``, ``value``), from up to ``max_examples`` distinct values each.

    The values with the smallest hashes are taken, so the choice does not depend on the layout.
    """
    path = f"{job_folder(labelled.sparkSession, 'credentials')}/values"  # read once per kind below
    labelled.where("kind is not null and length(value) > 0").distinct().write.parquet(path)
    values = labelled.sparkSession.read.schema("kind string, value string").parquet(path)
    smallest = lambda kind: values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples)
    kinds = sorted(r.kind for r in values.select("kind").distinct().collect())  # the kinds are few
    return {kind: Automaton([r.value for r in smallest(kind).collect()]) for kind in kinds}


def find_secrets(docs: DataFrame, automata: dict[str, Automaton], least_gain: float = LEAST_GAIN) -> DataFrame:
    """``docs`` with ``secrets``: ``kind``, ``start`` and ``end`` (characters, end exclusive), in order of start.

    Pattern matches come with their kind; candidates that only an automaton
    finds likely have the kind ``format`` and never overlap a pattern match.
    Null and empty texts have none. Every row gives one row; other columns pass
    through, a column named ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        candidate = candidates(shared.value)
        # Most words have the classes of another one.
        likely = lru_cache(1 << 18)(lambda symbols: format_gain(symbols, shared.value) >= least_gain)
        for texts in batches:
            yield pd.Series([secrets(t, candidate, likely) if t else [] for t in texts], dtype=object)

    def secrets(text: str, candidate: re.Pattern, likely: Callable[[str], bool]) -> list[dict]:
        found = pattern_matches(text)
        taken = list(found)
        for m in candidate.finditer(text) if shared.value else ():
            if likely(classes(m[0])) and not any(start < m.end() and m.start() < end for _, start, end in taken):
                found.append((LEARNED, m.start(), m.end()))
        order = [kind for kind, *_ in PATTERNS] + [LEARNED]
        return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(found, key=lambda x: (x[1], order.index(x[0])))]

    return docs.drop("secrets").withColumn("secrets", scan("text"))
