"""All segmentations of words into weighted subword pieces, summed for many words at a time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
PAD = 0x1FFFFF  # fills up shorter words; no character has this number
CELLS = 1 << 15  # characters of the words that are taken together


@dataclass
class Chunk:
    """Words side by side, and the pieces that end at each position.

    ``edges[end, longest - size, word]`` is the log weight of the piece of ``size``
    characters that ends at ``end``, for sizes up to the ``longest`` found; ``places`` are the flat positions of the pieces
    numbered ``found``. ``characters`` are the distinct characters, and ``which`` the
    one at every position.
    """

    edges: np.ndarray
    places: np.ndarray
    found: np.ndarray
    characters: np.ndarray
    which: np.ndarray


class Lattice:
    """Segmentations under pieces with log weights.

    A character that is no piece itself is spelled with the pieces of its bytes;
    a byte without a piece has the lowest weight.
    """

    def __init__(self, weights: dict[str, float]):
        self.byte_weights = {p: w for p, w in weights.items() if BYTE_PIECE.fullmatch(p)}
        self.pieces = [p for p in weights if p and p not in self.byte_weights]
        self.weights = np.array([weights[p] for p in self.pieces])
        self.floor = min(weights.values())
        self.longest = max(map(len, self.pieces), default=1)
        # A prefix tree of the pieces: (node, character) to node, as sorted keys.
        nodes, piece_of = {}, {}
        for number, piece in enumerate(self.pieces):
            node = 0
            for character in piece:
                node = nodes.setdefault(node << 21 | ord(character), len(nodes) + 1)
            piece_of[node] = number
        self.keys = np.array([*sorted(nodes), np.iinfo(np.int64).max])
        self.targets = np.array([*(nodes[k] for k in self.keys[:-1].tolist()), 0])
        self.piece_at = np.array([piece_of.get(node, -1) for node in range(len(nodes) + 1)])

    def spelled(self, character: int) -> list[str]:
        """The byte pieces of a character."""
        return [f"<0x{b:02X}>" for b in chr(character).encode("utf-8", "surrogatepass")]

    def chunks(self, words: list[str]) -> Iterator[tuple[np.ndarray, Chunk]]:
        """The words by length, in groups of about ``CELLS`` characters, with their positions in ``words``."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        first = 0
        while first < len(words):
            # The longest word of the group sets the room for each.
            room = np.arange(1, len(words) - first + 1) * (sizes[order[first:]] + 1)
            end = first + max(1, int(np.searchsorted(room, CELLS, side="right")))
            own = order[first:end]
            codes = np.full((len(own), sizes[own[-1]] + 1), PAD, dtype=np.int64)
            text = "".join([words[i] for i in own.tolist()]).encode("utf-32-le", "surrogatepass")
            codes[np.arange(codes.shape[1]) < sizes[own][:, None]] = np.frombuffer(text, dtype="<u4")
            yield own, self.chunk(np.ascontiguousarray(codes.T))
            first = end

    def chunk(self, codes: np.ndarray) -> Chunk:
        """The pieces in ``codes``, a row per position with the character of every word, the last row all ``PAD``."""
        length, count = codes.shape[0] - 1, codes.shape[1]
        characters, which = np.unique(codes[:-1], return_inverse=True)
        single = [0.0 if c == PAD else sum(self.byte_weights.get(n, self.floor) for n in self.spelled(c)) for c in characters.tolist()]
        flat, matches = codes.ravel(), []
        starts, nodes = np.arange(length * count), np.zeros(length * count, dtype=np.int64)
        for size in range(1, self.longest + 1):
            keys = nodes << 21 | flat[starts + (size - 1) * count]
            at = np.searchsorted(self.keys, keys)
            alive = self.keys[at] == keys
            starts, nodes = starts[alive], self.targets[at[alive]]
            if not len(starts):
                break
            pieces = self.piece_at[nodes]
            whole = pieces >= 0
            if whole.any():
                matches.append((size, starts[whole], pieces[whole]))
        longest = matches[-1][0] if matches else 1
        edges = np.full((length + 1, longest, count), -np.inf)
        edges[1:, -1] = np.array(single)[which.reshape(length, count)]
        none = np.zeros(0, dtype=np.int64)
        places = np.concatenate([none, *(((s // count + size) * longest + longest - size) * count + s % count for size, s, _ in matches)])
        found = np.concatenate([none, *(pieces for *_, pieces in matches)])
        edges.reshape(-1)[places] = self.weights[found]
        return Chunk(edges, places, found, characters, which.ravel())

    def forward(self, edges: np.ndarray) -> np.ndarray:
        """Log probability of every word up to each position, over all segmentations; position 0 is row ``longest``."""
        longest = edges.shape[1]
        total = np.full((longest + len(edges), edges.shape[2]), -np.inf)
        total[longest] = 0.0
        for end in range(1, len(edges)):
            terms = total[end:end + longest] + edges[end]
            top = terms.max(axis=0)
            total[longest + end] = top + np.log(np.exp(terms - top).sum(axis=0))
        return total

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """The log probability of every word."""
        out = np.zeros(len(words))
        for own, chunk in self.chunks(words):
            out[own] = self.forward(chunk.edges)[-1]
        return out

    def expected_counts(self, words: list[str], times: np.ndarray) -> Counter:
        """How often each piece is expected when every word is used ``times`` times.

        The whole weight starts at the end of a word and is passed back to the
        positions that it came from, by their share in the forward sums.
        """
        counts, sums = Counter(), np.zeros(len(self.pieces))
        for own, chunk in self.chunks(words):
            edges, total = chunk.edges, self.forward(chunk.edges)
            passed = np.zeros_like(total)
            passed[-1] = times[own]
            for end in range(len(edges) - 1, 0, -1):
                here = edges.shape[1] + end
                edges[end] = np.exp(total[end:here] + edges[end] - total[here]) * passed[here]
                passed[end:here] += edges[end]
            shares = edges.reshape(-1)
            sums += np.bincount(chunk.found, shares[chunk.places], len(sums))
            shares[chunk.places] = 0.0  # what is left was spelled with bytes
            spelled = np.bincount(chunk.which, edges[1:, -1].ravel(), len(chunk.characters))
            for i in np.flatnonzero((spelled > 0) & (chunk.characters != PAD)).tolist():
                for name in self.spelled(int(chunk.characters[i])):
                    counts[name] += float(spelled[i])
        for i in np.flatnonzero(sums).tolist():
            counts[self.pieces[i]] += float(sums[i])
        return counts
