"""Merge table of a byte-level BPE tokenizer file, as arrays that numpy can look up.

A ``tokenizers`` JSON file holds a vocabulary and a list of merges in order of
rank. :func:`load` turns it into a :class:`Vocabulary`, once per process.

Two facts about byte-pair merging carry the modules built on this one:

* a sequence of tokens is the encoding of a word exactly when every adjacent
  pair of it is compatible, that is, when no merge ever crosses their border;
* whether a pair is compatible depends on the two tokens alone.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property, lru_cache

import numpy as np

NEVER = np.iinfo(np.int32).max

#: How the byte-level scheme splits a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Tokens, merge ranks and merge trees of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet, ids = byte_alphabet(), model["vocab"]
        #: Text of each special token -> its id. They are found before words are split.
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        #: The bytes of each token, by id.
        self.token_bytes = [b""] * self.size
        for text, i in ids.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in text)
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int32)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        ranks = np.arange(len(merges))
        #: The two parts each token is merged from (-1 for single bytes), and the rank of that merge.
        self.left, self.right, self.born = (np.full(self.size, -1, np.int32) for _ in range(3))
        self.left[made], self.right[made], self.born[made] = left, right, ranks
        if len(set(made)) < len(made) or (np.maximum(self.born[left], self.born[right]) >= ranks).any():
            raise ValueError(f"{path}: a token has several merges, or is merged before its parts")
        keys = left * self.size + right
        order = np.argsort(keys)
        self._keys, self._ranks, self._made = keys[order], ranks[order].astype(np.int32), made
        self._rank_of = dict(zip(zip(left.tolist(), right.tolist()), ranks.tolist()))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Child of each inner node by byte (0: none), and the token that ends at each node (-1: none)."""
        nodes, ends = [{}], {}
        for token, text in enumerate(self.token_bytes):
            if not text or text.decode("utf-8", "replace") in self.special:
                continue
            at = 0
            for byte in text:
                if (to := nodes[at].get(byte)) is None:
                    to = nodes[at][byte] = len(nodes)
                    nodes.append({})
                at = to
            ends[at] = token
        order = sorted(range(len(nodes)), key=lambda n: not nodes[n])  # inner nodes first; the root stays at 0
        place = {n: k for k, n in enumerate(order)}
        children = np.zeros((sum(map(bool, nodes)), 256), np.int32)
        for n, below in enumerate(nodes):
            for byte, to in below.items():
                children[place[n], byte] = place[to]
        token_at = np.full(len(nodes), -1, np.int32)
        for n, token in ends.items():
            token_at[place[n]] = token
        return children, token_at

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; NEVER where there is none."""
        keys = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (a >= 0) & (b >= 0), self._ranks[at], NEVER)

    def merged(self, ranks: np.ndarray) -> np.ndarray:
        """The token that the merge of each rank makes."""
        return self._made[ranks]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b stay two tokens when they stand side by side.

        While a is being merged, the part of it next to the border grows along
        the right edge of its merge tree; b's grows along its left edge. A merge
        crosses the border if two such parts have one whose rank comes before
        both have grown further. Of equal ranks, the leftmost merges first.
        """
        fine = np.ones(len(a), bool)
        rows, x, x_until = np.arange(len(a)), a, np.full(len(a), NEVER, np.int32)
        while len(rows):
            at, y, y_until = np.arange(len(rows)), b[rows], np.full(len(rows), NEVER, np.int32)
            while len(at):
                r = self.rank(x[at], y)
                crossed = (r < x_until[at]) & (r <= y_until) & (r < NEVER)
                fine[rows[at[crossed]]] = False
                go = ~crossed & (self.born[y] >= 0)
                at, y, y_until = at[go], self.left[y[go]], self.born[y[go]]
            go = fine[rows] & (self.born[x] >= 0)
            rows, x, x_until = rows[go], self.right[x[go]], self.born[x[go]]
        return fine

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by merging its pairs in order of rank. Takes n log n steps."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, rank_of = len(ids), self._rank_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := rank_of.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = int(self._made[r]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of.get((ids[i], ids[k]))) is not None:
                    heapq.heappush(heap, (r, i, ids[i], ids[k]))
            if (h := before[i]) >= 0 and (r := rank_of.get((ids[h], ids[i]))) is not None:
                heapq.heappush(heap, (r, h, ids[h], ids[i]))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, read once per process."""
    return Vocabulary(path)

