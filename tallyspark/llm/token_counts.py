"""Token counts of whole texts from a tokenizer compiled to finite-state transducers.

Counting needs no tokens, only how many there are. Two deterministic transducers
do it. The first (:mod:`tallyspark.llm.splitting`) marks where words start; it
runs on chunks of text, whose state maps a parallel prefix scan composes. The
second reads the bytes of a word. Each of its transitions carries the change in
the number of tokens that one more byte brings, so a text's count is the sum
over all its bytes. Words run side by side, one byte per step.

The second transducer has more states than any corpus visits, so states are
built when they are first met.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import splitting, vocabulary
from tallyspark.llm.batches import slices

#: Words longer than this many bytes run on their own.
LONG_WORD = 64


class CountingTransducer:
    """Transitions over bytes, each with the tokens it adds to (or takes from) the count.

    Encoding the first n bytes of a word ends in one certain token. That token is
    the only one which ends there and is compatible with the last token of the
    bytes before it. A state therefore holds, for each earlier position from which
    a longer token may still grow: how far that token has come in the trie, the
    last token before it, and the count there relative to the present one.
    """

    def __init__(self, path: str, states: int = 250_000, slots: int = 1 << 22):
        self.vocab = vocabulary.load(path)
        self.most_states = states
        self._slots = slots
        self._special = regex.compile("|".join(map(regex.escape, self.vocab.special)) or "(?!)")
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self._states, self._ids = [start], {start: 0}
        # Hash table with linear probing: state * 256 + byte -> next state * 256 + change + 128.
        self._keys, self._moves = np.full(self._slots, -1, np.int32), np.zeros(self._slots, np.int32)
        self._filled = 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32) * np.uint32(2654435769) >> np.uint32(7)).astype(np.int64) & (self._slots - 1)

    def _build(self, keys: np.ndarray) -> None:
        """Add transitions that aren't in the table yet."""
        children, token_at = self.vocab.trie
        inner = len(children)
        grown, before, token, owner = [], [], [], []
        for k, key in enumerate(keys.tolist()):
            own = []
            for node, last, count in self._states[key >> 8]:
                if to := int(children[node, key & 255]):
                    own.append((to, last, count))
                    if (found := int(token_at[to])) >= 0:
                        before.append(last)
                        token.append(found)
                        owner.append((k, count + 1))
            grown.append(own)
        before, token = np.array(before, np.int32), np.array(token, np.int32)
        fits = before < 0
        fits[~fits] = self.vocab.compatible(before[~fits], token[~fits])
        ends = {owner[k][0]: (int(token[k]), owner[k][1]) for k in np.flatnonzero(fits).tolist()}
        if 2 * (self._filled + len(keys)) > self._slots:
            self._grow()
        for k, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist())):
            last, change = ends[k]
            state = (*((to, b, count - change) for to, b, count in grown[k] if to < inner), (0, last, 0))
            if (number := self._ids.setdefault(state, len(self._states))) == len(self._states):
                self._states.append(state)
            self._put(key, slot, number << 8 | change + 128)
        self._filled += len(keys)

    def _put(self, key: int, slot: int, move: int) -> None:
        while self._keys[slot] >= 0:
            slot = (slot + 1) % self._slots
        self._keys[slot], self._moves[slot] = key, move

    def _grow(self) -> None:
        keys, moves = self._keys[self._keys >= 0], self._moves[self._keys >= 0]
        self._slots *= 2
        self._keys, self._moves = np.full(self._slots, -1, np.int32), np.zeros(self._slots, np.int32)
        for key, slot, move in zip(keys.tolist(), self._slot(keys).tolist(), moves.tolist()):
            self._put(key, slot, move)

    def _move(self, keys: np.ndarray) -> np.ndarray:
        """Follow a transition for each state * 256 + byte."""
        slot = self._slot(keys)
        out, found = self._moves[slot], self._keys[slot]
        rest = np.flatnonzero(found != keys)
        while len(rest):
            found = self._keys[slot[rest]]
            new = np.unique(keys[rest[found < 0]])
            if len(new):
                self._build(new)
                slot = self._slot(keys)
                continue
            hit = found == keys[rest]
            out[rest[hit]] = self._moves[slot[rest[hit]]]
            rest = rest[~hit]
            slot[rest] = (slot[rest] + 1) % self._slots
        return out

    def _count_words(self, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens in each word."""
        order = np.argsort(-np.minimum(size, LONG_WORD + 1).astype(np.int8), kind="stable")
        start, size = start[order], size[order]
        counts = np.zeros(len(start), np.int64)
        alone = int((size > LONG_WORD).sum())
        for k in range(alone):
            known: dict[int, int] = {}
            state = count = 0
            for byte in text[start[k] : start[k] + size[k]].tobytes():
                key = state << 8 | byte
                if (move := known.get(key)) is None:
                    move = known[key] = int(self._move(np.array([key], np.int32))[0])
                state = move >> 8
                count += (move & 255) - 128
            counts[k] = count
        start, size = start[alone:], size[alone:]
        longer = np.searchsorted(-size, -np.arange(LONG_WORD)).tolist()  # words with more than k bytes; they come first
        state, total = np.zeros(len(size), np.int32), np.zeros(len(size), np.int32)
        for k, n in enumerate(longer):
            if not n:
                break
            move = self._move(state[:n] << 8 | text[start[:n] + k])
            state = move >> 8
            total[:n] += (move & 255) - 128
        counts[alone:] = total
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens in each text; special tokens count as one."""
        if len(self._states) > self.most_states:
            self._reset()
        parts = [self._special.split(t) for t in texts]
        text, start, first = splitting.split([p for own in parts for p in own])
        sums = np.append(0, np.cumsum(self._count_words(text, start, np.diff(np.append(start, len(text))))))
        edges = np.append(first, len(start))[np.append(0, np.cumsum([len(own) for own in parts]))]
        return [int(sums[b] - sums[a]) + len(own) - 1 for own, a, b in zip(parts, edges, edges[1:])]


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """The transducer of a tokenizer file, shared by all batches of a Python worker."""
    return CountingTransducer(path)


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens in each text (long), as the ``tokenizers`` library gives it.

    Begin, end and padding tokens aren't counted. A null text counts as empty and
    has none. ``tokenizer`` is the path of a byte-level BPE file that every
    executor can open. A column already named ``to`` is replaced.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        known = transducer(tokenizer)
        return pd.Series([n for some in slices(texts) for n in known.count(some)], dtype="int64")

    return docs.withColumn(to, count(F.coalesce(F.col(text), F.lit(""))))
