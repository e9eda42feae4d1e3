"""Byte-pair encoding and decoding of whole texts.

Words are encoded by guess and check. A greedy walk proposes the longest token
at each step, a vectorised test looks at every adjacent pair of the proposal,
and only words with an incompatible pair are merged in order of rank.

The results equal those of the ``tokenizers`` library for the same file without
added begin or end tokens. Special tokens are found in texts as it finds them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import splitting, vocabulary
from tallyspark.llm.batches import slices

#: Words longer than this many bytes are merged one by one, in n log n steps.
LONG_WORD = 48
#: Units of text longer than this many characters aren't kept for later texts.
REMEMBERED = 40


class Encoder:
    """Encodes texts with one tokenizer file.

    Texts repeat most of what stands between two spaces, so the ids of such
    units are remembered, up to ``memory`` short ones. That saves time only;
    results don't depend on it.
    """

    def __init__(self, path: str, memory: int = 400_000):
        self.vocab = vocabulary.load(path)
        self.memory = memory
        self._units: dict[str, bytes | None] = {}
        self._special = regex.compile("|".join(map(regex.escape, self.vocab.special)) or "(?!)")
        self._children, self._token_at = self.vocab.trie

    def _propose(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches: tokens, and the word each belongs to, in order."""
        tokens, words = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        word, at = np.arange(len(start)), start
        while len(word):
            token, length = np.empty(len(word), np.int32), np.empty(len(word), np.int32)
            rows, node, left, depth = np.arange(len(word)), 0, end[word] - at, 0
            while len(rows):
                node = self._children[node, text[at[rows] + depth]]
                depth += 1
                found = self._token_at[node]
                hit = found >= 0
                token[rows[hit]], length[rows[hit]] = found[hit], depth
                go = (node > 0) & (node < len(self._children)) & (left[rows] > depth)
                rows, node = rows[go], node[go]
            tokens.append(token)
            words.append(word)
            at = at + length
            go = at < end[word]
            word, at = word[go], at[go]
        token, word = np.concatenate(tokens), np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def _merge_all(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode short words side by side by merging their pairs in order of rank: tokens, and the word of each."""
        width = int((end - start).max())
        columns = np.arange(width)
        ids = np.full((len(start), width + 1), -1, np.int32)
        filled = columns < (end - start)[:, None]
        ids[:, :-1][filled] = self.vocab.byte_ids[text[(start[:, None] + columns)[filled]]]
        ranks = self.vocab.rank(ids[:, :-1], ids[:, 1:])
        out, rows = ids.copy(), np.arange(len(start))
        while len(rows):
            at = ranks.argmin(1)
            rank = ranks[np.arange(len(rows)), at]
            go = rank < vocabulary.NEVER
            out[rows[~go]] = ids[~go]
            rows, ids, ranks, at, rank = rows[go], ids[go], ranks[go], at[go], rank[go]
            each = np.arange(len(rows))
            shift = columns + (columns > at[:, None])  # closes the gap that the merge leaves
            ids[:, :-1] = ids[each[:, None], shift]
            ids[:, -1] = -1
            ids[each, at] = self.vocab.merged(rank)
            ranks = ranks[each[:, None], np.minimum(shift, width - 1)]
            ranks[:, -1] = vocabulary.NEVER
            ranks[each, at] = self.vocab.rank(ids[each, at], ids[each, at + 1])
            some = each[at > 0]
            before = at[some] - 1
            ranks[some, before] = self.vocab.rank(ids[some, before], ids[some, before + 1])
        word, column = np.nonzero(out >= 0)
        return out[word, column], word

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode texts that hold no special token, as little-endian unsigned 32-bit integers."""
        text, start, first = splitting.split(pieces)
        end = np.append(start[1:], len(text))
        short = np.flatnonzero(end - start <= LONG_WORD)
        tokens, word = self._propose(text, start[short], end[short])
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(tokens[inside].astype(np.int64) * self.vocab.size + tokens[inside + 1], return_inverse=True)
        fine = self.vocab.compatible(*(x.astype(np.int32) for x in np.divmod(pairs, self.vocab.size)))
        fails = np.zeros(len(short), bool)
        fails[word[inside[~fine[which]]]] = True
        parts = [(tokens[~fails[word]], short[word[~fails[word]]])]
        again = short[fails]
        again = again[np.argsort(end[again] - start[again], kind="stable")]
        for some in np.split(again, np.searchsorted(end[again] - start[again], [7, 9, 11, 14, 18, 25])):
            if len(some):  # words of like length, to keep the matrix small
                tokens, word = self._merge_all(text, start[some], end[some])
                parts.append((tokens, some[word]))
        for k in np.flatnonzero(end - start > LONG_WORD).tolist():
            tokens = np.array(self.vocab.merge(text[start[k] : end[k]].tobytes()), np.int32)
            parts.append((tokens, np.full(len(tokens), k)))
        tokens, word = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        ids = tokens[order].astype("<u4").tobytes()
        edges = (4 * np.searchsorted(word[order], np.append(first, len(start)))).tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Encode texts in which no special token is looked for.

        A word always starts at a space that follows a visible character, so
        what stands between two such spaces is encoded alike everywhere. Texts
        with other white space next to a space are encoded as one piece.
        """
        units = [t.split(" ") for t in texts]
        distinct = set(chain.from_iterable(units))
        fresh = distinct.difference(self._units)
        if len(self._units) + len(fresh) > self.memory:  # keep what is in use
            self._units = {u: self._units[u] for u in distinct.difference(fresh)}
        regular = [u for u in fresh if u and not u[0].isspace() and not u[-1].isspace()]
        uneven = fresh.difference(regular)
        whole = [k for k, own in enumerate(units) if uneven and not uneven.isdisjoint(own)]
        encoded = iter(self.encode_pieces([" " + u for u in regular] + [own[0] for own in units] + [texts[k] for k in whole]))
        known = self._units
        known.update(zip(regular, encoded))
        known.update(dict.fromkeys(uneven, b""))
        starts = list(islice(encoded, len(units)))
        out = [b"".join([start, *map(known.__getitem__, own[1:])]) for start, own in zip(starts, units)]
        for k in whole:
            out[k] = next(encoded)
        for unit in chain(uneven, (u for u in regular if len(u) > REMEMBERED)):
            del known[unit]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        pieces, ids = [], []
        for text in texts:
            at, own = 0, []
            for found in self._special.finditer(text):
                own += [text[at : found.start()], self.vocab.special[found[0]]]
                at = found.end()
            pieces.append([*own, text[at:]])
        plain = iter(self._encode_plain([p for own in pieces for p in own if isinstance(p, str)]))
        for own in pieces:
            ids.append(b"".join([next(plain) if isinstance(p, str) else np.array([p], "<u4").tobytes() for p in own]))
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.vocab.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, built once per Python worker."""
    return Encoder(path)


def with_token_ids(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as binary: little-endian unsigned 32-bit integers.

    A null text counts as empty and gets no ids. ``tokenizer`` is the path of a
    byte-level BPE ``tokenizers`` file that every executor can open. A column
    already named ``to`` is replaced; all other columns and rows stay.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        known = encoder(tokenizer)
        return pd.Series([ids for some in slices(texts) for ids in known.encode(some)], dtype=object)

    return docs.withColumn(to, encode(F.coalesce(F.col(text), F.lit(""))))


def with_decoded_text(docs: DataFrame, tokenizer: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for, special tokens included; null ids give null."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        known = encoder(tokenizer)
        return pd.Series([None if own is None else known.decode(own) for own in packed], dtype=object)

    return docs.withColumn(to, decode(F.col(ids)))


def token_count(ids: str = "token_ids") -> Column:
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
