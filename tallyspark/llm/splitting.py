"""Where words start in a text, by a small transducer that runs on many chunks at once.

Byte-level tokenizers split a text into words before they merge bytes. The split
is a deterministic transducer over classes of characters: eight states, and one
output bit that says "a new word starts here". What a chunk of text does to the
state is a map from entry states to exit states. Only few such maps exist, so
each has a number and a table composes them. Every chunk is first reduced to its
map; a parallel prefix scan over the maps then gives each chunk its entry state,
and a second pass writes the output bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

# Classes of characters. An apostrophe that a contraction such as 's or 'll may follow has its
# own class by the number of letters. White space is told apart by what follows: LAST_* stand in
# front of a visible character, MORE in front of further white space or the end of the text.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_BLANK, SHORT, PAIR, MORE = range(8)
FIRST = 8  # added to the class of a text's first character
# States: inside a run of letters, numbers or others; after a space that joins the next word; inside
# white space; after a finished word; with one or two letters of a contraction still to come.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, DONE, ONE_LEFT, TWO_LEFT = range(8)

CHUNK = 256


def _step(state: int, symbol: int) -> tuple[int, int]:
    """The next state, and 1 if a word starts with this character."""
    if symbol >= FIRST:
        state, symbol = DONE, symbol - FIRST
    if state == TWO_LEFT:
        return ONE_LEFT, 0
    if state == ONE_LEFT:
        return DONE, 0
    if symbol in (SHORT, PAIR) and state not in (IN_OTHERS, JOINING):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), 1
    if symbol in (LETTER, NUMBER, OTHER, SHORT, PAIR):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
        return run, int(state not in (run, JOINING))
    if symbol == MORE:
        return IN_BLANKS, int(state != IN_BLANKS)
    return (JOINING if symbol == LAST_SPACE else DONE), 1


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Class by code point; (state, symbol) -> state and bit; maps followed by a symbol; maps composed; maps as rows."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", MORE)):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = kind

    steps = np.array([[s + 8 * bit for s, bit in (_step(state, symbol) for symbol in range(16))] for state in range(8)], np.uint8)
    symbols = [tuple((steps[:, k] & 7).tolist()) for k in range(16)]
    maps = {tuple(range(8)): 0}
    queue = list(maps)
    for known in queue:  # grows until the maps are closed under a further character
        for then in symbols:
            new = tuple(then[s] for s in known)
            if new not in maps:
                maps[new] = len(maps)
                queue.append(new)
    rows = np.array(queue)
    after = np.array([[maps[tuple(then[s] for s in known)] for then in symbols] for known in queue], np.uint16)
    both = np.array([[maps[tuple(b[s] for s in a)] for b in queue] for a in queue], np.uint16)
    return classes, steps.ravel(), after.ravel(), both, rows


def _symbols(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    kinds = _tables()[0][codes]
    blank = kinds == MORE
    ends = np.append(first[1:], True)
    last = blank & ~ends & ~np.append(blank[1:], True)
    kinds[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero((codes == 39) & ~ends)
    if len(marks):
        one = codes[marks + 1]
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        at = marks[~ends[marks + 1]]
        pair = codes[at + 1].astype(np.int64) << 32 | codes[at + 2]
        kinds[at[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = PAIR
    kinds[first] += FIRST
    return kinds


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Flags the characters that start a word.

    ``codes`` holds the code points of texts put end to end; ``first`` flags each text's first.
    """
    if not len(codes):
        return np.zeros(0, bool)
    _, steps, after, both, rows = _tables()
    n = -(-len(codes) // CHUNK)
    symbols = np.zeros(n * CHUNK, np.uint8)
    symbols[: len(codes)] = _symbols(codes, first)
    columns = np.ascontiguousarray(symbols.reshape(n, CHUNK).T)
    maps = np.zeros(n, np.uint16)
    for column in columns:
        maps = after[maps.astype(np.int32) * 16 + column]
    reach = 1
    while reach < n:  # after each turn, maps[k] covers twice as many chunks up to k
        maps[reach:] = both[maps[:-reach], maps[reach:]]
        reach *= 2
    state = np.append(np.uint8(DONE), rows[maps[:-1], DONE]).astype(np.uint8)
    out = np.empty((CHUNK, n), bool)
    for column, bits in zip(columns, out):
        state = steps[(state & 7) * np.uint8(16) + column]
        np.greater(state, 7, out=bits)
    return out.T.ravel()[: len(codes)]


def split(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, the offset at which each word starts, and the number of the first word of each text."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    first = np.zeros(len(codes) + 1, bool)
    first[begin] = True
    starts = np.flatnonzero(word_starts(codes, first[:-1]))
    data = np.frombuffer(joined.encode(), np.uint8)
    at = starts if len(data) == len(codes) else np.flatnonzero((data & 0xC0) != 0x80)[starts]
    return data, at, np.searchsorted(starts, begin)
