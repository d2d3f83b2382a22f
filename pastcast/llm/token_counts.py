"""Token counts from a byte-pair vocabulary compiled into finite-state transducers.

Two machines replace the tokenizer:

* The splitter has eight states and marks where the pieces of a text begin.
  A batch of texts is cut into equal chunks; every chunk is read for all
  start states at once, which gives its state map, and a prefix scan composes
  the maps, so each chunk learns its true start state without waiting for
  the chunks before it.
* The piece machine reads the bytes of one piece.  Each transition carries the
  change in the number of emitted tokens, so a count is a sum over
  transitions.  A state is what later bytes can still depend on: the last
  bytes that may begin a longer token, with the last token at each of their
  boundaries.  States are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pastcast.llm.shared import Shared

CHUNK = 256
#: Characters read at once, unless a single text has more.
BATCH_CHARS = 4_000_000
MAX_CACHED = 1_000_000

# Input symbols of the splitter. White space is told apart by what follows it,
# an apostrophe by the contraction it begins: 's 't 'm 'd, or 're 've 'll.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_END, SPACE_MORE, BLANK_END, END, BORDER = range(10)
# States: any piece may begin; after a space; in letters, numbers, others, white
# space; one or two letters of a contraction to come.
FRESH, JOINED, LETTERS, NUMBERS, OTHERS, BLANKS, ONE_MORE, TWO_MORE = range(8)

TEXT_BORDER, SPECIAL = "\ud800", "\ud801"  # lone surrogates: no valid text holds them


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state (times ten) and whether a piece begins, both at state * 10 + symbol."""
    step, begins = np.zeros(80, np.uint8), np.ones(80, bool)
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE_MORE: BLANKS, SHORT: ONE_MORE, LONG: TWO_MORE, SPACE_END: JOINED}
    for state in range(8):
        for symbol in range(10):
            target, new = run.get(symbol, FRESH), True
            if symbol in (SHORT, LONG) and state in (OTHERS, JOINED):
                target, new = OTHERS, False
            elif state == JOINED and symbol in (LETTER, NUMBER, OTHER):
                new = False
            elif state in (ONE_MORE, TWO_MORE) and symbol == LETTER:
                target, new = (FRESH if state == ONE_MORE else ONE_MORE), False
            elif target == state and symbol in (LETTER, NUMBER, OTHER, SPACE_MORE):
                new = False
            step[state * 10 + symbol], begins[state * 10 + symbol] = target * 10, new
    return step, begins


def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_MORE for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE_MORE)):
        for m in regex.finditer(pattern, every):
            table[[ord(c) for c in m[0]]] = kind
    table[[ord(TEXT_BORDER), ord(SPECIAL)]] = BORDER
    return table


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _State:
    __slots__ = ("arcs", "ends", "read")

    def __init__(self, read: bytes, ends: tuple) -> None:
        self.read, self.ends, self.arcs = read, ends, {}


class TokenCounter:
    """Counts the tokens of texts for a byte-level byte-pair vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(merges)}
        self.made = {a + b: (k, a, b) for (a, b), k in self.ranks.items()}
        self.tokens = {a + b for a, b in self.ranks} | {bytes([b]) for b in range(256)}
        self.stems = {t[:k] for t in self.tokens for k in range(len(t))}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.classes = _classes()
        self.step, self.begins = _splitter()
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.root = _State(b"", ((None, 0),))
        self.states: dict[tuple, _State] = {}
        self.pieces: dict[str, int] = {TEXT_BORDER: 0, SPECIAL: 1}

    def _merged(self, piece: bytes) -> list[bytes]:
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get((parts[k], parts[k + 1]), len(self.ranks)), k) for k in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _adjacent(self, left: bytes | None, right: bytes) -> bool:
        """Whether the merges leave these two tokens side by side (``left`` is None where the piece begins)."""
        if (left, right) not in self.fits:
            if len(self.fits) >= MAX_CACHED:
                self.fits.clear()
            self.fits[left, right] = self._merged(right) == [right] if left is None else not self._crossed(left, right)
        return self.fits[left, right]

    def _crossed(self, left: bytes, right: bytes) -> bool:
        """Whether some merge joins bytes of both tokens before the tokens are complete.

        Goes back in time from the complete tokens, always undoing the later of
        the two merges at the border.  A pair at the border merges if it ranks
        before the merge that really used either part; of equal pairs the
        leftmost merges first.
        """
        left_used = right_used = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right), len(self.ranks))
            if rank < left_used and (rank <= right_used and rank < len(self.ranks)):
                return True
            made_left, made_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if made_left == made_right == (-1,):
                return False
            if made_left[0] > made_right[0]:
                left_used, left = made_left[0], made_left[2]
            else:
                right_used, right = made_right[0], made_right[1]

    def _arc(self, state: _State, byte: int) -> tuple[_State, int]:
        """Compile the transition of ``state`` on ``byte``: the next state and the change in emitted tokens."""
        read = state.read + bytes([byte])
        for k, (last, emitted) in enumerate(state.ends):
            token = read[k:]
            if token in self.tokens and self._adjacent(last, token):
                break
        change = emitted + 1
        ends = (*((t, n - change) for t, n in state.ends), (token, 0))
        drop = 0
        while read[drop:] not in self.stems:
            drop += 1
        key = (read[drop:], ends[drop:])
        if key not in self.states:
            self.states[key] = _State(*key)
        arc = state.arcs[byte] = (self.states[key], change)
        return arc

    def piece_tokens(self, piece: str) -> int:
        state, total = self.root, 0
        for byte in piece.encode():
            state, change = state.arcs.get(byte) or self._arc(state, byte)
            total += change
        return total

    def piece_starts(self, text: str) -> np.ndarray:
        """Where the pieces of a text begin, by chunk state maps and a prefix scan."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.classes[points]
        blank = symbols == SPACE_MORE
        ends = blank & ~np.append(blank[1:] | (symbols[1:] == BORDER), True)
        symbols[ends] = np.where(points[ends] == 32, SPACE_END, BLANK_END)
        marks = np.flatnonzero(points == 39)
        after = [np.append(points, [0, 0])[marks + k] for k in (1, 2)]
        symbols[marks[np.isin(after[0], [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(after[0] == ord(a)) & (after[1] == ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[marks[pairs[0] | pairs[1] | pairs[2]]] = LONG

        chunks = -(-len(symbols) // CHUNK)
        grid = np.full(chunks * CHUNK, BORDER, np.uint8)
        grid[: len(symbols)] = symbols
        grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
        maps = np.tile(np.arange(0, 80, 10, dtype=np.uint8), (chunks, 1))
        for row in grid:
            maps = self.step[maps + row[:, None]]
        reach = 1
        while reach < chunks:
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach] // 10, axis=1)
            reach *= 2
        state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
        starts = np.empty((CHUNK, chunks), bool)
        for k, row in enumerate(grid):
            at = state + row
            starts[k], state = self.begins[at], self.step[at]
        return np.flatnonzero(starts.T.ravel()[: len(symbols)])

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        parts = [t or "" for t in texts]
        if self.special:
            special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
            parts = [special.sub(SPECIAL, t) for t in parts]
        whole = "".join([t + TEXT_BORDER for t in parts])
        starts = self.piece_starts(whole)
        pieces, known = [whole[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(whole)], strict=True)], self.pieces
        if len(known) + len(self.states) >= MAX_CACHED:
            self._reset()
            known = self.pieces
        for piece in set(pieces).difference(known):
            known[piece] = self.piece_tokens(piece)
        sums = np.concatenate([[0], np.cumsum(np.array([known[p] for p in pieces], dtype=np.int64))])
        borders = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in parts]) - 1)
        return np.diff(sums[borders + 1], prepend=0)


def token_count(spark: SparkSession, vocabulary_path: str, text: str = "text") -> Column:
    """A column with the token count of a text column; null and empty texts have none.

    The vocabulary is read where the job is planned and sent to the executors.
    Special tokens written in a text count as one token each, as the tokenizer
    has it by default.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = Shared(spark, TokenCounter(file.read()))

    def count(texts: pd.Series) -> pd.Series:
        counts, batch, size = [], [], 0
        for t in texts:
            if batch and size + len(t or "") > BATCH_CHARS:
                counts.append(shared.get().count(batch))
                batch, size = [], 0
            batch.append(t)
            size += len(t or "")
        counts.append(shared.get().count(batch))
        return pd.Series(np.concatenate(counts))

    return F.pandas_udf(count, "long")(text)
