"""Secrets in texts: known forms, and random strings found by token efficiency.

A byte-pair vocabulary packs natural words and names into few tokens; random
strings need many.  A long run of key characters with few characters per
token is reported unless it is a digest of a usual length or a UUID.  Names
made of words, with or without numbers between them, are judged by their words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pastcast.llm.shared import Shared

#: The split pattern that belongs to the vocabulary files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("assign", "access", "hex", "random")
MIN_CHARS = 20
CHARS_PER_TOKEN = 1.8
#: Shorter parts of a name are abbreviations, which say nothing about the rest.
WORD_CHARS = 4
DIGEST_CHARS = {32, 40, 56, 64, 96, 128}

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CHARS},}}")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class SecretFinder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.encoding = ranks, None

    def _random(self, run: str) -> bool:
        if _UUID.fullmatch(run) or (len(run) in DIGEST_CHARS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", run)):
            return False
        parts = [part for part in re.split("[-_/+=]+", run) if part]
        if all(part.isdigit() or part.isalpha() for part in parts):
            parts = [part for part in parts if part.isalpha() and len(part) >= WORD_CHARS]
        else:
            parts = [run]
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return sum(map(len, parts)) < CHARS_PER_TOKEN * sum(len(self.encoding.encode_ordinary(part)) for part in parts)

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, kind, end) of every secret; ``kind`` indexes KINDS.

        Random strings are sought between the known forms, so a key joined to
        a known one is found as well.
        """
        known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        yield from known
        start = 0
        for a, _, b in [*sorted(known), (len(text), 0, 0)]:
            for m in _RUN.finditer(text, start, a):
                if self._random(m[0]):
                    yield m.start(), 3, m.end()
            start = max(start, b)


def find_secrets(spark: SparkSession, vocabulary_path: str, text: str = "text") -> Column:
    """A struct column: n_assign, n_access, n_hex, n_random, and the spans as text.

    ``base`` lists the spans of known forms and ``spans`` all of them, as
    ``kind:start:end`` in code points (end exclusive), by start and then in
    the order of KINDS, joined by commas.  Null and empty texts have none.
    """
    shared = Shared(spark, SecretFinder(load_ranks(vocabulary_path)))

    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = sorted(shared.get().find(t or ""))
            counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
            named = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
            base = [s for s, (_, k, _) in zip(named, spans, strict=True) if k < 3]
            rows.append((*counts, ",".join(base), ",".join(named)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base", "spans"])

    return F.pandas_udf(find, "n_assign long, n_access long, n_hex long, n_random long, base string, spans string")(text)
