"""Find credentials and other random strings in documents.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings. A token-efficiency test finds what no pattern names: a
vocabulary learned on ordinary text needs many tokens for a random string, so
few characters per token expose one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.llm.bpe import SPLIT_PATTERN, read_ranks

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PIECE = re.compile(r"[A-Za-z0-9]+")
#: Digests have a fixed number of hexadecimal digits, and so have the parts of a UUID.
_FIXED_FORM = re.compile(r"(?<![A-Za-z0-9])(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                         r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![A-Za-z0-9])")
#: Identifiers are words and numbers joined by marks.
#: A run of marks is taken whole: trying every way to divide it would take twice as long for each further mark.
_IDENTIFIER = re.compile(r"(?:(?:[A-Z]*[a-z]*|[0-9]+)[/_=+-]++)*(?:[A-Z]*[a-z]*|[0-9]+)")

#: Characters that a random string has at least, and those that are encoded at once.
LEAST, BLOCK = 20, 1000
#: A piece is clearly readable if it has so many characters more than its tokens account for.
SPARE = 3

Span = tuple[str, int, int]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def pattern_spans(text: str) -> list[Span]:
    """The patterns' matches as (kind, start, end), in code points."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _tokens(word: str, vocabulary: tiktoken.Encoding) -> int:
    """The number of tokens; long words are encoded in blocks, as the time for one grows with its square."""
    return sum(len(vocabulary.encode_ordinary(word[i:i + BLOCK])) for i in range(0, len(word), BLOCK))


def _is_random(word: str, vocabulary: tiktoken.Encoding, ratio: float) -> bool:
    if len(word) < LEAST or word.isdigit() or (not word.isalpha() and _IDENTIFIER.fullmatch(word)):
        return False
    return len(word) < ratio * _tokens(word, vocabulary)


def _stretches(run: str, vocabulary: tiktoken.Encoding, ratio: float) -> Iterator[list[tuple[int, int]]]:
    """Parts of ``run`` that may be random strings, as lists of (start, end), the likeliest list first.

    A secret can hold marks itself, and a short piece of it can look like a
    word. So only clearly readable pieces divide a run. Beside them, other
    words are left out at the ends of a stretch, but not within it.
    """
    whole, parts, start, end, divided = [(0, len(run))], [], None, None, False
    for piece in _PIECE.finditer(run):
        spare = len(piece[0]) - ratio * _tokens(piece[0], vocabulary)
        if spare > SPARE:
            if start is not None:
                parts.append((start, end))
            start, divided = None, True
        elif spare < 0 and not piece[0].isdigit():
            start, end = piece.start() if start is None else start, piece.end()
    if start is not None:
        parts.append((start, end))
    yield from (parts, whole) if divided else (whole, parts)


def random_spans(text: str, vocabulary: tiktoken.Encoding, known: list[Span], ratio: float) -> Iterator[Span]:
    """Strings of 20 or more characters that take more than one token for ``ratio`` characters.

    Readable words joined to a random string by marks don't hide it. What lies
    in ``known`` spans, digests and UUIDs is left out.
    """
    if not _CANDIDATE.search(text):
        return
    rest = list(text)
    for start, end in [*(span[1:] for span in known), *(m.span() for m in _FIXED_FORM.finditer(text))]:
        rest[start:end] = " " * (end - start)
    for match in _CANDIDATE.finditer("".join(rest)):
        for stretches in _stretches(match[0], vocabulary, ratio):
            found = [(a, b) for a, b in stretches if _is_random(match[0][a:b], vocabulary, ratio)]
            if found:
                yield from (("random", match.start() + a, match.start() + b) for a, b in found)
                break


def find_secrets(documents: DataFrame, vocabulary_path: str, ratio: float = 2.0) -> DataFrame:
    """The secrets in every row of ``documents`` (doc_id, text).

    ``vocabulary_path`` names a file of token ranks that every executor can
    read. Null and empty texts hold no secrets, repeated rows each keep their
    row, an empty table gives no rows, and other columns are ignored.

    Returns doc_id and spans: an array of (kind, start, end) in code points,
    end exclusive, by start and then by the order of ``KINDS``.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            found = []
            for text in batch["text"]:
                spans = pattern_spans(text or "")
                spans += random_spans(text or "", vocabulary, spans, ratio)
                found.append([dict(zip(("kind", "start", "end"), s, strict=True))
                              for s in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact_secrets(documents: DataFrame, vocabulary_path: str, mark: str = "[redacted]", ratio: float = 2.0) -> DataFrame:
    """``documents`` with ``mark`` in place of every secret in text; all else, null texts included, stays."""
    schema = documents.schema

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            yield batch.assign(text=[text and _redacted(text, vocabulary, mark, ratio) for text in batch["text"]])

    return documents.mapInPandas(replace, schema)


def _redacted(text: str, vocabulary: tiktoken.Encoding, mark: str, ratio: float) -> str:
    spans = pattern_spans(text)
    spans += random_spans(text, vocabulary, spans, ratio)
    parts, done = [], 0
    for start, end in sorted((s[1], s[2]) for s in spans):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]
