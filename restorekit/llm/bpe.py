"""Byte-level BPE encoding and decoding as a tree reduction over each text.

Encodings of two neighbouring stretches form a monoid: joining them re-encodes
only a window around their border. The window grows until both its ends are
places where every encoding must cut, whatever lies beyond; the tokens outside
are then those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: No match of the split pattern crosses the border between a visible character and the space or line break after it,
#: and what lies on one side has no influence on the matches of the other.
_CUT = re.compile(r"(?<=\S)[ \n]")
#: The split pattern's look-ahead would need a deep stack for white space of this length.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{20000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes and decodes texts with the token ranks ``ranks``."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = 8192, window_chars: int = 32):
        self.leaf_chars, self.window_chars = leaf_chars, window_chars
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, each match of the split pattern encoded by itself."""
        if len(text) <= self.leaf_chars:
            return self._pieces.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, halves put together up the tree."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _join(self, text: str, border: int, left: list[int], right: list[int]) -> list[int]:
        start, end, width = None, None, self.window_chars
        while start is None or end is None:
            if start is None:
                cuts = [m.start() for m in _CUT.finditer(text, max(0, border - width), border)]
                start = cuts[-1] if cuts else 0 if width >= border else None
            if end is None:
                cut = _CUT.search(text, border + 1, border + width)
                end = cut.start() if cut else len(text) if border + width >= len(text) else None
            width *= 2
        kept = len(left) - self._count(reversed(left), text[start:border])
        dropped = self._count(right, text[border:end])
        return left[:kept] + self._encode_window(text[start:end]) + right[dropped:]

    def _count(self, ids: Iterator[int] | list[int], text: str) -> int:
        """How many of ``ids`` make up the bytes of ``text``."""
        size, count = len(text.encode()), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.tokens[token])
            count += 1
        return count

    def _encode_window(self, text: str) -> list[int]:
        space = _LONG_SPACE.search(text)
        if not space:
            return self._pieces.encode_ordinary(text)
        # The last white space before a visible character belongs to what follows it.
        start, end = space.start(), space.end() - (space.end() < len(text))
        return (self._pieces.encode_ordinary(text[:start]) + self._whole.encode_ordinary(text[start:end])
                + self._encode_window(text[end:]))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TreeEncoder:
    return TreeEncoder(read_ranks(path))


def in_slices(rows: Iterator[tuple[int, tuple]], columns: list[str], slice_tokens: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Hand on ``rows``, each given with its number of tokens, as soon as they hold ``slice_tokens`` or more."""
    held, size = [], 0
    for n_tokens, row in rows:
        held.append(row)
        size += n_tokens + 10  # rows without tokens take room too
        if size >= slice_tokens:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of every row of ``documents`` (doc_id, text).

    ``ranks_path`` names a file of token ranks that every executor can read. A
    null text is encoded as an empty one, repeated rows each keep their row, an
    empty table gives no rows, and other columns are ignored.

    Returns doc_id and ids.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_path)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = encoder.encode(text or "")
                    yield len(ids), (doc_id, np.array(ids, np.int32))
                del batch

        return in_slices(rows(), ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def check_round_trip(documents: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every row of ``documents`` (doc_id, text), decode the ids, and digest both.

    Rows are treated as by ``encode_documents``. Returns doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the
    decoded bytes), and the ids themselves if asked for.
    """

    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_path)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = encoder.encode(text or "")
                    digests = (hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256(encoder.decode(ids)).hexdigest())
                    yield len(ids), (doc_id, len(ids), *digests, *[np.array(ids, np.int32)] * with_ids)
                del batch

        return in_slices(rows(), columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInPandas(digest, schema + ", ids array<int>" * with_ids)
