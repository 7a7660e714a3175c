"""Find passages of benchmark texts inside documents by Wu-Manber search over words.

A pattern is a window of consecutive words of a benchmark item. For patterns of
one length, a table says how far the search may shift after the block of words
under its eye: a block that no pattern holds lets it skip almost a whole
pattern. Where the shift is zero, the block's bucket holds the patterns that
end with it, and comparing their words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

WINDOW_WORDS = 10

#: Lower-cases A-Z and blanks every ASCII byte that is neither a digit nor a letter; bytes of other letters stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of digits, ASCII letters in lower case, and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class WindowSearch:
    """Searches for all windows of ``items``, pairs of an id and a text.

    An item of fewer than ``window`` words is one window of its own length;
    an item without words has none.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW_WORDS):
        owners: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for start in range(len(words) - length + 1) if length else ():
                owners[length][tuple(words[start:start + length])].add(item)
        self.tables = [(length, *self._table(length, patterns)) for length, patterns in owners.items()]

    @staticmethod
    def _table(length: int, patterns: dict[tuple[bytes, ...], set]) -> tuple[int, dict, dict]:
        block = min(2, length)
        shifts: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(block, length + 1):
                part = pattern[end - block:end]
                shifts[part] = min(shifts.get(part, length), length - end)
            buckets[pattern[-block:]].append((list(pattern), items))
        return block, shifts, dict(buckets)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """Start, end and items of every window that occurs in ``words``."""
        for length, block, shifts, buckets in self.tables:
            furthest, end = length - block + 1, length
            while end <= len(words):
                part = tuple(words[end - block:end])
                shift = shifts.get(part, furthest)
                if not shift:
                    seen = words[end - length:end]
                    for pattern, items in buckets[part]:
                        if pattern == seen:
                            yield end - length, end, items
                    shift = 1
                end += shift


def _in_blocks(benchmark: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """item_id, text and block of every item with a text, and the number of blocks."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    return items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), blocks


def _block(items: DataFrame, block: int) -> list[tuple[str | None, str]]:
    """One block of items; its size is bounded however many there are."""
    return [(row.item_id, row.text) for row in items.where(F.col("block") == block).collect()]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Mark what every row of ``documents`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    A word of a document is hit if it lies in an occurrence of any window. The
    items are searched in blocks of about ``block_bytes`` of text, one pass over
    the documents for each, so the tables in memory stay small however large
    the benchmark is.

    Null and empty texts have no words. A null item_id counts for hit words but
    not as an item; rows that share an item_id are one item. Repeated documents
    each keep their row, an empty table gives no rows, an empty benchmark hits
    nothing, and other columns are ignored.

    Returns doc_id, n_words, hits (word places, ascending) and items (sorted as strings).
    """
    checkpoint_root(documents.sparkSession)
    items, blocks = _in_blocks(benchmark, block_bytes)
    schema = "doc_id long, text string, n_words long, hits array<int>, items array<string>"
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))

    def searched(rows: DataFrame, block: int) -> DataFrame:
        texts = _block(items, block)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            search = WindowSearch(texts, window)
            for batch in batches:
                counts, hits, owners = [], [], []
                for text, before, known in zip(batch["text"], batch["hits"], batch["items"], strict=True):
                    words, places, ids = words_of(text), set(before), set(known)
                    for start, end, of in search.find(words):
                        places.update(range(start, end))
                        ids |= of
                    counts.append(len(words))
                    hits.append(sorted(places))
                    owners.append(sorted(ids - {None}))
                # The text is only needed again if another block follows.
                yield batch.assign(text=batch["text"] if block + 1 < blocks else None,
                                   n_words=counts, hits=hits, items=owners)

        return rows.mapInPandas(scan, schema)

    for block in range(blocks):
        found = searched(found if block == 0 else found.checkpoint(), block)
    return found.select("doc_id", "n_words", "hits", "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = 8 << 20) -> DataFrame:
    """``documents`` without the rows in which any window of ``benchmark`` occurs; all columns stay as they are."""
    checkpoint_root(documents.sparkSession)
    items, blocks = _in_blocks(benchmark, block_bytes)

    def clean(rows: DataFrame, block: int) -> DataFrame:
        texts = _block(items, block)

        def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            search = WindowSearch(texts, window)
            for batch in batches:
                yield batch[[next(search.find(words_of(text)), None) is None for text in batch["text"]]]

        return rows.mapInPandas(keep, rows.schema)

    for block in range(blocks):
        documents = clean(documents if block == 0 else documents.checkpoint(), block)
    return documents
