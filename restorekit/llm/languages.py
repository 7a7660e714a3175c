"""Tell the language of documents by how well they compress.

Every language has a dictionary of its most frequent words. A text takes the
fewest bytes when it is compressed with the dictionary of its own language,
as most of its words can be copied from there. If another language comes
close, the text is left undecided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a text without a letter gets.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """The word list of each language, most frequent words last, where copying them is cheapest."""

    words: dict[str, str]
    #: A text is compressed in blocks of so many bytes: in longer ones it would copy from itself instead.
    block_bytes: int = 4096
    #: A shorter text is repeated up to this length, as the compressor leaves very short ones as they are.
    least_bytes: int = 512
    level: int = 6
    _compressors: dict[str, zstandard.ZstdCompressor] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": {}}  # each task sets up its own

    def _prepare(self) -> None:
        for lang, words in self.words.items():
            dictionary = zstandard.ZstdCompressionDict(words.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                self.level, source_size=self.block_bytes, dict_size=len(dictionary), write_content_size=False, write_dict_id=False)
            dictionary.precompute_compress(compression_params=settings)
            self._compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def sizes(self, text: str) -> dict[str, int]:
        """The bytes that ``text`` takes with each language's dictionary."""
        if len(self._compressors) < len(self.words):
            self._prepare()
        data = text.lower().encode(errors="replace")
        if len(data) < self.least_bytes:
            data = (data + b" ") * -(-self.least_bytes // (len(data) + 1))
        blocks = [data[i:i + self.block_bytes] for i in range(0, len(data), self.block_bytes)]
        return {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in self._compressors.items()}

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its score: every byte that another one takes more halves that one's odds."""
        if not self.words or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        sizes = self.sizes(text)
        best = min(sizes, key=lambda lang: (sizes[lang], lang))
        return best, 1 / sum(2.0 ** max(sizes[best] - size, -1000) for size in sizes.values())


def fit_languages(documents: DataFrame, max_texts: int = 2000, dictionary_bytes: int = 1 << 16) -> LanguageModel:
    """Learn the words of each language from ``documents`` (text, lang); rows with a null in either are left out.

    About ``max_texts`` texts of each language are learned from, chosen by a
    hash of the text. A language's dictionary has up to ``dictionary_bytes``
    bytes; all of them together are sent to every task. An empty table gives a
    model that leaves every text undetermined.
    """
    known = documents.where("text is not null and lang is not null").select("text", "lang")
    shares = known.groupBy("lang").agg((F.lit(float(max_texts)) / F.count(F.lit(1))).alias("share"))
    chosen = (known.join(F.broadcast(shares), "lang")  # a row for each language
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)))
    words = (chosen.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
             .where("length(word) between 1 and 40").groupBy("lang", "word").count())
    rank = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    frequent = (words.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= dictionary_bytes // 4)
                .select("lang", "word", "rank").collect())  # a bounded number for each language
    lists: dict[str, list[str]] = {}
    for row in sorted(frequent, key=lambda r: r["rank"]):
        lists.setdefault(row["lang"], []).append(row["word"])
    return LanguageModel({lang: _joined(lists[lang], dictionary_bytes) for lang in sorted(lists)})


def _joined(words: list[str], size: int) -> str:
    """As many of ``words`` as fit in ``size`` bytes, the first of them last."""
    kept, used = [], 1
    for word in words:
        used += len(word.encode()) + 1
        if used > size:
            break
        kept.append(word)
    return " ".join(["", *reversed(kept), ""])


def identify_languages(documents: DataFrame, model: LanguageModel, least_score: float = 0.9) -> DataFrame:
    """The language of every row of ``documents`` (doc_id, text).

    A null or empty text, and one without any letter, is ``und`` with score 0.
    Whole texts are read, however long. Repeated rows each keep their row, an
    empty table gives no rows, and other columns are ignored.

    Returns doc_id, lang_pred, score (0 to 1), and accepted: false where the
    score is below ``least_score`` because another language comes close.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.identify(text) for text in batch["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy(), accepted=found["score"] >= least_score)[
                ["doc_id", "lang_pred", "score", "accepted"]]

    return documents.select("doc_id", "text").mapInPandas(
        identify, "doc_id long, lang_pred string, score double, accepted boolean")
