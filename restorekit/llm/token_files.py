"""Write documents as token ids in Arrow files, and read them back.

The ids of all documents, each closed by an end id, form one sequence in
ascending order of doc_id. Every task writes its part of it as an Arrow IPC
file of equal-length lists of ids and masks, so a reader maps the file into
memory and takes any sequence from it without copying. A second file beside it
says where each document lies.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restorekit.session import checkpoint_root

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])

#: White space before a space or line break. Without it, no token crosses the border before any space or line break,
#: and what lies on one side has no influence on the ids of the other.
_GAP = re.compile(r"\s[ \n]")


class IdEncoder(dict):
    """Encodes texts as ids in binary form, in as few bytes an id as the vocabulary allows.

    The tokenizer sees each word once; its ids are remembered by the word, up to
    ``remembered`` words, after which the memory starts anew. A word here is
    what lies between two spaces, or a line break and what follows it.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = 1_000_000, longest: int = 64):
        super().__init__()
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer, self.remembered, self.longest = tokenizer, remembered, longest
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word if word.startswith("\n") else " " + word)
        if len(word) <= self.longest:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` from the tokenizer itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __call__(self, text: str) -> bytes:
        if _GAP.search(text):
            return self.encode(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> IdEncoder:
    return IdEncoder(Tokenizer.from_file(path))


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return LocalFileSystem(use_mmap=True), folder
    system, path = FileSystem.from_uri(folder)
    return (LocalFileSystem(use_mmap=True) if isinstance(system, LocalFileSystem) else system), path


class _SequenceWriter:
    """Cuts ids into sequences of ``length`` and writes them in batches of ``batch`` sequences."""

    def __init__(self, sink: pa.NativeFile, kind: np.dtype, length: int, batch: int):
        self.kind, self.length, self.full = kind, length, length * batch * kind.itemsize
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file, self.held, self.size = pa.ipc.new_file(sink, self.schema), [], 0

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= self.full:
            whole = b"".join(self.held)
            for start in range(0, len(whole) - self.full + 1, self.full):
                self._write(np.frombuffer(whole[start:start + self.full], self.kind))
            self.held = [whole[len(whole) - len(whole) % self.full:]]
            self.size = len(self.held[0])

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        mask = np.r_[np.ones(len(ids), bool), np.zeros(padding, bool)]
        ids = np.r_[ids, np.zeros(padding, self.kind)]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.frombuffer(b"".join(self.held), self.kind))
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2,
                      sequence_tokens: int = 2048, batch_sequences: int = 256) -> DataFrame:
    """Write the ids of every row of ``documents`` (doc_id, text) into ``folder``, which all executors share.

    A null text is encoded as an empty one, which leaves the end id alone. Rows
    with one doc_id follow their texts. An empty table writes no files, and
    other columns are ignored. A task that runs again writes files of new
    names, and the returned list names only those of finished tasks.

    Returns one row for each pair of files: part (their order), file, n_tokens.
    """
    checkpoint_root(documents.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        batch = next(batches, None)
        if batch is None:
            return
        encoder, part, name = _encoder(tokenizer_path), TaskContext.get().partitionId(), uuid.uuid4().hex
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        end, first = np.array([end_id], encoder.kind).tobytes(), 0
        with (system.open_output_stream(f"{path}/{name}.arrow") as ids_sink,
              system.open_output_stream(f"{path}/{name}.documents.arrow") as documents_sink,
              pa.ipc.new_file(documents_sink, DOCUMENTS) as places):
            writer = _SequenceWriter(ids_sink, encoder.kind, sequence_tokens, batch_sequences)
            while batch is not None:
                sizes = []
                for text in batch["text"]:
                    ids = encoder(text or "") + end
                    writer.add(ids)
                    sizes.append(len(ids) // encoder.kind.itemsize)
                ends = first + np.cumsum(sizes)
                places.write_batch(pa.record_batch([pa.array(batch["doc_id"], pa.int64()), pa.array(ends - sizes),
                                                    pa.array(sizes, pa.int64())], schema=DOCUMENTS))
                first, batch = int(ends[-1]), next(batches, None)
            writer.close()
        yield pd.DataFrame({"part": [part], "file": [name], "n_tokens": [first]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInPandas(write, "part int, file string, n_tokens long").checkpoint()


class TokenFile:
    """Random access to the sequences and documents of one file."""

    def __init__(self, folder: str, name: str):
        system, path = _file_system(folder)
        self.file = pa.ipc.open_file(system.open_input_file(f"{path}/{name}.arrow"))
        self.places = pa.ipc.open_file(system.open_input_file(f"{path}/{name}.documents.arrow"))
        self.length = self.file.schema.field("ids").type.list_size
        self.batch_rows = self.file.get_batch(0).num_rows

    def sequence(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch, row = self.file.get_batch(index // self.batch_rows), index % self.batch_rows
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from place ``first`` of the file on, whatever sequences they lie in."""
        size, parts = self.length * self.batch_rows, []
        while count:
            ids = self._batch_ids(first // size)[first % size:][:count]
            parts.append(ids)
            first, count = first + len(ids), count - len(ids)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _batch_ids(self, index: int) -> np.ndarray:
        return self.file.get_batch(index)["ids"].flatten().to_numpy()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document back from the files that ``write_token_files`` returned.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of its ids as little-endian 32-bit integers).
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["before"], strict=True):
                file = TokenFile(folder, name)
                for i in range(file.places.num_record_batches):
                    rows = file.places.get_batch(i).to_pandas()
                    rows["ids_crc32"] = [zlib.crc32(file.tokens(a, n).astype("<u4").tobytes())
                                         for a, n in zip(rows["first"], rows["n_tokens"], strict=True)]
                    yield rows.assign(start=rows["first"] + start)[["doc_id", "start", "n_tokens", "ids_crc32"]]

    return (placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
