"""Format conversations for training, with a loss mask over what the assistant says.

A whole conversation is rendered and encoded once. The mask comes from the
places of its texts: each assistant turn covers a span of characters, and
binary search over the tokens' offsets finds the tokens in it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    r"""Put one more ``\`` into every ``<|``, ``<\|``, ``<\\|`` and so on: no marker is left in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets then cover white space as well
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the texts of assistant turns lie in it, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that lies in one of ``spans``; both are sorted."""
    mask = np.zeros(len(offsets), bool)
    if offsets and spans:
        starts, ends = np.array(offsets).T
        first = np.searchsorted(starts, [a for a, _ in spans], side="left")
        last = np.searchsorted(ends, [b for _, b in spans], side="right")
        for a, b in zip(first, last, strict=True):
            mask[a:b] = True
    return mask


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One training example for each conv_id of ``conversations`` (conv_id, turn, role, text).

    Turns follow their number, null first; rows that share a number follow role
    and text, and repeated rows stay. Null roles and texts are empty. An empty
    table gives no rows, and other columns are ignored. An example holds its
    whole conversation, so one conversation must fit in a task's memory.
    ``tokenizer_path`` names a tokenizer file that every executor can read.

    Returns conv_id, formatted (the text), ids and loss (one boolean per id).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                text, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                rows.append((conv_id, text, encoded.ids, loss_mask(encoded.offsets, spans)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "ids", "loss"])

    return whole.mapInPandas(encode, "conv_id long, formatted string, ids array<int>, loss array<boolean>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss_text(ids: np.ndarray, loss: np.ndarray, tokenizer: Tokenizer) -> str:
    """The text of the ids under the mask; each unbroken run of them is one turn."""
    edges = np.flatnonzero(np.diff(np.r_[False, np.asarray(loss, bool), False]))
    runs = [tokenizer.decode(list(ids[a:b]), skip_special_tokens=False) for a, b in edges.reshape(-1, 2)]
    return "".join(map(unescape, runs))


def summarize_formatted(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read the output of ``format_conversations`` back and digest it.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 (of the text under the
    mask) and formatted_chars.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                turns = read_turns(row.formatted)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = read_loss_text(row.ids, row.loss, tokenizer)
                rows.append((row.conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(row.formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    return examples.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
