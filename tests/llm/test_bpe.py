import hashlib
import os
import random

import pytest
import tiktoken

from restorekit.llm.bpe import SPLIT_PATTERN, TreeEncoder, check_round_trip, encode_documents, read_ranks


@pytest.fixture(scope="module")
def ranks_path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def whole(ranks_path):
    """The library's own encoding of a whole text."""
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_joined_halves_equal_the_whole(ranks_path, whole):
    encoder = TreeEncoder(read_ranks(ranks_path), leaf_chars=3, window_chars=2)
    chance = random.Random(5)
    for alphabet in ("ab '\n", " \n\t\xa0a", "aä日🙂 1.", "'rels x", "\x1c !a\r", "a"):
        for _ in range(300):
            text = "".join(chance.choices(alphabet, k=chance.randrange(60)))
            ids = encoder.encode(text)
            assert ids == whole.encode_ordinary(text), repr(text)
            assert encoder.decode(ids).decode() == text


def test_documents(documents, odd_texts, ranks_path, whole):
    got = {r.doc_id: r.ids for r in encode_documents(documents, ranks_path).collect()}
    assert got == {i: whole.encode_ordinary(t or "") for i, t in enumerate(odd_texts)}
    for r in check_round_trip(documents, ranks_path).collect():
        assert r.n_tokens == len(got[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, got[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((odd_texts[r.doc_id] or "").encode()).hexdigest()


def test_white_space_beyond_the_librarys_stack(ranks_path):
    encoder = TreeEncoder(read_ranks(ranks_path))
    text = "a" + " " * 1_200_000 + "b"
    assert encoder.decode(encoder.encode(text)).decode() == text


def test_empty_table(no_documents, ranks_path):
    assert encode_documents(no_documents, ranks_path).collect() == []
