import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from restorekit.llm.token_files import IdEncoder, TokenFile, read_token_files, write_token_files


def test_documents_come_back_in_order(documents, odd_texts, tokenizers, tmp_path):
    path, folder = os.path.join(tokenizers, "byte_bpe_50k.json"), str(tmp_path / "ids")
    files = write_token_files(documents.repartition(3), folder, path, sequence_tokens=16, batch_sequences=4)
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    rows = {r.doc_id: r for r in read_token_files(files, folder).collect()}
    for doc_id, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)

    first = files.orderBy("part").first()
    file = TokenFile(folder, first.file)
    ids, mask = file.sequence(0)
    assert len(ids) == len(mask) == 16
    assert (ids[mask] == file.tokens(0, int(mask.sum()))).all()


def test_empty_table_writes_nothing(no_documents, tokenizers, tmp_path):
    files = write_token_files(no_documents, str(tmp_path / "none"), os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert read_token_files(files, str(tmp_path / "none")).collect() == []


def test_remembered_words_give_the_ids_of_whole_texts(tokenizers):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    encoder, chance = IdEncoder(tokenizer, remembered=50, longest=5), random.Random(3)
    for pieces in ([*"ab '.,\n"], [*" \n\t\xa0\x1c\x85\ra"], [*"aä日🙂 1."], ["<|endoftext|>", " ", "\n", "I'll", "'s", "\u3000"]):
        for _ in range(300):
            text = "".join(chance.choices(pieces, k=chance.randrange(30)))
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder(text), encoder.kind).tolist() == ids, repr(text)
