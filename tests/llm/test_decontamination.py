import random
import re

from restorekit.llm.decontamination import find_contamination

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _expected(text, items):
    """Compare every window with every place."""
    words, hits, found = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        n = min(10, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) == window:
                    hits |= set(range(at, at + n))
                    found.add(str(item))
    return len(words), sorted(hits), sorted(found)


def _tables(spark):
    chance = random.Random(3)
    # Few different words, so that windows repeat and nearly match.
    text = lambda n: " ".join(chance.choices(["a", "B", "c-d", "É1", "née"], weights=[9, 2, 1, 1, 1], k=n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 3, 14, 0])] + [(7, None), (1, "A, a; B! a")]
    documents = [(i, text(n)) for i, n in enumerate([0, 1, 5, 9, 10, 11, 40, 200, 200, 200])]
    documents += [(90, None), (91, items[0][1].upper() + " x " + items[0][1]), (91, "a b")]
    return items, documents, spark.createDataFrame(items, "item_id long, text string")


def test_equals_comparing_every_window(spark):
    items, documents, benchmark = _tables(spark)
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, hits int")
    want = sorted((i, *_expected(text, items)) for i, text in documents)
    for block_bytes in (1 << 20, 60):  # one pass, and several
        got = sorted((r.doc_id, r.n_words, r.hits, r["items"]) for r in
                     find_contamination(frame, benchmark, block_bytes=block_bytes).collect())
        assert got == want


def test_empty_tables(documents, no_documents, spark):
    _, _, benchmark = _tables(spark)
    assert find_contamination(no_documents, benchmark).collect() == []
    assert all(not r.hits for r in find_contamination(documents, benchmark.limit(0)).collect())
