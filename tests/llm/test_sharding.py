import zlib

from restorekit.llm.sharding import assign_shards


def _check(rows, n_shards):
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(n_shards):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / n_shards) <= largest


def test_odd_rows_all_get_a_place(documents, odd_texts):
    rows = assign_shards(documents, n_shards=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts)))
    for r in rows:
        raw = (odd_texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
    _check(rows, 3)


def test_a_text_copied_over_a_third_of_the_rows_is_divided(spark):
    made = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(3000)]
    rows = assign_shards(spark.createDataFrame(made, "doc_id long, text string"), n_shards=10, rows_per_cell=50).collect()
    assert len(rows) == 3000
    _check(rows, 10)


def test_equal_texts_lie_together_in_ranges_of_many_rows(spark):
    made = [(i, f"text {i % 40}") for i in range(4000)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    rows = assign_shards(frame, n_shards=3, ranges_per_shard=1, rows_per_cell=50).collect()
    _check(rows, 3)
    texts = [r.text_crc32 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert sum(a != b for a, b in zip(texts, texts[1:])) == 39


def test_empty_table(no_documents):
    assert assign_shards(no_documents).collect() == []
