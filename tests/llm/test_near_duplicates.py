import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from restorekit.llm import near_duplicates as module
from restorekit.llm.near_duplicates import (COMMON, _keyed, _summaries, block_links, connected_components, keep_one_of_each_group,
                                            list_keys, near_duplicates)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Compare all pairs, then spread the smallest id along the links."""
    sets = {i: _shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def _rows(chance):
    """Texts with edited copies of growing distance, chains of them, and one passage that many share."""
    word = lambda: "".join(chance.choices("abcdeé", k=4))
    passage, rows = [word() for _ in range(40)], []
    for family in range(12):
        text = [word() for _ in range(chance.choice([3, 6, 9, 30, 80, 300]))]
        for _ in range(12):
            rows.append(" ".join(text))
            for _ in range(chance.randrange(3)):  # the next one is a copy of the last, edited once more
                text[chance.randrange(len(text))] = word()
    for _ in range(80):
        rows.append(" ".join([word() for _ in range(chance.randrange(0, 60))] + passage))
    rows += [rows[0].upper(), rows[40] + "\n", None, "", "  \t", None, "one", "One"]
    return list(enumerate(rows, start=5))


def test_equals_comparing_all_pairs(spark):
    for seed in (1, 2):
        rows = _rows(random.Random(seed))
        frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}
        assert got == _expected(rows)


def test_repeated_rows_beside_a_near_copy_each_keep_one_row(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text)] * 2 + [(2, text + " end")] * 3 + [(3, "something else")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(frame).collect())
    assert got == [(1, 1)] * 2 + [(2, 1)] * 3 + [(3, 3)]


def test_small_sets_share_a_list_with_every_similar_set():
    cases = [(11342, 3, 18, 3)]  # a pair whose lowest values in fixed ranges agree too seldom
    cases += [(n, n // 8, n - n // 4, n // 8) for n in range(1, 107)] + [(n, 0, n, n // 3) for n in range(1, 81)]
    for seed, only_a, shared, only_b in cases:
        values = np.random.RandomState(seed).randint(0, 1 << 64, only_a + shared + only_b, np.uint64)
        a, b = np.sort(values[:only_a + shared]), np.sort(values[only_a:])
        assert 4 * shared >= 3 * len(values)
        assert set(list_keys(a, 75)) & set(list_keys(b, 75))


def test_a_common_phrase_does_not_bring_short_texts_together(spark):
    phrase = " ".join(f"phrase{n}" for n in range(24))
    rows = [(i, " ".join(f"word{i}x{n}" for n in range(30)) + " " + phrase) for i in range(3 * COMMON)]
    rows.append((1000, rows[7][1] + " end"))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    lists = _keyed(_summaries(frame, 75).withColumnRenamed("n_shingles", "n"), 75).groupBy("key").count()
    assert lists.agg(F.max("count")).first()[0] == 2
    assert {r.doc_id: r.component_id for r in near_duplicates(frame).collect()} == {i: i for i, _ in rows} | {1000: 7}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    random.Random(1).shuffle(chain)
    got = {r.doc_id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_odd_and_missing_rows(documents, no_documents, odd_texts):
    assert {r.doc_id: r.component_id for r in near_duplicates(documents).collect()} == {
        i: odd_texts.index(text) if text and text.strip() else i for i, text in enumerate(odd_texts)} | {7: 7}
    assert near_duplicates(no_documents).collect() == []


def test_a_large_group_beside_others_just_below_the_threshold(spark):
    chance = random.Random(5)
    text = [str(n) for n in range(400)]

    def edited(words, edits):
        changed = words.copy()
        for place in range(0, 5 * edits, 5):
            changed[place] = chance.choice("abcdefgh") * 9
        return " ".join(changed)

    rows = [(i, edited(text, chance.choice([2, 5, 12, 13]))) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}
    assert got == _expected(rows)


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(7, text, 1), (3, text + " ", 2), (None, text, 3), (3, text, 4), (5, "other words stand here alone", 5),
            (5, None, 6), (None, "", 7), (None, "", 8)]
    # The table has columns with the names that the grouping uses.
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long").withColumn("component_id", F.lit(1)).coalesce(1)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_id for r in kept.collect()) == [2, 5, 6, 7, 8]
    assert keep_one_of_each_group(docs.limit(0)).collect() == []


def test_large_rows_reach_python_a_few_at_a_time(spark, monkeypatch):
    large = spark.range(0, 40, numPartitions=1).select(F.expr("repeat('x', 1000000)").alias("text"))

    def largest_batch():
        counts = large.mapInPandas(lambda batches: (pd.DataFrame({"rows": [len(b)]}) for b in batches), "rows long")
        return max(r.rows for r in counts.collect())

    outside, seen, crossing_links = largest_batch(), [], module._crossing_links

    def measured(*args):
        seen.append(largest_batch())
        return crossing_links(*args)

    monkeypatch.setattr(module, "_crossing_links", measured)
    near_duplicates(spark.createDataFrame([(1, "one"), (2, "one")], "doc_id long, text string"))
    assert seen and max(seen) <= 5 < outside == largest_batch()


def test_copies_in_two_blocks_are_joined_by_few_links():
    near = [np.r_[np.arange(100), 1000 + i].astype(np.uint64) for i in range(60)]
    apart = [np.arange(5000, 5100).astype(np.uint64)]
    links = block_links((range(30), range(30, 61)), (near[:30], near[30:] + apart), 75)
    assert links == [(i, 0) for i in range(1, 60)]
    # A block that meets itself, with two documents that are one component already.
    assert block_links(([7, 7, 5, 3],) * 2, (near[:3] + apart,) * 2, 75) == [(7, 5)]
