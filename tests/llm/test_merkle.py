import hashlib

import pytest
from pyspark.sql import functions as F

from restorekit.llm.merkle import FIELDS, audit_copies, document_manifest, merkle_manifest, path_digest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fanout):
    """Root of a list of digests, and the siblings of each, built level by level in plain Python."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = range(place - place % fanout, min(place - place % fanout + fanout, len(nodes)))
            siblings[i] += [nodes[j] for j in run if j != place]
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [place // fanout for place in places]
    return nodes[0], siblings


def expected(rows, fanout):
    """doc_id, leaf, subroot, root and proof of each row (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([g[2] for g in sorted(groups[lang])], fanout) for lang in names}
    root, upper = tree([trees[lang][0] for lang in names], fanout)
    return sorted((str(g[3]), g[2], trees[lang][0], root, sha(*path, *above))
                  for lang, above in zip(names, upper, strict=True)
                  for g, path in zip(sorted(groups[lang]), trees[lang][1], strict=True))


@pytest.fixture(scope="module")
def rows():
    """Groups of 37, 9, 1, 2 and 5 rows, with nulls, empty and long texts, a repeated row and a repeated doc_id."""
    found = [(i, None if i % 5 else f"s{i}", "en", i, f"text {i}") for i in range(36)] + [(3, None, "en", 3, "text 3")]
    found += [(100 - i, "a", None, None, "") for i in range(9)] + [(7, "ä", "é", 1, "x" * 50_000)]
    found += [(1, "a", "", 2, None), (1, "b", "", 2, None)] + [(i or None, "a", "zz", 0, "日本") for i in range(5)]
    return found


@pytest.mark.parametrize(("fanout", "levels"), [(2, 2), (2, 8), (3, 1)])
def test_manifest_equals_a_tree_built_level_by_level(spark, rows, fanout, levels):
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = document_manifest(documents, fanout).drop("place", "subroot", "root", "path")
    got = merkle_manifest(leaves, "lang", "doc_id", fanout, levels).select("doc_id", "digest", "subroot", "root", path_digest("path"))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == expected(rows, fanout)


def test_altered_and_missing_rows_are_found(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    copied = F.struct(*FIELDS[:-1], F.when(F.col("doc_id") == 9, "altered for the test").otherwise(F.col("text")).alias("text"))
    checked = audit_copies(documents.withColumn("copy", F.when((F.col("doc_id") != 8) | F.col("doc_id").isNull(), copied)))
    got = checked.collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.verified} == {8, 9}
    assert all((r.folded_root == r.root) == r.verified for r in got if r.doc_id != 8)


def test_one_row_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string, name int"
    documents = spark.createDataFrame([(1, None, None, None, None, "clash", 5)], schema)
    row = document_manifest(documents).first()
    assert row.digest == row.subroot == row.root == leaf_of((1, None, None, None, None)) and row.path == []
    assert document_manifest(documents.limit(0)).collect() == []
