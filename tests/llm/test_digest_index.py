"""The lasting index of text digests against plain grouping."""

import hashlib
from collections import defaultdict

from linecast.llm.digest_index import DigestIndex, drop_copies, exact_copies_query
from linecast.session import fresh_output_dir

SCHEMA = "doc_id long, text string, digest int, row string, kept string"


def docs(spark, *rows):
    return spark.createDataFrame([(*r, 1, "a", "b") for r in rows], SCHEMA)


def result(marked):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in marked.collect()), key=str)


def test_later_batches_meet_the_index(spark):
    folder = fresh_output_dir(spark, "index")
    first = docs(spark, (1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""))
    expected = sorted([(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)], key=str)
    assert result(DigestIndex(spark, folder, 100).add(first)) == expected
    # The same batch again, through a new object that finds the stored layout, changes nothing.
    again = DigestIndex(spark, folder, 10**9)
    assert again.buckets == 8 and result(again.add(first)) == expected
    assert result(again.add(docs(spark, (9, "a"), (10, "c"), (8, "c")))) == [(10, 10, 2, True), (8, 10, 2, False), (9, 2, 1, False)]
    assert again.digests().count() == 4 == again.digests().select("digest").distinct().count()


def test_odd_rows_and_kept_texts(spark):
    long = "word " * 300_000
    table = docs(spark, (7, "x"), (7, "x"), (None, "x"), (None, "y"), (7, long), (8, long), (9, "X"), (9, "x "))
    marked = DigestIndex(spark, fresh_output_dir(spark, "index"), 10).add(table)
    assert result(marked) == sorted([(7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False), (None, None, 1, True),
                                     (7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True), (9, 9, 1, True)], key=str)
    kept = drop_copies(table, marked)
    assert kept.columns == table.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([("x", 7), ("y", None), (long, 8), ("X", 9), ("x ", 9)])
    assert DigestIndex(spark, fresh_output_dir(spark, "index"), 10).add(table.limit(0)).count() == 0


def test_all_documents_equal_plain_grouping(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        groups = defaultdict(list)
        for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
            groups[r.text or ""].append(r.doc_id)
        expected = [(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
        assert sorted(tuple(r) for r in exact_copies_query(spark, root).collect()) == sorted(expected)
