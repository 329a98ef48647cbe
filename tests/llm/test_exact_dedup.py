import hashlib
from collections import defaultdict

from staylens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, head string, bucket int, members string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[bytes((text or "").encode()).lower()].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_groups_match_brute_force(spark, prose):
    texts = [None, "", " ", "A", "a", "É", "é", "Äb", "äb", "äB", "x" * 256, "x" * 257, "X" * 256, "y" * 255]
    texts += [prose(1, 3000), prose(1, 3000).upper(), prose(1, 2999), prose(1, 3000) + "."] * 2
    texts += ["same text"] * 200 + [prose(7, 100_000), prose(7, 100_000), prose(7, 99_999)]
    texts += ["x" * 4352, "x" * 4352, "x" * 4353, "x" * 4096]
    rows = [(i, t, "clash", i, None) for i, t in enumerate(texts)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got.collect()} == expected(rows)


def test_kept_rows_have_all_columns(spark):
    rows = [(1, "a b", "h", 1, None), (2, "A B", "h", 1, None), (3, None, None, None, None), (3, None, None, None, None)]
    got = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == [(2, "A B", "h", 1, None), rows[2]]


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    rows = [(5, "a"), (5, "b"), (5, "É c"), (5, "É C"), (9, "A"), (None, "b"), (None, "d"), (None, "d")]
    got = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [(r.doc_id, r.text.lower()) for r in got.collect()]
    assert sorted(kept, key=str) == sorted([(5, "b"), (5, "é c"), (9, "a"), (None, "d")], key=str)


def test_null_id_and_empty_table(spark):
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (4, "A")], "doc_id long, text string")).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in got) == [(4, 2, False), (4, 2, True)]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
