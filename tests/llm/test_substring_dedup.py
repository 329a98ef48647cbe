import hashlib
import re

import numpy as np

from staylens.llm.substring_dedup import WINDOW, PrefixGroups, remove_repeats, run_hashes, window_hashes


def expected(rows):
    seen, want = set(), {}
    for doc, text in sorted(rows):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        want[doc] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return want


def test_matches_brute_force(spark, prose):
    shared = [prose(s, n) for s, n in ((1, 19), (2, 20), (3, 21), (4, 90), (5, 400))]
    texts = [None, "", " \n", "a b c", "x " * 60, "x " * 19, "a b " * 30, "é\x1cü " * 25, "\x0b".join(["w"] * 21)]
    texts += [f"{prose(100 + i, 37 * i % 90)} {shared[i % 5]}\t{prose(200 + i, 11 * i % 40)} {shared[(i * 3) % 5]}" for i in range(60)]
    texts += [shared[4]] * 40 + [prose(9, 30_000), prose(9, 30_000) + " end"]
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, gram string, part int").repartition(6)
    for limit in (2_000_000, 500):
        got = remove_repeats(docs, with_text=True, group_suffixes=limit).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)


def test_tables_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()} == {i: w[:3] for i, w in want.items()}


def test_rows_that_repeat_an_id_are_cut_on_their_own(spark, prose):
    passage, other = prose(1, 40), prose(2, 30)
    rows = [(1, passage), (1, passage), (2, other), (2, f"new {other} {passage}"), (2, "short"), (None, passage), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), with_text=True).collect()
    want = [(1, passage), (1, passage), (2, other), (2, "new"), (2, "short"), (None, passage), (None, "")]
    assert sorted((r.doc_id or 0, r.kept_text) for r in got) == sorted((i or 0, t) for i, t in want)


def test_frequent_prefixes_get_longer():
    groups = PrefixGroups({0: 10, 1: 10, 2: 1000, 3: 60, 4: 60}, 100)
    high = np.array([0 << 52, 1 << 52, (2 << 52) | 0x00000001, (2 << 52) | 0xFFFFFFFF, 3 << 52, 4 << 52], np.uint64)
    got = groups.of(high).tolist()
    assert got[0] == got[1] < got[2] < got[3] < got[4] < got[5] < groups.number and got[3] - got[2] == 15


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_both_window_hashes_depend_on_every_word():
    words = [b"w%d" % i for i in range(WINDOW)]
    whole = window_hashes(*run_hashes(words))
    for place in range(WINDOW):
        other = window_hashes(*run_hashes([*words[:place], b"other", *words[place + 1 :]]))
        assert whole[0][0] != other[0][0] and whole[1][0] != other[1][0]
