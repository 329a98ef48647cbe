import re
from itertools import combinations

import numpy as np

from staylens.llm.decontamination import SeedIndex, benchmark_overlaps, best_stretch, drop_contaminated

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def found(spark, docs, items, **options):
    rows = benchmark_overlaps(
        spark.createDataFrame([(i, t, None) for i, t in docs], DOCS),
        spark.createDataFrame([(i, t, None) for i, t in items], ITEMS),
        **options,
    )
    return {(r.doc_id, r.item_id): (r.doc_word, r.item_word, r.n_words, r.n_equal) for r in rows.collect()}


def test_exact_changed_and_partial_passages(spark, prose):
    item = prose(1, 40)
    words = item.split()
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(words)]
    docs = [
        (1, prose(2, 500) + " " + item + " " + prose(3, 50)),
        (2, "Intro: " + ", ".join(changed).upper() + "!"),
        (3, prose(4, 30) + "\n" + " ".join(words[10:30])),
        (4, prose(5, 20) + " " + " ".join(words[:9]) + " " + prose(6, 20)),
        (5, prose(7, 20_000)),
        (6, None),
        (7, ""),
        (8, item),
    ]
    got = found(spark, docs, [(100, item), (101, item), (102, None), (103, "too short"), (104, " ".join(words[5:14]))])
    assert got[1, 100] == got[1, 101] == (500, 0, 40, 40)
    assert got[2, 100] == (1, 0, 40, 40 - sum(i % 9 == 4 for i in range(40)))
    assert got[3, 100] == (30, 10, 20, 20)
    assert got[8, 104] == (5, 0, 9, 9)
    assert {d for d, _ in got} == {1, 2, 3, 8}


def test_blocks_of_items_give_the_same_rows(spark, prose):
    items = [(i, prose(i, 25)) for i in range(12)]
    docs = [(i, prose(50 + i, 60) + " " + text) for i, text in items]
    assert found(spark, docs, items) == found(spark, docs, items, block_words=60)
    assert set(found(spark, docs, items)) == {(i, i) for i in range(12)}


def test_every_planted_item_is_found_in_the_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda t: f" {' '.join(re.findall(r'\w+', t.lower()))} "
    wanted = [(i.item_id, plain(i.text)) for i in items.collect()]
    expected = {(d.doc_id, i) for d in docs.collect() for i, text in wanted if text in plain(d.text)}
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, items).collect()}
    assert expected and expected == got


def test_leaking_documents_go(spark, prose):
    rows = [(1, prose(1, 50), "a"), (1, prose(4, 50), "c"), (2, prose(2, 50), "b"), (3, None, None), (None, prose(5, 50), "d")]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(9, prose(1, 50), None), (8, prose(5, 50), None)], ITEMS)
    for block_words in (2_000_000, 40):
        assert {tuple(r) for r in drop_contaminated(docs, items, block_words=block_words).collect()} == set(rows[1:4])
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_best_stretch_matches_all_stretches():
    # Twelve equal words, five others, then thirteen words of which eleven are equal.
    assert best_stretch(np.array([1] * 12 + [0] * 5 + [1] * 5 + [0] * 2 + [1] * 6, bool), 13, 0.8) == (17, 13, 11)
    rng = np.random.default_rng(4)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 40)) < rng.choice([0.5, 0.7, 0.9])
        ends = np.flatnonzero(equal)
        lengths = [b - a + 1 for a in ends for b in ends if b >= a and equal[a : b + 1].sum() >= 0.8 * (b - a + 1) - 1e-9]
        found = best_stretch(equal, 5, 0.8)
        assert (found[1] if found else 0) == (max(lengths) if lengths and max(lengths) >= 5 else 0)


def test_three_changed_words_are_found_wherever_they_are():
    for n in (15, 16, 17):
        words = [f"w{i}" for i in range(n)]
        index = SeedIndex([(1, words)])
        for changed in combinations(range(1, n - 1), 3):
            text = " ".join("other" if i in changed else w for i, w in enumerate(words))
            assert list(index.overlaps(text, 13, 0.8)) == [(1, 0, 0, n, n - 3)], changed
