import random
import re

import numpy as np
import xxhash

from staylens.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps):
    """Smallest id per component of ids whose fingerprints differ in at most three bits."""
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            low = min(label[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_fingerprints_and_groups_match_brute_force(spark, prose):
    texts = [None, "", "\t\n", "one", "One two", "É È\x1c é a b", "a\x0bb\x0cc\rd", prose(1, 70_000)]
    for seed in range(12):
        words = prose(seed, 300).split()
        for edit in range(5):
            changed = list(words)
            for k in range(edit):
                changed[37 * k + 5] = f"edit{edit}"
            texts.append(" ".join(changed))
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    fps = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{fp:016x}" for i, fp in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == components(fps)
    assert simhash(None) == 0


def test_links_connect_every_pair_within_three_bits(spark):
    rng = random.Random(5)
    fps = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        quarter = 16 * rng.randrange(4)
        fps |= {centre, centre ^ (0b10101 << quarter), centre ^ (7 << rng.randrange(60))}
        fps |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(12)}
    signed = np.array(sorted(fps), np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long").repartition(4)).collect()
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)

    def reach(start):
        seen, todo = {start}, [start]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        return seen

    mask = (1 << 64) - 1
    for i, a in enumerate(signed):
        reached = reach(a)
        assert all(b in reached for b in signed[i:] if ((a ^ b) & mask).bit_count() <= 3)
    assert all(((a ^ b) & mask).bit_count() <= 3 for a, b in links)


def test_one_document_of_each_group_stays(spark, prose):
    rows = [(1, prose(1, 200), "x"), (2, prose(1, 200), "y"), (3, prose(2, 200), None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3, 4]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_text(spark, prose):
    a, b, c = (prose(s, 200) for s in (1, 2, 3))
    near = a + " end"
    rows = [(1, a), (5, near), (5, b), (6, c), (6, c + " end"), (None, prose(4, 200)), (None, prose(5, 200)), (None, a)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.text for r in kept}
    assert len(kept) == 5 and {a, b, prose(4, 200), prose(5, 200)} < texts and len(texts & {c, c + " end"}) == 1
