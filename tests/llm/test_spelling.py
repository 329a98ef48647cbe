import random
import re
from collections import Counter

import pytest

from staylens.llm.spelling import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(texts, ratio=2):
    """Compare every word with every other."""
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[o], o) for o in counts if one_edit(word, o))
        near[word] = len(around)
        forms[word] = around[0][1] if around and -around[0][0] >= ratio * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return sorted(rows)


@pytest.mark.parametrize("common", [2, 100])
def test_variants_equal_comparing_all_words(spark, common):
    rng = random.Random(common)
    # Made-up words over few letters, so that many are one edit apart and grams repeat.
    words = ["".join(rng.choice("abÉéÿ") for _ in range(rng.randint(4, 11))) for _ in range(500)]
    words += [w[:i] + rng.choice("abc") + w[i + rng.randint(0, 1) :] for w in words for i in (0, len(w) // 2, len(w))]
    words += ["a" * 300, "a" * 301, "b" + "a" * 300, "aaaaa", "aaaaaa"]
    texts = [" ".join(rng.choices(words, k=900)) for _ in range(12)] + ["-".join(words)] * 3
    texts += [None, "", "ĄbcdeĀabcde", "ABÉÉaa abÉÉaa"]
    docs = spark.createDataFrame([(1, t, 0) for t in texts], "doc_id long, text string, n int")
    got = spelling_variants(docs, common=common, most_grams=60)
    assert sorted(map(tuple, got.collect())) == expected(texts)


def test_forms_lead_to_a_root(spark):
    # Each made-up word is one letter longer than the one before and twice as frequent.
    texts = [" ".join(["abcdefghijk"[:k]] * 3 * 2 ** (k - 5)) for k in range(5, 12)]
    rows = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == 7 and {r.root for r in rows} == {"abcdefghijk"}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
