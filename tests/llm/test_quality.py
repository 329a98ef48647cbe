import random

import numpy as np

from staylens.llm.quality import NeighbourModel, score_quality, term_counts


def test_held_out_quality(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    got = score_quality(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [(truth[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and sum(a == b for a, b in held) / len(held) > 0.95


def test_odd_rows(spark, prose):
    rows = [(i, prose(i, 60), "a") for i in range(20)] + [(i, prose(i, 60).upper().replace(" ", "!! "), "b") for i in range(20, 40)]
    rows += [(50, None, None), (51, "", None), (52, "one", None), (53, prose(5, 40_000), None), (53, prose(5, 40_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i < 20), i) for i in range(40)] + [(50, 1, 0), (52, None, 0)], "doc_id long, quality int, score int")
    got = {r.doc_id: (r.score, r.predicted) for r in score_quality(docs, labels, neighbours=5).collect()}
    assert got[50] == got[51] == (0.0, 0) and got[53][1] == 1
    assert all(got[i][1] == int(i < 20) for i in range(40))
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_words_alone_tell_spam_from_prose(spark):
    rng = random.Random(1)
    # Made-up words of equal shapes, so only the vocabulary differs.
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(120)]
    rows = [(i, " ".join(rng.choice(words[:60] if i % 2 else words[60:]) for _ in range(80))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    held = [r for r in score_quality(docs, labels).collect() if r.held_out]
    assert len(held) > 40 and all(r.predicted == r.doc_id % 2 for r in held)


def test_scores_equal_a_plain_vote(prose):
    texts = [prose(i, 40 + i) if i % 3 else prose(i, 40 + i).title() + "!!" for i in range(90)]
    counts = np.array([term_counts(t) for t in texts])
    labels = np.array([int(i % 3 > 0 or i % 5 == 0) for i in range(60)])
    model = NeighbourModel(counts[:60], labels, dimensions=8, neighbours=7)
    for text, score in zip(counts[60:], model.scores(counts[60:])):
        one = model.project(text[None])[0]
        nearest = sorted(((float(one @ v), int(q)) for v, q in zip(model.vectors, labels)), reverse=True)[:7]
        weights = [max(similar, 0) ** 8 for similar, _ in nearest]
        assert abs(score - sum(w * q for w, (_, q) in zip(weights, nearest)) / sum(weights)) < 1e-4
