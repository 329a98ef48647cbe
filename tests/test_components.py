import random

import pytest

from staylens.operators.components import connected_components
from staylens.operators.identity import patient_identity_clusters


def components_of(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph_matches_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(5, 5), (None, 3), (7, None)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert dict(rows) == components_of(pairs)


def test_shuffled_chain_of_patients_is_one_cluster(spark):
    ids = [f"P{i:05d}" for i in range(10_000)]
    random.Random(3).shuffle(ids)
    rows = [(p, f"M{i}") for i, p in enumerate(ids)] + [(p, f" M{i + 1} ") for i, p in enumerate(ids[:-1])]
    got = patient_identity_clusters(spark.createDataFrame(rows, "patient_id string, mrn string")).collect()
    assert len(got) == 10_000
    assert {(r.cluster_id, r.cluster_size, r.mrn_count) for r in got} == {("P00000", 10_000, 10_000)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
