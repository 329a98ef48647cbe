from staylens.llm.sampling import first_per_label, texts_of


def test_each_label_gives_at_most_the_wanted_rows(spark):
    rows = [(i, "often") for i in range(5000)] + [(9000 + i, "seldom") for i in range(3)] + [(None, "seldom")]
    labelled = spark.createDataFrame(rows, "doc_id long, kind string")
    chosen = [tuple(r) for r in first_per_label(labelled, "kind", 40).collect()]
    again = [tuple(r) for r in first_per_label(labelled.repartition(3), "kind", 40).collect()]
    assert sorted(chosen, key=str) == sorted(again, key=str)
    assert len(set(chosen)) == 44 and sum(kind == "often" for _, kind in chosen) == 40


def test_a_repeated_id_gives_one_text(spark):
    docs = spark.createDataFrame([(1, f"text {i}", "x") for i in range(300)] + [(2, None, "x"), (3, "b", "x")], "doc_id long, text string, kind string")
    chosen = first_per_label(docs, "kind", 40)
    assert sorted(map(tuple, chosen.collect())) == [(1, "x"), (2, "x"), (3, "x")]
    assert sorted(map(tuple, texts_of(chosen, docs.drop("kind"), "kind").collect())) == [(1, "x", "text 0"), (3, "x", "b")]
