from staylens.llm.language_id import UNDETERMINED, drop_undetermined, has_letter, predict_languages


def test_held_out_languages_are_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    got = [r for r in predict_languages(docs).collect()]
    assert {r.doc_id for r in got} == set(truth)
    held = [r for r in got if r.held_out]
    assert len(held) > 200
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark, prose):
    # Made-up texts in two made-up languages, plus rows without letters.
    rows = [(i, prose(i, 50), "aa") for i in range(20)] + [(i, prose(i, 50).upper().replace("A", "ж"), "bb") for i in range(20, 40)]
    rows += [(50, None, "aa"), (51, "", None), (52, "123 !!", "bb"), (53, prose(3, 30_000), None), (None, prose(4, 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs).collect()}
    assert got[50] == got[51] == got[52] == (UNDETERMINED, 0.0)
    assert got[53][0] == got[None][0] == "aa" and got[30][0] == "bb"
    assert drop_undetermined(docs).count() == len(rows) - 3


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in predict_languages(docs).collect()] == [(1, False, UNDETERMINED, 0.0)]
    assert predict_languages(docs.limit(0)).count() == 0


def test_unlabelled_texts_are_kept(spark):
    rows = [(1, "some words", None), (2, "ещё слова", None), (3, None, None), (4, "", None), (5, "12 !!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in drop_undetermined(docs).collect()} == set(rows[:2])


def test_number_signs_are_no_letters():
    assert not has_letter("½ 10² ① ⅷ _ !") and has_letter("½ a") and has_letter("10² ж") and not has_letter(None)
