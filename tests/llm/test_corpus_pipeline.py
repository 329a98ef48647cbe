"""All stages on small made-up tables with odd rows."""

import os

import corpus_pipeline
from staylens.llm.packing import encoder


def test_pipeline_from_documents_to_token_ids(spark, prose, tmp_path):
    item = prose(90, 40)
    texts = {
        1: prose(1, 300), 2: prose(2, 2500), 3: prose(3, 20), 4: "UPPER " + prose(4, 60), 5: "upper " + prose(4, 60),
        # Equal, nearly equal, and with a benchmark passage.
        6: prose(1, 300), 7: prose(1, 300) + " end", 8: prose(5, 100) + " " + item + " " + prose(6, 100),
        9: None, 10: "", 11: "½ 10² ①", 12: "short", 13: prose(7, 30_000),
    }
    rows = [(i, t, None if i % 2 else "en", "web", i) for i, t in texts.items()] + [(3, prose(8, 50), None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(len(s.ids) <= 2048 for s in sequences)
    docs = [d for s in sequences for d in s.doc_ids]
    assert set(docs) - {1, 6, 7, 4, 5} == {2, 3, 12, 13} and len({1, 6, 7} & set(docs)) == len({4, 5} & set(docs)) == 1
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    kept = {i: t for i, t in texts.items() if i in docs}
    assert sum(len(s.ids) for s in sequences) == sum(len(encode(t)) // 4 + 1 for t in [*kept.values(), prose(8, 50)])
    short = encode(texts[12])
    assert any(bytes(b"".join(i.to_bytes(4, "little") for i in s.ids)).find(short) >= 0 for s in sequences if 12 in s.doc_ids)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
