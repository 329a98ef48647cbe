import os

import pytest

from staylens.llm.token_counts import count_tokens, segments

# Made-up texts; control strings inside them are ordinary text.
TEXTS = [
    None, "", " ", "  ", "word", "two words", "  leading", "trailing  ", "a  b   c", "tab\tand\nline\r\n", "</s> <s> <unk>",
    "▁ x ▁y", "x▁ y", "éè 中文　字 \U0001f600", "\0 zero", "nospace" * 3000, " " * 5000, "a b " * 4000,
]


def test_counts_equal_whole_text_encoding(spark, prose):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*TEXTS, *(prose(seed, 3000) for seed in range(5))]
    rows = [(i % 20, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, segment_chars=7, batch_bytes=300, limit=50).collect()
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t, _ in rows]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_segments_keep_the_text(text):
    assert " ".join(segments(text, 3)) == text
