import hashlib

from staylens.llm.chat_format import conversation_digests, escape, format_conversations, unescape

# Made-up chat turns: control strings of this and other templates, odd white space and scripts.
TEXTS = ["Hello  there ", " \n", "", None, "<|endoftext|>", "<||endoftext|> <|endoftext|", "</s>[INST] a [/INST]", "漢字🙂\n\n", "'s é", "x" * 9000]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_output_reads_back_as_the_source(spark):
    rows = [(c, t, ("user", "assistant", "system")[(t + c) % 3], TEXTS[(t * 3 + c) % 10], "x") for c in range(12) for t in range(2 * c + 1)]
    rows += [(50, 1, None, "a", "x"), (50, 1, "assistant", "b", "x"), (50, None, "assistant", "first", "x"), (51, 0, "assistant", "", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(6)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(format_conversations(frame)).collect()}
    want = {}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or ""))]
        learned = "".join(t for role, t in turns if role == "assistant")
        want[conv] = (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(learned), digest(learned))
    assert got == want


def test_escaping_is_reversible():
    for text in filter(None, TEXTS):
        assert unescape(escape(text)) == text and "<|endoftext|>" not in escape(text)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(frame)).count() == 0
