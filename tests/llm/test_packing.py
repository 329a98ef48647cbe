import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from staylens.llm.packing import fullest_fill, pack_documents, packed_sequences, plan_sequences

# Made-up texts that exercise white space, scripts and marker-like strings.
ODD = [None, "", " ", "  a  b ", "a\n\nb", "a \n b\n", "it's  we'll\tgo", "ÀÉ ñ 漢字 🙂 x", "12 345,6 --- !!", " a  b", "a" * 5000]
ODD += ["<|endoftext|>", "one  text <|endoftext|> another\n<|endoftext|><|endoftext|>", "<|endoftext |> <|endoftext"]


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "").ids + [0]


def test_pieces_fill_sequences_without_gaps(spark, prose):
    rows = [(i, t, "x") for i, t in enumerate(ODD + [prose(s, 40 * s + 1) for s in range(60)] + ["same words"] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack_documents(docs, capacity=512).collect()
    by_doc, sequences = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, _ in rows:
        ids, at = token_ids(text), 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == 512 or k == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(r.length for r in packed) / 512 * 1.005 + 1


def test_fullest_fill_matches_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(9)]
        room = rng.randint(1, 80)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        counts = {n: lengths.count(n) for n in lengths}
        chosen = fullest_fill(room, counts)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_places_every_piece_and_stays_short():
    rng = random.Random(3)
    counts = {n: rng.randint(1, 10**9) for n in range(1, 2049)}
    plan = plan_sequences(counts)
    placed = {}
    for chosen, times in plan:
        assert sum(n * k for n, k in chosen.items()) <= 2048
        for n, k in chosen.items():
            placed[n] = placed.get(n, 0) + k * times
    assert placed == counts and len(plan) < 2 * 2048
    assert sum(times for _, times in plan) < sum(n * c for n, c in counts.items()) / 2048 * 1.01


def test_sequences_hold_the_ids_in_place(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 30 + i)) for i in range(20)], "doc_id long, text string")
    sequences = packed_sequences(docs, capacity=256).collect()
    got = sorted(x for r in sequences for x in r.ids)
    assert got == sorted(x for i in range(20) for x in token_ids(prose(i, 30 + i)))
    assert all(len(r.ids) <= 256 for r in sequences)
    whole = next(r for r in sequences if len(set(r.doc_ids)) > 1)
    assert whole.ids[: len(token_ids(prose(whole.doc_ids[0], 30 + whole.doc_ids[0])))] == token_ids(prose(whole.doc_ids[0], 30 + whole.doc_ids[0]))


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
