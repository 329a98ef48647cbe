"""Benchmark passages in training texts, found by spaced-seed hashing.

Texts are compared as lower-cased words. A seed is a fixed mask over a short run of words: its
hash reads some positions and ignores the others, so a passage still hits when a word at an
ignored position was changed. Four masks with different gaps are used together; no three changed
words inside a passage of 15 words or more escape all of them. Hashes of the benchmark meet the hashes of every document position, and each hit is then verified: the
benchmark item is laid over the document at the hit's alignment, and the overlap counts when
the best stretch holds at least ``min_words`` words of which ``min_share`` are equal.

Benchmark items are joined in blocks of a fixed number of seed hashes. One block is sent to
all tasks and the documents are scanned once per block, so memory stays bounded however large
the benchmark grows; typical benchmarks fit one block.

Rules: NULL and empty texts match nothing. An item shorter than ``min_words`` words, but at
least as long as a seed, must be found whole; shorter items are never reported, because runs
of a few words occur in clean texts. Items with equal texts are each reported.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import cut

# Word positions that each seed reads, within a span of eight words.
SEEDS = ((0, 1, 2, 4, 7), (0, 1, 3, 5, 7), (0, 2, 5, 6, 7), (0, 1, 5, 6, 7))
SPAN = 8
_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
RESULT = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def seed_hashes(ids: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Hash of each position's masked run of word numbers."""
    n = len(ids) - SPAN + 1
    out = np.zeros(max(n, 0), np.uint64)
    for p in seed:
        out = (out ^ ids[p : p + len(out)]) * _STEP
        out ^= out >> np.uint64(29)
    return out


def best_stretch(equal: np.ndarray, min_words: int, min_share: float) -> tuple[int, int, int] | None:
    """(start, words, equal words) of the stretch that is longest while ``min_share`` of it is equal.

    The stretch starts and ends on equal words. None when it is shorter than ``min_words``.
    """
    score = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - min_share, -min_share))]).round(9)
    # The earliest start on an equal word whose running score is not above the score at the end.
    lowest = np.minimum.accumulate(np.where(equal, score[:-1], np.inf))
    starts = np.searchsorted(-lowest, -score[1:], side="left")
    lengths = np.where(equal, np.arange(1, len(score)) - starts, 0)
    if not lengths.any():
        return None
    end = int(np.argmax(lengths))
    start, words = int(starts[end]), int(lengths[end])
    return (start, words, int(equal[start : end + 1].sum())) if words >= min_words else None


class SeedIndex:
    """Word numbers and sorted seed hashes of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        vocabulary: dict[str, int] = {}
        self.items = [
            (item, np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.uint64))
            for item, words in items
        ]
        self.vocabulary = vocabulary
        self.tables = []
        for seed in SEEDS:
            hashes = [seed_hashes(ids, seed) for _, ids in self.items]
            flat = np.concatenate([*hashes, np.empty(0, np.uint64)])
            item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            at = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)])
            order = np.argsort(flat, kind="stable")
            self.tables.append((flat[order], item[order], at[order]))

    def overlaps(self, text: str | None, min_words: int, min_share: float):
        """Verified overlaps of one document, the longest of each item."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        known = ids > 0
        alignments = set()
        if len(ids) >= SPAN:
            for seed, (hashes, item, at) in zip(SEEDS, self.tables):
                n = len(ids) - SPAN + 1
                all_known = np.logical_and.reduce([known[p : p + n] for p in seed])
                places = np.flatnonzero(all_known)
                if not len(places) or not len(hashes):
                    continue
                wanted = seed_hashes(ids, seed)[places]
                low, high = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, side="right")
                for place, a, b in zip(places[high > low], low[high > low], high[high > low]):
                    alignments.update((int(item[k]), int(place - at[k])) for k in range(a, b))
        best: dict[int, tuple] = {}
        for number, shift in alignments:
            item_id, item_ids = self.items[number]
            start, end = max(shift, 0), min(shift + len(item_ids), len(ids))
            equal = ids[start:end] == item_ids[start - shift : end - shift]
            found = best_stretch(equal, min(min_words, len(item_ids)), min_share)
            if found:
                row = (found[1], found[2], -(start + found[0]), start + found[0] - shift)
                best[number] = max(best.get(number, row), row)
        for number, (length, n_equal, doc_word, item_word) in sorted(best.items()):
            yield self.items[number][0], -doc_word, item_word, length, n_equal


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int):
    """Benchmark items in blocks of about ``block_words`` words, read one after another."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).toLocalIterator():
        words = words_of(row[1])
        if len(words) >= SPAN:
            block.append((row[0], words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    min_words: int = 13,
    min_share: float = 0.8,
    block_words: int = 2_000_000,
) -> DataFrame:
    """One row per document and benchmark item that overlap.

    doc_word and item_word say where the overlap starts, in words; n_words how long it is and
    n_equal how many of its words are equal.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def scan(shared):
        def run(batches):
            index = shared.value
            for batch in batches:
                rows = [
                    (doc, *overlap)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for overlap in index.overlaps(text, min_words, min_share)
                ]
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"],
                )

        return texts.mapInArrow(run, RESULT)

    found = [
        scan(spark.sparkContext.broadcast(SeedIndex(block)))
        for block in _item_blocks(benchmark, item_col, text_col, block_words)
    ]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], RESULT)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    min_words: int = 13,
    min_share: float = 0.8,
    block_words: int = 2_000_000,
) -> DataFrame:
    """``docs`` without the rows that overlap a benchmark item; all columns are returned.

    Each row is judged where it lies, so rows that share an id don't affect each other. What one
    block of items leaves is passed on to the next.
    """
    place = docs.columns.index(text_col)

    def without(shared):
        def run(batches):
            overlaps = shared.value.overlaps
            for batch in cut(batches, place):
                clean = [next(overlaps(t, min_words, min_share), None) is None for t in batch.column(place).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for block in _item_blocks(benchmark, item_col, text_col, block_words):
        docs = docs.mapInArrow(without(docs.sparkSession.sparkContext.broadcast(SeedIndex(block))), docs.schema)
    return docs
