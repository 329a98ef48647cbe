"""Repeated passages removed from texts, found by hashes of fixed windows of words.

Every run of ``WINDOW`` words that also starts earlier, in a document with a smaller id or
further up in the same one, is a repeat, and each word that a repeat covers is removed. Repeats
are judged on the texts as they came.

Only repeats of one length are looked for, so windows are compared by a hash of all their words
and no suffix tree is needed. A suffix below stands for the window at its start:

1. Suffixes that can't repeat are left out. Of the eight-word runs in each window the one with
   the smallest hash stands for it, and a window can only repeat if that run occurs twice.
2. The other suffixes are dealt out by the leading bits of their hash. Frequent prefixes are made
   longer and rare ones are taken together, by counts over all texts, until each group fits a task's
   memory.
3. Each group sorts its hashes, 96 bits that depend on every word of a window. So windows that begin
   alike and go on differently are spread over all groups. Of equal suffixes all but the first are repeats.

Each task sends only the first of its equal suffixes, so a passage that a large share of all
documents contains costs its group one entry per task.

Rules: words are separated by ASCII white space and compared unchanged. NULL has no words. Rows
that repeat an id are each cut on their own: a run is a repeat when it also starts under a smaller
id, or nearer to the beginning of a text with the same id. So identical rows don't empty each
other. Texts without an id are returned whole.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage

WINDOW = 20
_GRAM = 8
_CACHED_WORDS = 400_000
_CHUNK_BYTES = 16 << 20
_GROUP_BYTES = 64 << 20
_GROUP_SUFFIXES = 2_000_000
_PREFIX_BITS = 12
_COMPARE, _KNOWN, _COUNTS = 0, 1, 2
_BLOBS = "kind int, part int, docs binary, texts binary, high binary, low binary, starts binary"
_TYPES = {"docs": np.int64, "texts": np.uint32, "high": np.uint64, "low": np.uint32, "starts": np.int32}
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


_HASH_OF = _WordHashes()


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def run_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the four-word and the eight-word runs at each word."""
    one = np.fromiter(map(_HASH_OF.__getitem__, words), np.uint64, len(words))
    two = _join(one[:-1], one[1:])
    four = _join(two[:-2], two[2:])
    return four, _join(four[:-4], four[4:])


def window_grams(eight: np.ndarray) -> np.ndarray:
    """The smallest eight-word hash within each window."""
    n = len(eight) - (WINDOW - _GRAM)
    smallest = eight[:n].copy()
    for k in range(1, WINDOW - _GRAM + 1):
        np.minimum(smallest, eight[k : k + n], out=smallest)
    return smallest


def window_hashes(four: np.ndarray, eight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """96 bits for each window, in two numbers that both depend on every word of it."""
    n = len(eight) - (WINDOW - _GRAM)
    high = _join(_join(eight[:n], eight[8 : 8 + n]), four[16 : 16 + n])
    low = np.zeros(n, np.uint64)
    for k in range(0, WINDOW, 4):
        low = (low ^ four[k : k + n]) * np.uint64(0xFF51AFD7ED558CCD)
    return high, (low >> np.uint64(32)).astype(np.uint32)


def text_number(text: bytes) -> int:
    """Tells the texts apart that share an id."""
    return xxhash.xxh32_intdigest(text)


def _texts(batches):
    """Rows with at least one whole window, in chunks of bounded size: id, text number, run hashes, other columns."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            words = (row[1] or b"").split()
            if len(words) >= WINDOW and row[0] is not None:
                rows.append((row[0], text_number(row[1]), *run_hashes(words), *row[2:]))
                size += len(row[1])
            if size >= _CHUNK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _blobs(kind: int, part: np.ndarray, **columns: np.ndarray):
    """One row per group, with the group's values packed."""
    order = np.argsort(part, kind="stable")
    groups, first = np.unique(part[order], return_index=True)
    data = {"kind": pa.array([kind] * len(groups), pa.int32()), "part": pa.array(groups, pa.int32())}
    for name, dtype in _TYPES.items():
        pieces = np.split(columns[name][order].astype(dtype), first[1:]) if name in columns else [b""] * len(groups)
        data[name] = pa.array([bytes(p) if isinstance(p, bytes) else p.tobytes() for p in pieces[: len(groups)]], pa.binary())
    return pa.RecordBatch.from_pydict(data)


def _unpack(table: pa.Table, kind: int, *names: str) -> list[np.ndarray]:
    """The packed values of one kind, joined."""
    rows = table.filter(pc.equal(table.column("kind"), kind))
    return [np.frombuffer(b"".join(rows.column(n).to_pylist()), _TYPES[n]) for n in names]


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by ``keys``, the most significant first, and where a new value of all but the last two begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys[:-2]])
    return order, new


def _split_repeats(high, low, docs, starts, texts) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes that start first among equal ones, and of those that repeat them.

    Rows that are the same in every respect are returned once.
    """
    order = np.lexsort((texts, starts, docs, low, high))
    if not len(order):
        return order, order
    other_window, other_place, other_text = (
        np.concatenate([[True], np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])])
        for keys in ((high, low), (docs, starts), (texts,))
    )
    first = order[np.flatnonzero(other_window)[np.cumsum(other_window) - 1]]
    repeats = (docs[order] != docs[first]) | (starts[order] != starts[first])
    once = other_window | other_place | other_text
    return order[once & ~repeats], order[once & repeats]


def _gram_sender(parts: int):
    """Send each text's window grams to be counted, and count suffixes by prefix."""

    def run(batches):
        counts = np.zeros(1 << _PREFIX_BITS, np.int64)
        for rows in _texts(batches):
            docs, grams, repeated = [], [], []
            for doc, _, four, eight in rows:
                counts += np.bincount(window_hashes(four, eight)[0] >> np.uint64(64 - _PREFIX_BITS), minlength=len(counts))
                own, ordered = np.unique(window_grams(eight)), np.sort(eight)
                docs.append(np.full(len(own), doc))
                grams.append(own)
                repeated.append(np.searchsorted(ordered, own, "right") - np.searchsorted(ordered, own) > 1)
            docs, grams, repeated = map(np.concatenate, (docs, grams, repeated))
            order, new = _firsts(grams, docs, docs)
            docs, grams, repeated = docs[order], grams[order], repeated[order]
            run_of = np.cumsum(new) - 1
            known = repeated | (np.bincount(run_of)[run_of] > 1)
            yield _blobs(_COMPARE, (grams[new] % np.uint64(parts)).astype(np.int64), docs=docs[new], high=grams[new])
            if known.any():
                yield _blobs(_KNOWN, docs[known] % parts, docs=docs[known], high=grams[known])
        used = np.flatnonzero(counts)
        yield _blobs(_COUNTS, used % parts, docs=used, high=counts[used])

    return run


def _repeated_grams(table: pa.Table) -> pa.Table:
    docs, grams = _unpack(table, _COMPARE, "docs", "high")
    _, back, times = np.unique(grams, return_inverse=True, return_counts=True)
    more_docs, more_grams = _unpack(table, _KNOWN, "docs", "high")
    prefixes, counts = _unpack(table, _COUNTS, "docs", "high")
    twice = times[back] > 1 if len(grams) else np.zeros(0, bool)
    return pa.table(
        {
            "doc_id": np.concatenate([docs[twice], more_docs, prefixes]),
            "gram": np.concatenate([grams[twice], more_grams, counts]).view(np.int64),
            "is_count": np.arange(twice.sum() + len(more_docs) + len(prefixes)) >= twice.sum() + len(more_docs),
        }
    )


class PrefixGroups:
    """Numbers the groups of suffixes: each has a variable-length prefix or several short ones."""

    def __init__(self, counts: dict[int, int], limit: int = _GROUP_SUFFIXES):
        self.first = np.zeros(1 << _PREFIX_BITS, np.int64)
        self.more_bits = np.zeros(1 << _PREFIX_BITS, np.uint64)
        group, filled = 0, 0
        for prefix in range(1 << _PREFIX_BITS):
            count = counts.get(prefix, 0)
            if filled and filled + count > limit:
                group, filled = group + 1, 0
            self.first[prefix] = group
            if count > limit:
                self.more_bits[prefix] = bits = int(-(-count // limit) - 1).bit_length()
                group, filled = group + (1 << bits), 0
            else:
                filled += count
        self.number = group + 1

    def of(self, high: np.ndarray) -> np.ndarray:
        """The group of each suffix: longer prefixes read on in the lower half."""
        prefix = (high >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)
        second = high & np.uint64(0xFFFFFFFF)
        return self.first[prefix] + (second >> (np.uint64(32) - self.more_bits[prefix])).astype(np.int64)


def _suffix_sender(groups: PrefixGroups):
    """Send the first of equal suffixes to its group; the others are known repeats."""

    def run(batches):
        for rows in _texts(batches):
            columns = []
            for doc, text, four, eight, grams in rows:
                wanted = np.sort(np.array(grams, np.int64).view(np.uint64))
                own = window_grams(eight)
                starts = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
                high, low = window_hashes(four, eight)
                numbers = np.full(len(starts), text, np.uint32)
                columns.append((high[starts], low[starts], np.full(len(starts), doc), starts, numbers))
            high, low, docs, starts, texts = map(np.concatenate, zip(*columns))
            sent, known = map(np.sort, _split_repeats(high, low, docs, starts, texts))
            for kind, rest in ((_COMPARE, sent), (_KNOWN, known)):
                if len(rest):
                    part = groups.of(high[rest]) if kind == _COMPARE else docs[rest] % groups.number
                    edges = {"high": high[rest], "low": low[rest]} if kind == _COMPARE else {}
                    yield _blobs(kind, part, docs=docs[rest], starts=starts[rest], texts=texts[rest], **edges)

    return run


def _window_comparer(parts: int):
    """Compare the suffixes of one group; of equal ones all but the first are repeats."""

    def deep_nodes(table: pa.Table) -> pa.Table:
        own = ("docs", "starts", "texts")
        suffixes = _unpack(table, _COMPARE, "high", "low", *own)
        _, repeats = _split_repeats(*suffixes)
        found = {
            name: np.concatenate([values[repeats], known])
            for name, values, known in zip(own, suffixes[2:], _unpack(table, _KNOWN, *own))
        }
        return pa.Table.from_batches([_blobs(_KNOWN, found["docs"] % parts, **found)])

    return deep_nodes


def _by_document(table: pa.Table) -> pa.Table:
    """One row per id with the starts of its repeats and the texts that they lie in."""
    docs, starts, texts = _unpack(table, _KNOWN, "docs", "starts", "texts")
    order = np.argsort(docs, kind="stable")
    found, first = np.unique(docs[order], return_index=True)
    packed = {
        name: pa.array([p.tobytes() for p in np.split(values[order], first[1:])[: len(found)]], pa.binary())
        for name, values in (("starts", starts), ("texts", texts))
    }
    return pa.table({"doc_id": pa.array(found, pa.int64()), **packed})


def _cut(batches):
    """Remove the covered words of each text."""
    for batch in batches:
        rows = []
        for doc, text, packed, numbers in zip(*(c.to_pylist() for c in batch.columns)):
            words, removed = (text or b"").split(), 0
            if packed:
                own = np.frombuffer(numbers, np.uint32) == text_number(text or b"")
                starts = np.unique(np.frombuffer(packed, np.int32)[own])
                change = np.zeros(len(words) + 1, np.int32)
                change[starts] += 1
                change[starts + WINDOW] -= 1
                kept = np.cumsum(change[:-1]) == 0
                removed = len(words) - int(kept.sum())
                kept_words = list(compress(words, kept.tolist()))
            else:
                kept_words = words
            rows.append((doc, len(words), removed, hashlib.sha256(b" ".join(kept_words)).hexdigest(), b" ".join(kept_words)))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) if c else pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _without_text(batches):
    for batch in _cut(batches):
        yield batch.select(["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False, group_suffixes: int = _GROUP_SUFFIXES
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, and kept_text on request.

    The kept words are joined by one space.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // _GROUP_BYTES)
    found = write_stage(
        texts.mapInArrow(_gram_sender(parts), _BLOBS)
        .groupBy("part")
        .applyInArrow(_repeated_grams, "doc_id long, gram long, is_count boolean"),
        "repeated-grams",
    )
    counts = found.where("is_count").groupBy("doc_id").agg(F.sum("gram").alias("suffixes")).collect()
    groups = PrefixGroups({r["doc_id"]: r["suffixes"] for r in counts}, group_suffixes)
    grams = found.where("NOT is_count").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    # Both joins below read the same shuffle of the texts.
    by_doc = texts.repartition("doc_id")
    repeats = (
        by_doc.join(grams, "doc_id")
        .mapInArrow(_suffix_sender(groups), _BLOBS)
        .groupBy("part")
        .applyInArrow(_window_comparer(parts), _BLOBS)
        .groupBy("part")
        .applyInArrow(_by_document, "doc_id long, starts binary, texts binary")
    )
    marked = by_doc.join(repeats, "doc_id", "left")
    return marked.mapInArrow(_cut, RESULT + ", kept_text string") if with_text else marked.mapInArrow(_without_text, RESULT)
