"""Documents packed into training sequences by minimum bin slack.

Each sequence takes the longest piece left and fills the rest with the combination of other
pieces that leaves the least room, found by subset sums over the lengths still available: one
bit per reachable fill. The combination is then removed and the next sequence begins.

Only lengths matter to this choice and there are at most ``capacity`` of them, so it runs on
the counts per length. A combination is used again for as long as the counts allow, so the
plan has a few thousand combinations at most, for any number of documents. Pieces then find
their places in parallel from their rank among pieces of equal length.

Rules: a document's token ids are those that the vocabulary's tokenizer file gives for its text,
followed by one separator id. A string that the file lists as an added token, such as an
end-of-text mark, so becomes that token. NULL counts as the empty text, which is one separator.
Only documents longer than a sequence are cut; all their pieces but the first are full.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.batches import cut
from staylens.session import write_stage

SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_CACHED_WORDS = 100_000
_NUMBERED_TOGETHER = 1_000_000
# The published split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r"\s\s")


class _Encoder(dict):
    """Token ids, as little-endian 32-bit bytes, of a text's space-separated parts.

    The split pattern never joins characters across a single space, except that the space
    belongs to the word after it. So parts can be encoded one by one, and frequent ones are
    remembered, which is several times faster than encoding whole texts. Texts with runs of
    white space are encoded whole, and texts that hold an added token by the tokenizer file.
    """

    def __init__(self, ranks_path: str, tokenizer_path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        with open(tokenizer_path, encoding="utf-8") as file:
            added = [re.escape(token["content"]) for token in json.load(file)["added_tokens"]]
        self.added = re.compile("|".join(added)) if added else None
        self.tokenizer = Tokenizer.from_file(tokenizer_path) if added else None

    def raw(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.raw(" " + part)
        if len(self) < _CACHED_WORDS:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.added and self.added.search(text):
            return np.array(self.tokenizer.encode(text).ids, "<u4").tobytes()
        if _SPACE_RUN.search(text):
            return self.raw(text)
        first, *rest = text.split(" ")
        return self.raw(first) + b"".join(map(self.__getitem__, rest))


_ENCODERS: dict[str, _Encoder] = {}


def encoder(ranks_path: str) -> _Encoder:
    """The encoder of this process; Python workers keep it from task to task."""
    if ranks_path not in _ENCODERS:
        _ENCODERS[ranks_path] = _Encoder(ranks_path, os.path.splitext(ranks_path)[0] + ".json")
    return _ENCODERS[ranks_path]


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than full."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def _packed_ids(ids: bytes) -> bytes:
    """Two bytes per id where all ids of a piece fit, else four as given."""
    values = np.frombuffer(ids, "<u4")
    return values.astype("<u2").tobytes() if values.max() < 1 << 16 else ids


def _join_ids(batches):
    """Each sequence's packed parts as one list of token ids."""
    for batch in batches:
        sequences = [[np.frombuffer(p["ids"], f"<u{len(p['ids']) // p['length']}") for p in parts] for parts in batch.column("parts").to_pylist()]
        ids = pa.array([np.concatenate(parts).astype(np.int32) for parts in sequences], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), ids, batch.column("doc_ids")], names=["sequence_id", "ids", "doc_ids"])


def tokenised_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    ranks_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and the packed token ids on request.

    ``ranks_path`` is the vocabulary's rank file, by default the byte-level one in the folder
    that TOKENIZER_DIR names. The tokenizer file lies beside it, with the ending ``.json``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches):
        encode = encoder(path).encode
        for batch in cut(batches, "text"):
            rows, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encode(text or "") + separator
                for k, (start, length) in enumerate(piece_bounds(len(tokens) // 4, capacity)):
                    part = tokens[4 * start : 4 * (start + length)]
                    rows.append((doc, k, start, length, zlib.crc32(part)))
                    if with_ids:
                        ids.append(_packed_ids(part))
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, PIECES + (", ids binary" if with_ids else ""))


def fullest_fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The available lengths, with multiplicity, whose sum comes closest to ``room``.

    Long lengths are tried first and the search ends when the room can be filled completely,
    so short pieces are left for later sequences.
    """
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= (reach << (length * copies)) & within
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    at, chosen = reach.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> at & 1:
            at -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = 2048) -> list[tuple[dict[int, int], int]]:
    """(combination of lengths, number of sequences that use it), until every piece is placed."""
    counts, plan = {n: c for n, c in counts.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest_fill(capacity - longest, counts)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in chosen.items())
        plan.append((chosen, times))
        for n, k in chosen.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By length: (first rank, pieces per sequence, first sequence, offset) in rank order."""
    places, used, sequence = {}, {}, 0
    for chosen, times in plan:
        offset = 0
        for length, per in sorted(chosen.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), per, sequence, offset))
            used[length] = used.get(length, 0) + per * times
            offset += per * length
        sequence += times
    return places


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of equal length from 0, without bringing a frequent length into one task."""
    groups = pieces.count() // _NUMBERED_TOGETHER + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = write_stage(salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("size")), "length-counts")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "salt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (
        salted.withColumn("number", F.row_number().over(own))
        .join(offsets, ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("number") - 1)
        .drop("salt", "number", "before")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to every piece; the places of a sequence have no gaps from 0.

    ``pieces`` has doc_id, piece, start, length and ids_crc32 and is read several times, so it
    should be a stored table. Other columns are kept.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = {n: (rows, [r[0] for r in rows]) for n, rows in _places(plan_sequences(counts, capacity)).items()}

    def run(batches):
        for batch in batches:
            sequences, offsets = [], []
            for length, rank in zip(batch.column("length").to_pylist(), batch.column("rank").to_pylist()):
                rows, starts = places[length]
                start, per, sequence, offset = rows[bisect_right(starts, rank) - 1]
                sequences.append(sequence + (rank - start) // per)
                offsets.append(offset + (rank - start) % per * length)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    kept = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    ranked = _rank_by_length(pieces).select(*pieces.columns, "rank")
    return ranked.mapInArrow(run, f"{kept}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    ranks_path: str | None = None,
) -> DataFrame:
    """Tokenise whole documents once and pack them; one row per piece."""
    pieces = write_stage(tokenised_pieces(docs, id_col, text_col, capacity, ranks_path), "pieces")
    return pack_pieces(pieces, capacity)


def packed_sequences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    ranks_path: str | None = None,
) -> DataFrame:
    """Whole documents as training sequences, one row each: sequence_id, ids, doc_ids.

    ``ids`` are the token ids and ``doc_ids`` the documents they come from, in order. Pieces find their
    places without their ids, which are fetched once by the number of their stored row.
    """
    pieces = tokenised_pieces(docs, id_col, text_col, capacity, ranks_path, with_ids=True)
    pieces = write_stage(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.drop("ids"), capacity).select("row", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("parts")
    ordered = places.join(pieces.select("row", "doc_id", "length", "ids"), "row").groupBy("sequence_id").agg(parts)
    return ordered.select("sequence_id", "parts", F.col("parts.doc_id").alias("doc_ids")).mapInArrow(
        _join_ids, "sequence_id long, ids array<int>, doc_ids array<long>"
    )
