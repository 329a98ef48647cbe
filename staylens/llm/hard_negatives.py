"""Hard negatives for contrastive training, found with an inverted multi-index.

An anchor's positives are the rows of its own label that are most similar to it. A positive's hard
negatives are the rows of other labels that come close to it in similarity without exceeding it:
their scores lie in a window below the positive's score.

Vectors are cut into two halves, and each half has its own small codebook. A row belongs to the
cell of its two nearest codewords. No row of a cell can score higher than the sum of two half-score
bounds, each made of the codeword's score and the radius around it. An anchor visits cells by
that bound, highest first, which a heap over the two sorted codebooks yields one by one. A
search has two steps: the first cells give every window a provisional fifth best score, and then only
the cells whose bound reaches it can still hold better rows. Once those are visited, the windows
are certified, so results are exact however well or badly the codebooks fit.

The work is spread as pairs of blocks: anchors of similar cells form packs, the rows of a cell
form blocks, and a pack is joined with the blocks of the cells it visits. Large cells are dealt
into parts, so no task depends on the size of a cell. Only the best rows leave a task.

Scores are inner products of integers, floor(``scale`` * component). Codebooks are learned from at most
``sample`` vectors, those whose ids hash lowest; everything else covers all rows.

Rules: rows with a NULL label or vector, or with a NULL, NaN or infinite component take no part, nor do
those with a component of 2**20 or more, whose scores could exceed 64 bits. Shorter vectors are filled
up with zeros. Ties go to the smaller id. Rows that repeat an id all take part, but none is a
partner of an anchor with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import write_stage

PARTNERS = 5
_LIMIT = 1 << 20
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_BLOCK = "ids binary, labels binary, vectors binary"
_FOUND = "pack long, slot int, window int, anchor_id long, id long, score long"


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> tuple[DataFrame, int]:
    """(id, label, vector) of the rows that take part, and the even length of all vectors."""
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < _LIMIT, F.lit(False)))
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), parts.alias("vector"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    width = max(known.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    width += width % 2
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    return known.select("id", "label", filled.alias("vector")), width


def _centres(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of a sample; the first ones are spread evenly over the sample."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)[0]
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def _halves(vectors: np.ndarray) -> np.ndarray:
    """The two halves of every vector: (2, rows, half the width)."""
    return np.stack(np.split(vectors.astype(np.float64), 2, axis=1))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


class MultiIndex:
    """Codebooks of both halves, the radius of every codeword and the rows of every cell."""

    def __init__(self, books: list[np.ndarray]):
        self.books = books
        self.radii = [np.zeros(len(book)) for book in books]
        self.rows: dict[int, int] = {}

    def cell(self, first: int, second: int) -> int:
        return int(first) * len(self.books[1]) + int(second)

    def bounds(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest score that a row of each codeword can reach."""
        result = []
        for half, book, radii in zip(_halves(vectors), self.books, self.radii):
            reach = np.linalg.norm(half, axis=1, keepdims=True)
            # A little more than needed, against rounding.
            result.append(half @ book.T + reach * radii * (1 + 1e-9) + 1e-3)
        return result

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) of one anchor, highest bound first, from its bounds of both halves."""
        a, b = np.argsort(-first), np.argsort(-second)
        first, second = first[a].tolist(), second[b].tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            yield -bound, self.cell(a[i], b[j])
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def _coded(vectors: DataFrame, width: int, books: list[np.ndarray]) -> DataFrame:
    """Add the numbers of both codewords and the distances to them."""

    def run(batches):
        for batch in batches:
            (a, gap_a), (b, gap_b) = (_nearest(h, book) for h, book in zip(_halves(_matrix(batch.column(2), width)), books))
            found = [pa.array(x) for x in (a.astype(np.int32), b.astype(np.int32), gap_a, gap_b)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "a", "b", "gap_a", "gap_b"])

    return vectors.mapInArrow(run, "id long, label long, vector array<int>, a int, b int, gap_a double, gap_b double")


def _packed(rows: DataFrame, keys: list[str], rows_together: int) -> DataFrame:
    """Consecutive rows with equal keys as one row: the keys, then ids, labels and vectors."""

    def run(batches):
        for batch in batches:
            own = np.stack([batch.column(k).to_numpy() for k in keys]) if keys else np.zeros((1, len(batch)))
            borders = [0, *(np.flatnonzero((own[:, 1:] != own[:, :-1]).any(0)) + 1), len(batch)]
            for start, end in zip(borders, borders[1:]):
                for at in range(start, end, rows_together):
                    part = batch.slice(at, min(rows_together, end - at))
                    data = [part.column("id").to_numpy(), part.column("label").to_numpy(), part.column("vector").flatten().to_numpy()]
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(k).slice(0, 1) for k in keys), *(pa.array([d.tobytes()]) for d in data)],
                        names=[*keys, "ids", "labels", "vectors"],
                    )

    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"{k} {types[k]}" for k in keys), _BLOCK]))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, in the fastest type that holds every sum exactly."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    largest = np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max())
    for kind, digits in ((np.float32, 23), (np.float64, 52)):
        if largest < 1 << digits:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return a @ b.T


def _window_limits(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of every anchor's windows; without any, one window for all scores."""
    count = len(row["anchor_ids"]) // 8
    if row["lows"] is None:
        return np.full((count, 1), _LOWEST), np.full((count, 1), _HIGHEST)
    return tuple(np.frombuffer(row[c], "<i8").reshape(count, -1) for c in ("lows", "highs"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row at a time, because each holds a whole pack or block."""
    for k in range(len(batch)):
        yield {name: batch.column(name)[k].as_py() for name in batch.schema.names}


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the best ``PARTNERS`` rows of every group."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < PARTNERS]


def _compare(width: int, same_label: bool):
    """Scores packs of anchors against blocks of rows and keeps the best rows of every window."""

    def candidates(row, ids, labels, vectors, lows, highs):
        other, other_labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
        scores = exact_products(vectors, np.frombuffer(row["vectors"], "<i4").reshape(-1, width))
        open_to = ((labels[:, None] == other_labels) == same_label) & (ids[:, None] != other)
        for window in range(lows.shape[1]):
            inside = open_to & (scores >= lows[:, window, None]) & (scores <= highs[:, window, None])
            slot, place = np.nonzero(inside)
            if len(slot):
                yield np.stack([slot * PARTNERS + window, scores[slot, place], other[place]])

    def closed(pack, ids, best):
        group, score, found = best
        arrays = [np.full(len(group), pack), (group // PARTNERS).astype(np.int32), (group % PARTNERS).astype(np.int32), ids[group // PARTNERS], found, score]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["pack", "slot", "window", "anchor_id", "id", "score"])

    def run(batches):
        pack, best = None, None
        for batch in batches:
            for row in _rows(batch):
                if row["pack"] != pack:
                    if pack is not None:
                        yield closed(pack, ids, best)
                    pack, best = row["pack"], np.empty((3, 0), np.int64)
                    ids, labels = (np.frombuffer(row[c], "<i8") for c in ("anchor_ids", "anchor_labels"))
                    vectors = np.frombuffer(row["anchor_vectors"], "<i4").reshape(-1, width)
                    lows, highs = _window_limits(row)
                for more in candidates(row, ids, labels, vectors, lows, highs):
                    best = np.concatenate([best, more], axis=1)
                    best = best[:, _best(*best)]
        if pack is not None:
            yield closed(pack, ids, best)

    return run


def _plan_visits(index, width: int, first_rows: int | None):
    """Adds the cells that a pack visits: those of every anchor's certified or first part of the heap.

    With ``first_rows`` an anchor stops after cells with that many rows; without, only when no
    further cell can reach any of its windows. Cells in ``seen`` are left out.
    """

    def run(batches):
        for batch in batches:
            for k, row in enumerate(_rows(batch)):
                vectors = np.frombuffer(row["anchor_vectors"], "<i4").reshape(-1, width)
                lows, highs = _window_limits(row)
                needed = np.where(lows <= highs, lows, _HIGHEST).min(1, initial=_HIGHEST)
                chosen = set()
                for first, second, low in zip(*index.value.bounds(vectors), needed):
                    rows = 0
                    for bound, cell in index.value.cells(first, second):
                        if bound < low or first_rows and rows >= first_rows:
                            break
                        if cell in index.value.rows:
                            rows += index.value.rows[cell]
                            chosen.add(cell)
                cells = sorted(chosen.difference(row["seen"]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(k, 1).columns, pa.array([cells], pa.list_(pa.int32()))], names=[*batch.schema.names, "cells"]
                )

    return run


def _ranked(found: DataFrame) -> DataFrame:
    """The best rows of every window with their rank from 1."""
    own = Window.partitionBy("pack", "slot", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= PARTNERS)


def _with_windows(packs: DataFrame, found: DataFrame, update) -> DataFrame:
    """Packs with new ``lows`` and ``highs``, made by ``update`` from their old ones and what was found."""
    columns = ["slot", "window", "rank", "score"]
    per_pack = found.groupBy("pack").agg(F.collect_list(F.struct(*columns)).alias("found"))
    names = packs.columns
    joined = packs.join(per_pack, "pack", "left").select(*names, *[F.coalesce(f"found.{c}", F.array().cast("array<long>")).alias(c) for c in columns])

    def run(batches):
        for batch in batches:
            for k, row in enumerate(_rows(batch)):
                lows, highs = update(*map(np.copy, _window_limits(row)), *(np.array(row[c], np.int64) for c in columns))
                changed = {"lows": pa.array([lows.tobytes()]), "highs": pa.array([highs.tobytes()])}
                yield pa.RecordBatch.from_arrays([changed.get(n, batch.column(n).slice(k, 1)) for n in names], names=names)

    return joined.mapInArrow(run, packs.schema)


def _raise_lows(lows, highs, slot, window, rank, score):
    """Only rows that reach a window's provisional last place can still change it."""
    last = rank == PARTNERS
    lows[slot[last], window[last]] = score[last]
    return lows, highs


def _below_positives(lowest_share: int):
    """One window per positive: from ``lowest_share`` percent of its score up to the score itself."""

    def update(lows, highs, slot, window, rank, score):
        lows, highs = np.full((len(lows), PARTNERS), _HIGHEST), np.full((len(lows), PARTNERS), _LOWEST)
        lows[slot, rank - 1] = -(-lowest_share * score // 100)
        highs[slot, rank - 1] = score
        return lows, highs

    return update


def _search(packs: DataFrame, blocks: DataFrame, parts: DataFrame, index, width: int, same_label: bool, first_rows: int) -> DataFrame:
    """The best rows in every window of every anchor: pack, slot, window, anchor_id, id, score, rank."""

    def visit(packs, first_rows):
        planned = write_stage(packs.mapInArrow(_plan_visits(index, width, first_rows), f"{_schema(packs)}, cells array<int>"), "visits")
        each = planned.select("pack", *_ANCHORS, "lows", "highs", F.explode("cells").alias("cell"))
        each = each.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        met = each.join(blocks, ["cell", "part"]).drop("cell", "part")
        return planned, _ranked(met.mapInArrow(_compare(width, same_label), _FOUND))

    planned, first = visit(packs, first_rows)
    first = write_stage(first, "first-partners")
    seen = planned.select(*[c for c in packs.columns if c != "seen"], F.col("cells").alias("seen")).select(*packs.columns)
    _, rest = visit(_with_windows(seen, first, _raise_lows), None)
    return write_stage(_ranked(first.unionByName(rest).drop("rank")), "partners")


_ANCHORS = ["anchor_ids", "anchor_labels", "anchor_vectors"]


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def hard_negatives(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    anchor_every: int = 100,
    lowest_share: int = 80,
    scale: int = 256,
    codewords: int = 16,
    sample: int = 10_000,
    block_rows: int = 4096,
    part_rows: int = 1 << 17,
    pack_rows: int = 256,
    first_rows: int = 2000,
) -> DataFrame:
    """One row per anchor, positive and negative.

    Columns: anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score,
    negative_score. Anchors are the rows whose id ``anchor_every`` divides; each has up to five
    positives, and each of these up to five negatives with at least ``lowest_share`` percent of its score.
    """
    spark = rows.sparkSession
    vectors, width = integer_vectors(rows, id_col, vector_col, label_col, scale)
    vectors = write_stage(vectors, "vectors")
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    index = MultiIndex([_centres(half, codewords) for half in _halves(_matrix(drawn, width))])

    coded = write_stage(_coded(vectors, width, index.books), "coded-vectors")
    cells = coded.groupBy("a", "b").agg(F.count("*").alias("rows"), F.max("gap_a").alias("gap_a"), F.max("gap_b").alias("gap_b"))
    sizes = []
    for cell in cells.collect():
        index.rows[index.cell(cell.a, cell.b)] = cell.rows
        index.radii[0][cell.a] = max(index.radii[0][cell.a], cell.gap_a)
        index.radii[1][cell.b] = max(index.radii[1][cell.b], cell.gap_b)
        sizes.append((index.cell(cell.a, cell.b), -(-cell.rows // part_rows)))
    shared = spark.sparkContext.broadcast(index)
    # One row per cell, so the table never exceeds the square of ``codewords``.
    parts = spark.createDataFrame(sizes, "cell int, parts int")

    number = (F.col("a") * len(index.books[1]) + F.col("b")).alias("cell")
    placed = coded.select("id", "label", "vector", number).join(F.broadcast(parts), "cell")
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    blocks = write_stage(
        _packed(dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", "id"), ["cell", "part"], block_rows), "vector-blocks"
    )
    anchors = placed.where(F.col("id") % anchor_every == 0).repartition("cell").sortWithinPartitions("cell", "id")
    no_windows = {c: F.lit(None).cast("binary") for c in ("lows", "highs")}
    packs = _packed(anchors, [], pack_rows).toDF(*_ANCHORS).withColumns(
        {"pack": F.monotonically_increasing_id(), **no_windows, "seen": F.array().cast("array<int>")}
    )
    packs = write_stage(packs, "anchors")

    positives = _search(packs, blocks, parts, shared, width, True, first_rows)
    windows = _with_windows(packs, positives, _below_positives(lowest_share))
    negatives = _search(windows, blocks, parts, shared, width, False, first_rows)
    own = positives.select("pack", "slot", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(own, ["pack", "slot", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
