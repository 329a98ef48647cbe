"""Text quality by nearest-neighbour voting in a latent-semantic space.

Texts are described by how often each word shape occurs: case, length, attached symbols, whether
the word repeats the one before it, and which shapes follow each other; and by the words
themselves, hashed to a fixed number of columns. Logarithmic counts are weighted by how rare a term
is, words and shapes as a whole by fixed shares, and a truncated singular value decomposition turns
them into short vectors. The labelled vectors are sent to all tasks; every document is compared with all of
them by exact cosine products, a block of documents at a time, and the labels of its nearest
neighbours vote with their similarity as weight.

Terms, weights and vectors are learned from at most ``per_label`` labelled texts of each label,
chosen by a hash of their id, so what is sent to the tasks has a fixed size.

Rules: a text without words scores 0. With no labelled text every document scores 0.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.language_id import held_out
from staylens.llm.sampling import first_per_label, texts_of

_MARKS, _LENGTHS = 12, 8
_SHAPES = _MARKS * _LENGTHS
_SHAPE_TERMS = 2 * _SHAPES + _MARKS * _MARKS
_WORDS = 1024
TERMS = _SHAPE_TERMS + _WORDS
# Length of the word part of a vector before the decomposition; that of the shape part is 1.
_WORD_SHARE = 0.5
_CACHED_WORDS = 400_000
_BLOCK = 512
_EDGES = re.compile(r"^[\W_]*|[\W_]*$")


class _Shapes(dict):
    """Shape number of a word in the low bits, a checksum of the word above them, and on top its
    column, which doesn't depend on case or attached symbols."""

    def __missing__(self, word: str) -> int:
        core = _EDGES.sub("", word)
        case = 0 if core.islower() else 1 if core.istitle() else 2 if core.isupper() else 3
        extra = len(word) - len(core)
        symbols = 0 if not extra else 1 if extra == 1 and word[-1] in ".,;:!?" else 2
        shape = (case * 3 + symbols) * _LENGTHS + min(len(core) // 2, _LENGTHS - 1)
        column, word_sum = (zlib.crc32(w.lower().encode("utf-8", "replace")) for w in (core, word))
        value = column % _WORDS << 40 | word_sum << 8 | shape
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


_SHAPE_OF = _Shapes()


def term_counts(text: str | None) -> np.ndarray:
    """Counts of shapes, of shapes that repeat the word before, of neighbouring shapes and of words."""
    words = (text or "").split()
    values = np.fromiter(map(_SHAPE_OF.__getitem__, words), np.int64, len(words))
    shapes, marks = values & 0xFF, (values & 0xFF) // _LENGTHS
    again = np.flatnonzero(values[1:] >> 8 == values[:-1] >> 8) + 1
    counts = np.bincount(shapes, minlength=2 * _SHAPES)
    counts[:] += np.bincount(shapes[again] + _SHAPES, minlength=2 * _SHAPES)
    pairs = np.bincount(marks[:-1] * _MARKS + marks[1:], minlength=_MARKS * _MARKS)
    return np.concatenate([counts, pairs, np.bincount(values >> 40, minlength=_WORDS)]).astype(np.float64)


class NeighbourModel:
    """Labelled latent vectors and the projection that leads to them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int):
        self.labels, self.neighbours = labels.astype(np.float32), min(neighbours, len(labels))
        seen = (counts > 0).sum(0)
        self.rarity = np.log((1 + len(counts)) / (1 + seen)) + 1
        weighted = self._weighted(counts)
        # The right singular vectors, from the small matrix of products between terms.
        self.axes = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions]
        self.vectors = self.project(counts)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        """Frequencies on a logarithmic scale, so that a text's length doesn't matter."""
        shares = counts / np.maximum(counts[:, :_SHAPES].sum(1, keepdims=True), 1)
        weighted = np.log1p(1000 * shares) * self.rarity
        for part, length in ((weighted[:, :_SHAPE_TERMS], 1), (weighted[:, _SHAPE_TERMS:], _WORD_SHARE)):
            part *= length / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)
        return weighted

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = self._weighted(counts) @ self.axes
        return (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.zeros(len(counts))
        similar = self.project(counts) @ self.vectors.T
        nearest = np.argpartition(-similar, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weights = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64) ** 8
        votes = (weights * self.labels[nearest]).sum(1) / np.maximum(weights.sum(1), 1e-12)
        return np.where(counts.any(1), np.clip(votes, 0, 1), 0.0)


def train_neighbour_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 2000, dimensions: int = 48, neighbours: int = 15
) -> NeighbourModel:
    """Train on texts (doc_id, text) and labels (doc_id, quality of 0 or 1).

    Ids are chosen before texts are read. There are at most ``per_label`` of each label, so they
    are sent to the texts, which stay where they are.
    """
    chosen = first_per_label(docs.select("doc_id").join(labels, "doc_id"), "quality", per_label)
    texts = texts_of(chosen, docs, "quality")

    def run(batches):
        for batch in batches:
            counts = [term_counts(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.list_(pa.float64()))],
                names=["doc_id", "quality", "counts"],
            )

    rows = texts.mapInArrow(run, "doc_id long, quality int, counts array<double>").toArrow().sort_by("doc_id")
    counts = np.array(rows.column("counts").to_pylist(), np.float64).reshape(-1, TERMS)
    return NeighbourModel(counts, rows.column("quality").to_numpy(), dimensions, neighbours)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = 0.3, **options
) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality. The held-out fifth of the documents is never trained on,
    so its labels can measure the accuracy.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        held_out(F.col(id_col), 5, 0).alias("held_out"),
    )
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)").distinct()
    shared = docs.sparkSession.sparkContext.broadcast(train_neighbour_model(rows.where("NOT held_out"), known, **options))

    def run(batches):
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.slice(at, _BLOCK)
                scores = model.scores(np.array([term_counts(t) for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(scores), pa.array((scores >= accept).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    return rows.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int"
    )
