"""Language of each text, by family first and then by language.

The first step tells language families apart, the second the languages within the chosen
family. Both decide one against one: a linear support vector machine for every two classes,
and the class that wins most of its duels is taken. Related languages so get separators that
were trained on them alone.

Texts are described by the relative frequency of their lower-cased byte trigrams, hashed to a
fixed number of columns. The machines are trained on at most ``per_language`` labelled texts
of each language, chosen by a hash of their id; prediction reads every whole text.

Rules: a text that is NULL or has no letter is ``und`` with score 0. With one learned language
every other text gets it; with none every text is ``und``, but ``drop_undetermined`` then still keeps
every text with a letter. Languages missing from ``FAMILIES`` form a family of their own.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import cut
from staylens.llm.sampling import first_per_label, texts_of
from staylens.session import write_stage

UNDETERMINED = "und"
# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "turkic": "tr az kk uz",
    "indic": "hi ur bn mr ne pa gu",
    "semitic": "ar he mt am",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
COLUMNS = 1 << 12
_CHUNK = 1 << 20
# Letters, and the other signs that count as parts of words, such as fractions and letter numbers.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text or ""))


def trigram_profile(text: str) -> np.ndarray:
    """Relative frequencies of hashed byte trigrams, scaled by the number of columns."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(COLUMNS)
    for i in range(0, max(len(data) - 2, 1), _CHUNK):
        part = data[i : i + _CHUNK + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(20), minlength=COLUMNS)
    return counts * (COLUMNS / max(counts.sum(), 1))


def _training_profiles(labelled: DataFrame, per_language: int) -> DataFrame:
    """(lang, features) of a bounded sample; ids are chosen before any text is read."""
    chosen = first_per_label(labelled, "lang", per_language)
    texts = texts_of(chosen, labelled, "lang").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")

    def run(batches):
        for batch in batches:
            profiles = [trigram_profile(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(profiles, pa.list_(pa.float64()))], names=["lang", "profile"]
            )

    profiles = texts.mapInArrow(run, "lang string, profile array<double>")
    return write_stage(profiles, "language-profiles").select("lang", array_to_vector("profile").alias("features"))


def _duel(rows: DataFrame, is_first: Column, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias of one machine; a positive margin speaks for the first class."""
    model = LinearSVC(maxIter=rounds, regParam=0.01, aggregationDepth=2).fit(
        rows.select("features", is_first.cast("double").alias("label"))
    )
    return model.coefficients.toArray(), float(model.intercept)


class LanguageModel:
    """One machine for every two families and for every two languages of a family."""

    def __init__(self, languages: list[str], duels: list[tuple[str, str, np.ndarray, float]]):
        self.families: dict[str, list[str]] = {}
        for lang in sorted(languages):
            self.families.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
        self.pairs = [(a, b) for a, b, _, _ in duels]
        self.weights = np.array([w for _, _, w, _ in duels]).reshape(len(duels), COLUMNS)
        self.bias = np.array([b for _, _, _, b in duels])

    def _winner(self, prefix: str, names: list[str], margins: dict) -> tuple[str, float]:
        """The class with most duels won, ties by summed margin, and how sure its closest duel was."""
        won = {n: [0, 0.0, 1.0] for n in names}
        for a, b in combinations(names, 2):
            margin = margins[f"{prefix}{a}", f"{prefix}{b}"]
            for name, m in ((a, margin), (b, -margin)):
                won[name][0] += m > 0
                won[name][1] += m
                won[name][2] = min(won[name][2], 1 / (1 + np.exp(-np.clip(2 * m, -50, 50))))
        best = max(names, key=lambda n: won[n][:2])
        return best, won[best][2]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        margins = dict(zip(self.pairs, self.weights @ trigram_profile(text) + self.bias))
        family, sure = self._winner("family:", sorted(self.families), margins)
        lang, surer = self._winner("", self.families[family], margins)
        return lang, float(sure * surer)


def train_language_model(labelled: DataFrame, per_language: int = 400, rounds: int = 15) -> LanguageModel:
    """Train on rows of doc_id, text and lang; rows without a language or a letter are left out."""
    profiles = _training_profiles(labelled.where(F.col("lang").isNotNull()), per_language)
    languages = sorted(r["lang"] for r in profiles.select("lang").distinct().collect())
    family_of = {lang: _FAMILY_OF.get(lang, lang) for lang in languages}
    duels = []
    for a, b in combinations(sorted(set(family_of.values())), 2):
        first, second = ([x for x in languages if family_of[x] == family] for family in (a, b))
        rows = profiles.where(F.col("lang").isin(first + second))
        duels.append((f"family:{a}", f"family:{b}", *_duel(rows, F.col("lang").isin(first), rounds)))
    for a, b in combinations(languages, 2):
        if family_of[a] == family_of[b]:
            rows = profiles.where(F.col("lang").isin(a, b))
            duels.append((a, b, *_duel(rows, F.col("lang") == a, rounds)))
    return LanguageModel(languages, duels)


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the test fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def predict_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400
) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    Learns from the labelled two thirds of ``docs``; the held-out third is never trained on,
    so its labels can measure the accuracy.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang"),
        held_out(F.col(id_col), 3, 1).alias("held_out"),
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        train_language_model(rows.where("NOT held_out").drop("held_out"), per_language)
    )

    def run(batches):
        predict = shared.value.predict
        for batch in cut(batches, "text"):
            found = [predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return rows.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double"
    )


def drop_undetermined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language can't be told; all columns are returned.

    Where the language is NULL the predicted one is filled in. Each row is judged where it lies, so rows
    that share an id don't affect each other. When no row has a language to learn from, only texts that
    are NULL or have no letter are dropped and the language stays NULL.
    """
    labelled = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    shared = docs.sparkSession.sparkContext.broadcast(train_language_model(labelled))
    place, lang_place = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches):
        model = shared.value
        for batch in cut(batches, place):
            batch = batch.filter(pa.array([has_letter(t) for t in batch.column(place).to_pylist()], pa.bool_()))
            texts, langs = (batch.column(p).to_pylist() for p in (place, lang_place))
            if model.families:
                langs = [model.predict(t)[0] if lang is None else lang for t, lang in zip(texts, langs)]
            filled = pa.array(langs, batch.schema.field(lang_place).type)
            yield pa.RecordBatch.from_arrays(
                [filled if k == lang_place else c for k, c in enumerate(batch.columns)], names=batch.schema.names
            )

    return docs.mapInArrow(run, docs.schema)
