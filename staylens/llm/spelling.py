"""Spelling variants of the words of a corpus, by a variable-length gram index.

Two words are near when one inserted, deleted or replaced character turns one into the other.
They are found without comparing all words:

1. A dictionary holds the grams, pieces of a word with marks at both ends, that more than
   ``common`` words contain. A gram is extended only while it stays frequent, so frequent
   pieces are told apart by longer grams and rare ones stay short.
2. Every word is decomposed into the longest grams the dictionary leads to, one per position,
   without those that lie inside the one before.
3. For each word the most grams that one edit can change is computed from the dictionary. Near
   words share all others, so it is enough to read the lists of that many of a word's rarest
   grams and one more.
4. An unchanged gram lies before or behind the edit, and so does everything on its other side.
   Lists are therefore kept by the gram together with that side of the word. Words that meet in
   a list are compared exactly.

Words of n and n + 1 letters meet in class n. Its grams have at most half the length of a
marked word, which leaves at least one gram unchanged wherever the edit is, so no pair is missed.

A word's form is its most frequent near word, if that is at least ``ratio`` times as frequent;
its root is where the forms end. Forms always grow in frequency, so there are no circles.

Rules: NULL texts have no words. Every row counts, also rows that repeat an id or a text. Of equally
frequent near words the smallest in code-point order is the form.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import by_bytes
from staylens.session import write_stage

_SHORTEST_GRAM, _LONGEST_GRAM = 2, 8
_BATCH_BYTES = 8 << 20
_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
# A-Z become a-z and all other bytes stay.
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_LATIN = (LOWER >= ord("a")) & (LOWER <= ord("z"))
# In UTF-8 the letters U+00C0 to U+00FF are this byte and one more.
_LEAD = 0xC3


def letter_runs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes.

    ``borders`` are the places where a text ends and the next begins; no run goes across.
    """
    letter = np.zeros(len(data) + 2, bool)
    lead = data == _LEAD
    letter[1:-1] = _LATIN[data] | lead
    letter[2:-1] |= lead[:-1]
    starts, ends = letter[1:] & ~letter[:-1], letter[:-1] & ~letter[1:]
    inner = borders[letter[borders] & letter[borders + 1]]
    starts[inner] = ends[inner] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each text begins, with the end of the last."""
    values = [t or b"" for t in texts.to_pylist()]
    places = np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)])
    return np.frombuffer(b"".join(values), np.uint8), places.astype(np.int64)


def run_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs, which don't overlap, as an array of strings."""
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    kept = data[np.cumsum(step[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the lower-cased words of all whole texts and how often they occur.

    Words are counted per batch of bytes first, so a frequent word is one row per batch.
    """

    def run(batches):
        for batch in batches:
            for _, texts in by_bytes(batch.column(0), _BATCH_BYTES):
                data, places = joined_bytes(texts)
                data = LOWER[data]
                counts = run_array(data, *letter_runs(data, places)).value_counts()
                words = pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])
                yield words.filter(pc.greater_equal(pc.utf8_length(words.column(0)), min_letters))

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, common: int, most: int) -> dict[str, int]:
    """Grams that occur more than ``common`` times in marked words, at most ``most`` of them.

    With more candidates the limit rises to the frequency of the next one. Shorter grams occur at
    least as often as those that contain them, so all parts of a frequent gram are frequent too.
    """

    def run(batches):
        for batch in batches:
            counts = Counter()
            for word in batch.column(0).to_pylist():
                marked = f"^{word}$"
                for length in range(_SHORTEST_GRAM, _LONGEST_GRAM):
                    counts.update(marked[at : at + length] for at in range(len(marked) - length + 1))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["gram", "n"])

    counted = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") > common).orderBy(F.desc("n"), "gram").limit(most + 1).collect()
    limit = rows[most]["n"] if len(rows) > most else common
    return {r["gram"]: r["n"] for r in rows if r["n"] > limit}


def decompose(marked: str, longest: int, frequent: dict[str, int]) -> tuple[list[int], list[int]]:
    """Starts and ends of the variable grams of a marked word; both increase strictly."""
    starts, ends, covered = [], [], 0
    for start in range(len(marked) - _SHORTEST_GRAM + 1):
        end, last = start + _SHORTEST_GRAM, min(start + longest, len(marked))
        while end < last and marked[start:end] in frequent:
            end += 1
        if end > covered:
            starts.append(start)
            ends.append(end)
            covered = end
    return starts, ends


def most_affected(marked: str, starts: list[int], ends: list[int], longest: int, frequent: dict[str, int]) -> int:
    """The most grams of a word that a single edit can change.

    Besides the grams that hold the edited character, those next to it can vanish into a new gram
    that reaches over the edit. Such a gram is only possible where its unchanged part is frequent.
    """
    most = 0
    for at in range(1, len(marked)):
        left = at - 1
        while left and at - left + 1 < longest and marked[left - 1 : at] in frequent:
            left -= 1
        right = at + 1 + _SHORTEST_GRAM
        while right < at + longest and marked[at + 1 : right] in frequent:
            right += 1
        first = min(bisect_left(starts, left), bisect_right(ends, at))
        after = max(bisect_right(ends, min(right, at + longest)), bisect_right(starts, at))
        most = max(most, after - first)
    return most


def list_keys(word: str, letters: int, frequent: dict[str, int]) -> list[str]:
    """The lists that a word is entered in, in the class of words of ``letters`` and one more."""
    marked, longest = f"^{word}$", min(_LONGEST_GRAM, letters // 2 + 1)
    starts, ends = decompose(marked, longest, frequent)
    order = [(frequent.get(marked[a:b], 0), marked[a:b]) for a, b in zip(starts, ends)]
    last = sorted(order)[most_affected(marked, starts, ends, longest, frequent)]
    keys = []
    for rank, start, end in zip(order, starts, ends):
        # Grams of equal text are kept together, so that both words of a pair keep the same ones.
        if rank <= last:
            keys += [f"{letters} {start} {marked[:end]}", f"{letters} {start - len(marked)} {marked[start:]}"]
    return keys


def near_words(words: DataFrame, min_letters: int, common: int = 100, most_grams: int = 50_000) -> DataFrame:
    """(word, near): all pairs of words that differ by one edit, in both directions.

    ``words`` is a stored table of distinct words with at least ``min_letters`` letters.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words, common, most_grams))

    def run(batches):
        frequent = shared.value
        for batch in batches:
            keys, members, exact = [], [], []
            for word in batch.column(0).to_pylist():
                for letters in range(max(len(word) - 1, min_letters), len(word) + 1):
                    found = list_keys(word, letters, frequent)
                    keys += found
                    members += [word] * len(found)
                    exact += [letters == len(word)] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(members, pa.string()), pa.array(exact, pa.bool_())],
                names=["list", "word", "exact"],
            )

    entries = words.select("word").mapInArrow(run, "list string, word string, exact boolean")
    entries = write_stage(entries.select(F.xxhash64("list").alias("list"), "word", "exact"), "gram-lists")
    a, b = entries.where("exact").alias("a"), entries.alias("b")
    # A pair is looked for in the class of its shorter word, and only once.
    once = ~F.col("b.exact") | (F.col("a.word") < F.col("b.word"))
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b, (F.col("a.list") == F.col("b.list")) & once & one_edit).select(
        F.col("a.word").alias("word"), F.col("b.word").alias("near")
    )
    pairs = pairs.distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word with a form: each pass doubles how far a word has followed its forms."""
    current = write_stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = write_stage(
            current.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "forms",
        )
        current = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return current


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2, **index
) -> DataFrame:
    """One row per word of at least ``min_letters`` letters that occurs ``min_count`` times.

    Columns: word, form, root, n, n_near (near words), form_n. ``index`` takes the options of ``near_words``.
    """
    words = write_stage(word_counts(docs, text_col, min_letters, min_count), "words")
    pairs = near_words(words, min_letters, **index)
    best = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))
    near = pairs.join(words.select(F.col("word").alias("near"), best.alias("best")), "near")
    grouped = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = write_stage(
        words.join(grouped, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
