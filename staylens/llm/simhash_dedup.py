"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Every document gets a 64-bit fingerprint. Fingerprints that differ in at most three bits are
linked, and the connected components of the links are the groups.

To find the links without comparing pairs, each distinct fingerprint publishes all variants
within half the radius, one flipped bit, and fingerprints meet on equal variants. Two such
balls cover two differing bits; the odd third one is covered by leaving out one quarter of
the fingerprint at a time, because some quarter holds at least one of the differing bits and
the other three then differ in two at most. That makes 4 x 49 variants with 48-bit keys, and
no pair within the radius is missed.

In a bucket of equal variants members are not paired with each other. They are linked through
the values of the left-out quarter: equal values, and values one bit apart, are within the
radius whatever the flipped bits are. So the links grow with the members, not with their
square. Colliding pairs are de-duplicated and checked by their bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import cut
from staylens.operators.components import connected_components
from staylens.session import write_stage

RADIUS = 3
SHINGLE_SEED = 42
_CHUNK = 1 << 16
_QUARTER = 16
_REST = 64 - _QUARTER
_ONE_BIT = np.array([1 << i for i in range(_QUARTER)], np.int64)
_THREE_BITS = np.array([sum(1 << i for i in c) for c in combinations(range(_QUARTER), 3)], np.int64)


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles; a text without words has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array(
            [digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts[i : i + _CHUNK], ends[i : i + _CHUNK])], "<u8"
        )
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_number, fp): the fingerprint of every whole text, as a signed 64-bit integer.

    ``text_number`` tells rows apart that share an id.
    """

    def run(batches):
        for batch in cut(batches, "text"):
            fps = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(fps.view(np.int64))], names=["doc_id", "text_number", "fp"]
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
        F.xxhash64(text_col).alias("text_number"),
    ).mapInArrow(run, "doc_id long, text_number long, fp long")


def variants(fps: DataFrame) -> DataFrame:
    """(variant, rest): the 196 variants of every fingerprint.

    The fingerprint is turned so that the left-out quarter comes first; its place in the key
    then holds the quarter's number. ``rest`` is what the key lacks of the fingerprint, the left-out
    quarter and the place of the flipped bit, which takes less room in the shuffle.
    """
    quarters = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(q).cast("long").alias("q"),
                    F.shiftleft("fp", q * _QUARTER)
                    .bitwiseOR(F.shiftrightunsigned("fp", 64 - q * _QUARTER) if q else F.lit(0).cast("long"))
                    .alias("turned"),
                )
                for q in range(4)
            ]
        )
    ).alias("part")
    flips = F.posexplode(F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(_REST)])).alias("place", "flip")
    key = (
        F.col("part.turned").bitwiseAND((1 << _REST) - 1).bitwiseXOR(F.col("flip"))
        .bitwiseOR(F.shiftleft(F.col("part.q"), _REST))
    )
    rest = F.shiftrightunsigned("part.turned", _REST).bitwiseOR(F.shiftleft(F.col("place").cast("long"), _QUARTER))
    return fps.select(quarters).select("part", flips).select(key.alias("variant"), rest.cast("int").alias("rest"))


def fingerprints_of(variant: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The fingerprints that the variants were made from."""
    bits, rest = variant.view(np.uint64), rest.astype(np.uint64)
    place = rest >> np.uint64(_QUARTER)
    flip = np.where(place > 0, np.uint64(1) << (np.maximum(place, 1) - np.uint64(1)), np.uint64(0))
    turned = (rest << np.uint64(_REST)) | ((bits & np.uint64((1 << _REST) - 1)) ^ flip)
    back = (bits >> np.uint64(_REST)) * np.uint64(_QUARTER)
    return np.where(back > 0, (turned >> back) | (turned << ((np.uint64(64) - back) & np.uint64(63))), turned).view(np.int64)


def _neighbours(codes: np.ndarray, fps: np.ndarray, flips: np.ndarray):
    """Pairs of fingerprints whose codes differ by one of ``flips``; ``codes`` is sorted and unique."""
    for flip in flips:
        other = codes ^ flip
        at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
        found = (codes[at] == other) & (codes < other)
        yield fps[found], fps[at[found]]


def bucket_links(variant: np.ndarray, fp: np.ndarray) -> np.ndarray:
    """Links within buckets of equal variants, as rows of two fingerprints.

    ``variant`` is sorted and holds whole buckets.
    """
    _, bucket, size = np.unique(variant, return_inverse=True, return_counts=True)
    shared = size[bucket] > 1
    variant, fp, bucket = variant[shared], fp[shared], bucket[shared].astype(np.int64)
    if not len(fp):
        return np.empty((0, 2), np.int64)
    turn = ((variant >> _REST) * _QUARTER).astype(np.uint64)
    bits = fp.view(np.uint64)
    turned = np.where(turn > 0, (bits << turn) | (bits >> ((np.uint64(64) - turn) & np.uint64(63))), bits)
    code = (bucket << _QUARTER) | (turned >> np.uint64(_REST)).astype(np.int64)
    codes, first, back = np.unique(code, return_index=True, return_inverse=True)
    pairs = [(fp, fp[first][back]), *_neighbours(codes, fp[first], _ONE_BIT)]
    # Three differing bits may all lie in the left-out quarter: then the rest is equal.
    low = np.uint64((1 << _REST) - 1)
    exact = (turned & low) == (variant.view(np.uint64) & low)
    exact &= np.bincount(bucket[exact], minlength=bucket[-1] + 1)[bucket] > 1
    if exact.any():
        order = np.argsort(code[exact])
        pairs += _neighbours(code[exact][order], fp[exact][order], _THREE_BITS)
    links = np.concatenate([np.stack(p, 1) for p in pairs])
    links = np.sort(links[links[:, 0] != links[:, 1]], 1)
    return np.unique(links, axis=0)


def _meet(batches):
    """Link the fingerprints of each variant; a bucket may run on into the next batch.

    A bucket holds distinct fingerprints that share 48 bits but for one, so it has at most
    49 x 65,536 members however large the corpus is.
    """
    variant, fp = np.empty(0, np.int64), np.empty(0, np.int64)

    def linked(v, f):
        links = bucket_links(v, f)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    for batch in batches:
        more = batch.column(0).to_numpy()
        variant = np.concatenate([variant, more])
        fp = np.concatenate([fp, fingerprints_of(more, batch.column(1).to_numpy())])
        if len(variant) < _CHUNK:
            continue
        cut = np.searchsorted(variant, variant[-1])
        if cut:
            yield linked(variant[:cut], fp[:cut])
            variant, fp = variant[cut:], fp[cut:]
    if len(variant):
        yield linked(variant, fp)


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all pairs within the radius."""
    met = variants(fps.select("fp").distinct()).repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(_meet, "a long, b long").distinct().where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, text_number, fp, component, component_id); ``component`` is a fingerprint of the group."""
    marked = write_stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = write_stage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    groups = connected_components(fingerprint_links(firsts), "a", "b")
    labelled = firsts.join(groups, firsts["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = write_stage(labelled.join(smallest, "component").select("fp", "component", "component_id"), "fingerprint-groups")
    return marked.join(by_fp, "fp")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that the document reaches over links, itself
    included. NULL and empty texts share fingerprint zero and are linked like any other.
    """
    return _grouped(docs, id_col, text_col, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; all columns are returned.

    Rows are found again by id and text. Of different texts in a group that share the smallest id
    one stays; rows that repeat both id and text are one document.
    """
    rows = write_stage(_grouped(docs, id_col, text_col, shingle_words).drop("fp"), "near-duplicate-rows")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    several = (
        rows.where(is_first)
        .groupBy("component")
        .agg(F.min("text_number").alias("kept_number"), F.max("text_number").alias("last_number"))
        .where("kept_number < last_number")
    )
    tied = rows.where(is_first).join(several, "component").where("text_number <> kept_number")
    dropped = write_stage(
        rows.where(~is_first).select("doc_id", "text_number").unionByName(tied.select("doc_id", "text_number")), "near-duplicates"
    )
    same = docs[id_col].cast("long").eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs[text_col]) == dropped["text_number"])
    return docs.join(dropped, same, "left_anti")
