"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches inside Arrow functions and only the lengths leave a batch. Batches
are balanced by bytes, not by rows: short texts share one and a long text is cut into segments
that are encoded like texts of their own, so memory follows the batch size and not the longest
text.

A text is cut only before a space that follows another character. No piece of such a vocabulary
has a space after another character, so no token spans the cut, and the space itself is what the
encoder puts before every text. Both are tested on the vocabulary at hand; one that fails has its
texts encoded whole.

Rules: NULL and the empty text have no bytes and no tokens. Strings that look like begin, end or
other control tokens are ordinary text. Rows are counted one by one, so repeated ids and rows
don't affect each other. A run of a long text without any such space stays in one segment.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.batches import by_bytes

# How the vocabulary writes a space.
SPACE = "▁"
_CUT = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)


def segments(text: str, longest: int) -> Iterator[str]:
    """Parts of a text whose token counts add up to that of the whole text.

    A part ends at the first safe space after ``longest`` characters, which belongs to no part.
    """
    start = 0
    while cut := _CUT.search(text, start + longest):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


class TokenCounter:
    """Counts tokens with a SentencePiece model, a batch of segments at a time."""

    def __init__(self, model_path: str, segment_chars: int, batch_bytes: int):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        spans_no_cut = all(SPACE not in piece.lstrip(SPACE) for piece in pieces)
        self.can_cut = spans_no_cut and self.model.encode("a a") == 2 * self.model.encode("a")
        self.segment_chars, self.batch_bytes = segment_chars, batch_bytes

    def _lengths(self, parts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(parts, num_threads=1)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        for start, batch in by_bytes(texts, self.batch_bytes):
            parts, owners, size = [], [], 0
            for owner, text in enumerate(batch.to_pylist(), start):
                for part in segments(text or "", self.segment_chars) if self.can_cut else [text or ""]:
                    parts.append(part)
                    owners.append(owner)
                    size += len(part)
                    if size >= self.batch_bytes:
                        np.add.at(totals, owners, self._lengths(parts))
                        parts, owners, size = [], [], 0
            np.add.at(totals, np.array(owners, np.int64), self._lengths(parts))
        return totals


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    model_path: str | None = None,
    limit: int = 4096,
    segment_chars: int = 1 << 14,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``model_path`` is a SentencePiece model that every executor can open, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches):
        counter = TokenCounter(path, segment_chars, batch_bytes)
        for batch in batches:
            tokens = counter.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
