"""Conversations formatted as training examples, with a loss mask on what assistants say.

A conversation is rendered whole and encoded once, with the character span of every token.
The spans of the assistant turns are sorted, so a binary search finds the turn that each token
lies in; its tokens are those that the loss counts.

The template puts the vocabulary's end-of-text token before the role, between role and text, and
after the last turn. Special tokens are never merged with their surroundings, so tokens can't
straddle a turn's border. Where a text itself spells that token, one more bar is added to it
(``<|`` becomes ``<||``), and reading the output back takes it away again.

Rules: rows are ordered by turn, then role and text; a NULL role or text is empty. A
conversation is one training example and is held by one task.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "<|endoftext|>"
TRAINED_ROLE = "assistant"
_SPELLED = re.compile(r"<(\|+)endoftext\|>")
_ESCAPED = re.compile(r"<\|(\|+)endoftext\|>")
_TOKENIZERS: dict = {}


def escape(text: str) -> str:
    return _SPELLED.sub(r"<|\1endoftext|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1endoftext|>", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text and the (start, end) of every assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        parts += [head, body]
        at += len(head) + len(body)
        if role == TRAINED_ROLE:
            spans.append((at - len(body), at))
    return "".join([*parts, MARK]), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies within one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    turn = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (turn >= 0) & (offsets[:, 1] <= spans[turn, 1])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    parts = formatted.split(MARK)[1:-1]
    return [(unescape(role), unescape(text)) for role, text in zip(parts[::2], parts[1::2])]


def _tokenizer(path: str):
    if path not in _TOKENIZERS:
        from tokenizers import Tokenizer

        _TOKENIZERS[path] = Tokenizer.from_file(path)
    return _TOKENIZERS[path]


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_conversations(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids and loss, a flag for each id.

    ``rows`` has conv_id, turn, role and text.
    """
    path = tokenizer_path or _default_tokenizer()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def run(batches):
        encode = _tokenizer(path).encode
        for batch in batches:
            texts, ids, masks = [], [], []
            for turns in batch.column(1).to_pylist():
                text, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = encode(text, add_special_tokens=False)
                texts.append(text)
                ids.append(encoded.ids)
                masks.append(loss_mask(np.array(encoded.offsets, np.int64).reshape(-1, 2), spans))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(texts, pa.string()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())),
                ],
                names=["conv_id", "formatted", "ids", "loss"],
            )

    schema = f"conv_id {dict(rows.dtypes)['conv_id']}, formatted string, ids array<int>, loss array<boolean>"
    return conversations.mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """What formatted conversations hold when read back, to compare them with their source.

    Per conversation: n_turns, turns_sha256 over role and text lines, loss_chars and loss_sha256
    of the text that the masked token ids decode to, and formatted_chars.
    """
    path = tokenizer_path or _default_tokenizer()

    def run(batches):
        tokenizer = _tokenizer(path)
        for batch in batches:
            rows = []
            for conv, text, ids, loss in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                borders = np.flatnonzero(np.diff(np.concatenate([[0], np.array(loss, np.int8), [0]])))
                learned = "".join(
                    unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False))
                    for a, b in zip(borders[::2], borders[1::2])
                )
                lines = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, learned)]
                rows.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.select("conv_id", "formatted", "ids", "loss").mapInArrow(
        run,
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )
