"""CSV records from texts that lie in pieces, with line breaks inside quoted fields.

A CSV text can be cut anywhere: a large file by Spark's file splits, a stored export by whatever wrote
it. Whether a line break in a piece ends a record depends on every quote before it. So each piece
is read once for every state it may begin in, which says in what state it ends. These small
tables are combined over groups of consecutive pieces, then over groups of groups, and handed
back down as the state that each piece really begins in. No step looks at one text as a
whole, so a text that holds most of the data is read by as many tasks as it has pieces.

Records that lie inside a piece are split where they are. Only the ends of pieces are shuffled, to join
a record that runs across them.

Rules: a field that starts with a double quote ends at the next quote that is not doubled, or with the text;
other quotes are ordinary characters. A line feed, a carriage return or both end a record. Empty
lines are no records, unless the text begins with one. A byte-order mark at the start of the text is dropped.
"""

from __future__ import annotations

import csv
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import write_stage

# What comes before the next character: nothing at all, a border between fields, plain text, an
# open quoted field, or a quote in such a field that may have closed it.
BEGIN, BORDER, TEXT, QUOTED, CLOSED = range(5)
_AFTER_QUOTE = {BEGIN: QUOTED, BORDER: QUOTED, TEXT: TEXT, QUOTED: CLOSED, CLOSED: QUOTED}
_MARK = re.compile('[",\r\n]')
_GROUP = 1024
_LINES_BYTES = 1 << 18
FIRST_RECORD = -1


def _after_text(state: int) -> int:
    return QUOTED if state == QUOTED else TEXT


def record_ends(text: str, state: int) -> tuple[int, list[int]]:
    """The state after ``text``, and the places of the line breaks in it that end a record."""
    ends, read = [], 0
    if state == BEGIN and text.startswith("\ufeff"):
        read = 1
    for mark in _MARK.finditer(text):
        at = mark.start()
        if at > read:
            state = _after_text(state)
        read = at + 1
        if mark[0] == '"':
            state = _AFTER_QUOTE[state]
        elif state != QUOTED:
            if mark[0] != ",":
                ends.append(at)
            state = BORDER
    return (_after_text(state) if read < len(text) else state), ends


def split_fields(record: str) -> list[str]:
    """The fields of one record, quotes removed and doubled quotes undone."""
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([record]), None) or [""]


def _moves(batches):
    """For each piece and each state it may begin in: the state it ends in and whether a record ended."""
    for batch in batches:
        found = [[record_ends(t or "", s) for s in range(5)] for t in batch.column("content").to_pylist()]
        pieces = batch.column("piece").to_pylist()
        moves = [[{"state": s, "opened": n if ends else None} for s, ends in row] for row, n in zip(found, pieces)]
        kind = pa.list_(pa.struct([("state", pa.int32()), ("opened", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("piece"), pa.array(moves, kind)], names=["source", "piece", "moves"])


def _then(before: Column, moves: Column) -> Column:
    """Where ``before`` leads when the piece with these moves follows."""
    step = F.get(moves, before["state"])
    return F.struct(step["state"].alias("state"), F.coalesce(step["opened"], before["opened"]).alias("opened"))


def _entries(moves: DataFrame, last_piece: int) -> DataFrame:
    """(source, piece, entry): the state each piece begins in and the piece that opened its first record."""
    nothing = F.lit(None).cast("long")
    if last_piece == 0:
        return moves.select("source", "piece", F.struct(F.lit(BEGIN).alias("state"), nothing.alias("opened")).alias("entry"))
    groups = moves.groupBy("source", F.floor(F.col("piece") / _GROUP).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("piece").alias("n"), "moves"))).alias("members")
    )
    anywhere = F.array(*[F.struct(F.lit(s).alias("state"), nothing.alias("opened")) for s in range(5)])
    together = F.aggregate("members", anywhere, lambda acc, m: F.transform(acc, lambda a: _then(a, m["moves"])))
    groups = write_stage(groups.withColumn("moves", together), "piece-groups")
    above = _entries(groups.select("source", "piece", "moves"), last_piece // _GROUP)
    entry = F.struct(F.col("entry"), F.array().cast("array<struct<n:bigint,entry:struct<state:int,opened:bigint>>>").alias("done"))
    walked = F.aggregate(
        "members",
        entry,
        lambda acc, m: F.struct(
            _then(acc["entry"], m["moves"]).alias("entry"),
            F.concat(acc["done"], F.array(F.struct(m["n"].alias("n"), acc["entry"].alias("entry")))).alias("done"),
        ),
        lambda acc: acc["done"],
    )
    return groups.join(above, ["source", "piece"]).select("source", F.inline(walked)).withColumnRenamed("n", "piece")


def _split(batches):
    """Records of each piece. The first and last part may go on in other pieces and have no fields yet."""
    for batch in batches:
        rows = []
        for source, piece, text, entry in zip(*(batch.column(c).to_pylist() for c in ("source", "piece", "content", "entry"))):
            text = text or ""
            ends = record_ends(text, entry["state"])[1]
            start = int(entry["state"] == BEGIN and text.startswith("\ufeff"))
            opened = FIRST_RECORD if entry["opened"] is None else entry["opened"]
            for k, end in enumerate([*ends, len(text)]):
                part = text[start:end]
                if k == 0 or k == len(ends):
                    rows.append((source, piece, opened if k == 0 else piece, None, part, None))
                elif part:
                    rows.append((source, piece, piece, k, None, split_fields(part)))
                start = end + 1
        kinds = [batch.schema.field("source").type, pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.string())]
        arrays = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["source", "piece", "opened", "record", "part", "fields"])


def _parse(batches):
    for batch in batches:
        fields = [split_fields(t) for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fields, pa.list_(pa.string()))], names=["source", "place", "fields"])


def csv_records(pieces: DataFrame) -> DataFrame:
    """(source, place, fields): every record of every text.

    ``pieces`` has source, piece and content; joined in the order of ``piece``, from 0 or above and
    not repeated, the contents of a source are its text. ``place`` orders the records of a source.
    The first one, usually the header, has ``place.piece`` = ``FIRST_RECORD``.
    """
    pieces = write_stage(pieces.select("source", F.col("piece").cast("long").alias("piece"), "content"), "csv-pieces")
    kind = pieces.schema["source"].dataType.simpleString()
    moves = pieces.mapInArrow(_moves, f"source {kind}, piece long, moves array<struct<state:int,opened:long>>")
    entries = _entries(write_stage(moves, "piece-moves"), pieces.agg(F.max("piece")).first()[0] or 0)
    split = write_stage(
        pieces.join(entries, ["source", "piece"]).mapInArrow(
            _split, f"source {kind}, piece long, opened long, record int, part string, fields array<string>"
        ),
        "csv-parts",
    )
    inner = split.where("fields IS NOT NULL").select("source", F.struct("piece", "record").alias("place"), "fields")
    # A record that runs on is the last of the piece that it begins in.
    parts = split.where("fields IS NULL").groupBy("source", "opened").agg(F.array_sort(F.collect_list(F.struct("piece", "part"))).alias("parts"))
    across = parts.select(
        "source",
        F.struct(F.col("opened").alias("piece"), F.lit(2**31 - 1).alias("record")).alias("place"),
        F.array_join("parts.part", "").alias("text"),
    ).where((F.col("text") != "") | (F.col("place.piece") == FIRST_RECORD))
    whole = across.mapInArrow(_parse, f"source {kind}, place struct<piece:long,record:int>, fields array<string>")
    return inner.unionByName(whole)


def file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(source, piece, content) of text files, split as Spark reads them.

    A piece is a run of lines. It is numbered by the byte that its file split starts at plus its place
    there, which keeps the order because a split has fewer pieces than bytes.
    """

    def gather(batches):
        source = lines = None
        number = size = 0

        def piece():
            text = "".join(f"{line}\n" for line in lines)
            return pa.RecordBatch.from_pydict({"source": [source[0]], "piece": [source[1] + number], "content": [text]})

        for batch in batches:
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
                if source and ((file, start) != source or size > _LINES_BYTES):
                    yield piece()
                    number = number + 1 if (file, start) == source else 0
                    source = None
                if not source:
                    source, lines, size = (file, start), [], 0
                lines.append(line)
                size += len(line)
        if source:
            yield piece()

    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")
    return lines.mapInArrow(gather, "source string, piece long, content string")
