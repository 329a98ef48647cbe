"""CSV records across the borders of pieces and file splits."""

import csv
import io
import random
import tempfile

import pytest

from staylens.sources.contracts import CONTRACTS
from staylens.sources.csv import read_csv
from staylens.sources.records import csv_records


def expected(text):
    """The standard reader on the whole text, without empty lines after the first record."""
    text = text.removeprefix("\ufeff")
    first, *rest = csv.reader(io.StringIO(text, newline="")) if text else [[]]
    return [first or [""], *(r for r in rest if r)]


@pytest.mark.parametrize("longest", [1, 7, 60])
def test_records_equal_reading_the_whole_text(spark, longest):
    rng = random.Random(longest)
    # Made-up texts of characters that matter to the format, cut at any place.
    texts = ["", "\ufeff", '\ufeff"a,\n""b""",c\r\n\r\nd', "\r\na,b", 'x,"never closed\r\n1,2\n', 'a"b,"c"d"e\n"f""', "a,b\r\nc,d\r\n"]
    texts += ["".join(rng.choices(['"', '""', ",", "\n", "\r\n", "a", "é,", 'b"', '\n"'], k=rng.randint(1, 400))) for _ in range(25)]
    pieces = []
    for source, text in enumerate(texts):
        number = 3
        while text or number == 3:
            at = rng.randint(0, longest)
            pieces.append((source, number, text[:at]))
            text, number = text[at:], number + rng.choice([1, 1, 1, 900])
    rng.shuffle(pieces)
    rows = csv_records(spark.createDataFrame(pieces, "source int, piece int, content string")).collect()
    got = {k: [] for k in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r.source, r.place)):
        got[row.source].append(row.fields)
    for source, text in enumerate(texts):
        assert got[source] == expected(text), repr(text)


def test_no_pieces(spark):
    assert csv_records(spark.createDataFrame([], "source int, piece int, content string")).collect() == []


def test_line_breaks_in_quotes_across_file_splits(spark):
    names = [f'made-up name {i},\r\n9,"{i}\n' + "x" * (i % 40) for i in range(300)]
    with open(f"{tempfile.mkdtemp()}/facilities.csv", "w", encoding="utf-8", newline="") as file:
        file.write("facility_id,facility_name,region\r\n")
        csv.writer(file).writerows((i, name, "N") for i, name in enumerate(names))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_csv(spark, file.name, CONTRACTS["facilities"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((int(r.facility_id), r.facility_name) for r in rows) == list(enumerate(names))
