import gzip
import hashlib
import os

from staylens.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, shard int, refers_to string"


def contents(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if not name.startswith(".")}


def test_round_trip(spark, tmp_path, prose):
    shared = prose(1, 400)
    htmls = [shared, None, "", "short", "short", "é" * 500, "é" * 499, "é" * 500, "a\r\n\r\nWARC/1.1\r\n" * 90, prose(2, 50_000)] + [shared] * 30
    urls = ["http://a/é", None, "http://a/\r\nWARC-Type: x"]
    rows = [(7 * i, urls[i % 3], html, 1, "x") for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, SCHEMA)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    write_archives(pages.repartition(7), first, shard_bytes=20_000, file_bytes=3_000)
    write_archives(pages.coalesce(1), second, shard_bytes=20_000, file_bytes=3_000)
    assert contents(first) == contents(second) and len(contents(first)) > 4
    last = {}
    for page, _, html, *_ in rows:
        last[html or ""] = page
    want = {}
    for page, _, html, *_ in rows:
        data = (html or "").encode()
        refers = last[html or ""] if len(data) >= 1000 and last[html or ""] != page else None
        want[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers)
    got = read_archives(spark, first).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert gzip.decompress(next(iter(contents(first).values()))).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_pages_that_share_an_id_are_judged_by_their_payload(spark, tmp_path):
    shared, own = "x" * 1000, "y" * 1000
    rows = [(1, None, shared), (1, None, own), (2, None, shared), (None, None, own), (None, None, "z" * 1000)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "repeated"))
    got = [(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, str(tmp_path / "repeated")).collect()]
    digests = [hashlib.sha1(text.encode()).hexdigest() for text in (shared, own, "z" * 1000)]
    want = [(1, digests[0], "revisit", 2), (1, digests[1], "response", None), (2, digests[0], "response", None)]
    want += [(None, digests[1], "revisit", 1), (None, digests[2], "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_shards_are_equally_large_however_ids_are_spread(spark, tmp_path, prose):
    pages = [(i, None, prose(i, 200)) for i in range(300)]
    schema = "page_id long, url string, html string"
    plain, distant, crowded = (str(tmp_path / name) for name in ("plain", "distant", "crowded"))
    write_archives(spark.createDataFrame(pages, schema), plain, shard_bytes=50_000)
    write_archives(spark.createDataFrame(pages + [(10**12, None, ""), (-(10**12), None, "")], schema), distant, shard_bytes=50_000)
    assert len(contents(distant)) == len(contents(plain)) > 8
    # A third of the pages share one id and a third have none.
    pages = [(7 if i % 3 == 0 else None if i % 3 == 1 else i, url, html) for i, url, html in pages]
    write_archives(spark.createDataFrame(pages, schema), crowded, shard_bytes=50_000)
    assert abs(len(contents(crowded)) - len(contents(plain))) < 2
    sizes = [len(gzip.decompress(data)) for name, data in contents(crowded).items() if name.endswith(".gz")]
    assert max(sizes) < 70_000 and read_archives(spark, crowded).count() == 300
