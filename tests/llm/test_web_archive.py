import base64
import glob
import gzip
import hashlib

import pytest

from txscreen.llm import web_archive

# Made-up pages, one of which holds what looks like a record.
PAGES = [
    (1, "http://a/", "<p>héllo</p>" * 900), (2, "http://b/\r\nX: y", "<p>héllo</p>" * 900), (3, None, None), (4, "u", ""),
    (5, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\n"), (6, "u", "\U0001f600" * 700), (7, "u", "<p>x</p>"), (7, "u", "<p>x</p>"),
]


def test_pages_survive_the_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/warc", segment_bytes=1000)
    rows = web_archive.read_archives(spark, f"{scratch}/warc").collect()
    assert len(rows) == len(PAGES)
    html = {i: (h or "").encode() for i, _, h in PAGES}
    for r in rows:
        page = int(r.record_id.split(":")[2])
        if page in (2, 4):
            assert r.type == "revisit" and r.refers_to.startswith(f"<urn:page:{page - 1}:") and r.length == len(html[page])
        else:
            assert r.type == "response" and bytes(r.payload) == html[page]


def test_report_describes_every_page_whatever_its_id(spark, scratch):
    long = ["long page " * 20_000, "other page " * 20_000]
    rows = [(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (3, "u", None), (4, None, ""), (5, "u", long[0]), (5, "u", long[0]), (5, "u", long[1]), (None, "u", long[1] + "!"), (None, "u", long[1] + "?"), (None, "v", long[1] + "?")]
    spark.createDataFrame(rows, "page_id int, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    want, first = [], {}
    for i, _, html in rows:
        data = (html or "").encode()
        of = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, *(("response", None) if of == i else ("revisit", of))))
    got = [tuple(r) for r in web_archive.archive_round_trip(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_missing_segment_is_noticed(spark, scratch):
    web_archive.write_archives(spark.createDataFrame(PAGES[:1], "page_id int, url string, html string"), f"{scratch}/warc", segment_bytes=1000)
    [path] = [p for p in glob.glob(f"{scratch}/warc/part-*")]
    with gzip.open(path) as f:
        records = f.read().split(b"WARC/1.1")
    with open(path.replace("/warc/", "/"), "wb") as f:
        f.write(b"WARC/1.1".join(records[:3] + records[4:]))
    with pytest.raises(Exception, match="segments are missing"):
        web_archive.read_archives(spark, scratch).collect()


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    spark.createDataFrame([], "page_id int, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert web_archive.archive_round_trip(spark, scratch).count() == 0
