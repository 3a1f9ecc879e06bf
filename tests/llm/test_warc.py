"""Archives hold what was put in. All pages are made up for the tests."""

import base64
import gzip
import hashlib
from urllib.parse import urlparse

import pytest

from meterlab.llm import warc

PAGES = [
    (1, "https://a.example/1", "<p>one</p>"), (2, "https://a.example/2", "<p>one</p>"), (7, "https://a.example/7", "<p>one</p>"),
    (3, "https://a.example/a b\r\nWARC-Type: x", "line\r\n\r\nline\r\n\r\n"), (4, None, None), (5, "", ""), (6, "https://é.example", "é" * 50000),
    (8, "https://a.example/8", "twice"), (8, "https://a.example/8", "twice"), (None, "https://a.example/n", "<p>one</p>"), (None, "https://a.example/m", "alone"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*row, 3, "x") for row in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, size int, last string").repartition(3)


def _key(row):
    return row[0] is None, row[0] or 0, str(row)


def test_pages_come_back_from_the_archive(pages, tmp_path):
    index = warc.write_archive(pages, f"file://{tmp_path}/new")
    got = warc.read_records(index).collect()
    last = {"<p>one</p>": 7, "": 5}
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        target = last.get(html or "")
        revisit = target is not None and page_id != target
        want.append((page_id, "revisit" if revisit else "response", target if revisit else None, digest, len(data), None if revisit else data))
    found = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"], r["payload"] and bytes(r["payload"])) for r in got]
    found = [(*r[:5], b"" if r[1] == "response" and not r[5] else r[5]) for r in found]
    assert sorted(found, key=_key) == sorted(want, key=_key)
    assert {r["url"] for r in index.collect()} == {url for _, url, _ in PAGES}


def test_chosen_records_are_read_alone(pages, tmp_path):
    index = warc.write_archive(pages, str(tmp_path / "new"), min_bytes=11)
    assert index.filter("record_type = 'revisit'").count() == 0
    row = index.filter("page_id = 3").first()
    with open(urlparse(row["file"]).path, "rb") as file:
        file.seek(row["offset"])
        text = gzip.decompress(file.read(row["length"])).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "\r\nWARC-Type: x" not in text.split("\r\n\r\n")[0]
    assert [bytes(r["payload"]).decode() for r in warc.read_records(index.filter("page_id = 3")).collect()] == ["line\r\n\r\nline\r\n\r\n"]


def test_frequent_payloads_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FREQUENT", 4)
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "case when id % 2 = 0 then 'often' when id % 5 = 0 then 'seldom' else string(id) end as html")
    index = warc.write_archive(pages, str(tmp_path / "new"))
    stored = {r["page_id"] for r in index.filter("record_type = 'response'").collect()}
    assert stored == {58, 55} | {i for i in range(60) if i % 2 and i % 5}


def test_nothing_to_archive(pages, tmp_path):
    index = warc.write_archive(pages.limit(0), str(tmp_path / "new"))
    assert index.count() == 0 and warc.read_records(index).count() == 0


def test_neighbours_are_read_together_and_damage_is_noticed():
    far = warc.GAP_BYTES + 21
    places = [("a", 0, 10), ("a", 10, 10), ("a", far, 5), ("a", far + 5, warc.READ_BYTES), ("b", far + 5, 1)]
    assert [len(group) for group in warc.ranges(places)] == [2, 1, 1, 1]
    assert list(warc.ranges([])) == []
    good = warc.record(1, "u", b"page", base64.b32encode(hashlib.sha1(b"page").digest()).decode(), 4, None, "2020-01-01T00:00:00Z")
    assert warc.parsed(good)["payload"] == b"page"
    with pytest.raises(ValueError):
        warc.parsed(good.replace(b"page\r\n", b"pagE\r\n"))
