"""Archives against plain digests, on small pages with odd cases."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

import pytest

from strata.llm import warc

# Made-up pages; the columns record and chunk clash with names that the archives use.
SCHEMA = "page_id long, url string, html string, record string, chunk int"
LONG = "".join(f"<p>{i}</p>\r\n\r\n" for i in range(4000))
PAGES = [None, "", "\r\n", "\r\n\r\n", "ends with a break\r\n", "a\r\n\r\nb", "WARC/1.1\r\n\r\nx", "naïve 😀", LONG, LONG, LONG + "é", "x" * 70000]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i + 3, f"http://site.test/{i}\r\nx" if i % 4 else None, t, "x", i) for i, t in enumerate(PAGES)]
    return spark.createDataFrame([*rows, rows[8], (1, "u", LONG, None, None), (None, None, "lone", None, None), (None, None, "", None, None)], SCHEMA)


def expected(rows, least=0):
    """Key, length, digest, type and response's key of every page."""
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[(r.html or "").encode()].append((r.page_id is None, r.page_id or 0, i))
    out = Counter()
    for data, held in groups.items():
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        for unknown, key, i in held:
            again = len(data) >= least and (unknown, key, i) != min(held)
            first = None if min(held)[0] else min(held)[1]
            out[(None if unknown else key, len(data), digest, "revisit" if again else "response", first if again else None)] += 1
    return out


def found(frame):
    rows = frame.collect()
    assert all(r.intact for r in rows)
    return Counter(tuple(r)[:5] for r in rows)


@pytest.mark.parametrize("least, chunk_bytes", [(0, 1 << 20), (100, 1000), (1, 64)])
def test_archives_are_a_round_trip(spark, pages, tmp_path, least, chunk_bytes):
    path = str(tmp_path / "a")
    warc.write_archives(pages, path, least=least, chunk_bytes=chunk_bytes)
    assert found(warc.archived(spark, path)) == expected(pages.collect(), least)
    segments = warc.read_segments(spark, path).where("type <> 'revisit'").collect()
    assert max(r.bytes for r in segments) <= chunk_bytes
    whole = defaultdict(bytes)
    for r in sorted(segments, key=lambda r: r.chunk):
        whole[r.record] += bytes(r.data)
    assert set(whole.values()) == {(t or "").encode() for t in [*PAGES, "lone"]}


def test_archives_hold_plain_records(spark, pages, tmp_path):
    warc.write_archives(pages.where("page_id = 5"), str(tmp_path / "a"))
    text = b"".join(gzip.open(f).read() for f in (tmp_path / "a").glob("*.gz"))
    head, http, rest = text.split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
    assert b"\r\nWARC-Target-URI: http://site.test/2  x\r\n" in head
    assert http == b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2"
    assert rest == b"\r\n" + b"\r\n\r\n"


def test_archives_of_no_pages(spark, pages, tmp_path):
    warc.write_archives(pages.limit(0), str(tmp_path / "a"))
    assert warc.archived(spark, str(tmp_path / "a")).count() == 0


def test_page_archives(spark, odd_dir):
    got = warc.page_archives(spark, odd_dir)
    assert got.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert found(got) == expected(spark.read.parquet(f"{odd_dir}/pages.parquet").collect())
