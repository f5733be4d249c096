import base64
import hashlib
from pathlib import Path

from cartwheel.llm.warc import read_archive, read_index, write_archive


def test_round_trip_with_records_inside_payloads(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = {1: "<p>é ü</p>\r\n\r\n", 2: None, 3: "", 4: f"a {inner} b", 5: "<p>é ü</p>\r\n\r\n", 6: inner * 3,
             7: "x" * 200_000, 9: inner * 3}
    table = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y", t) for i, t in pages.items()],
                                  "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        write_archive(table.coalesce(2), f"{scratch}/warc")
        rows = {r.page_id: r for r in read_archive(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == sorted(pages)
    first = {}
    for i, text in sorted(pages.items()):
        payload = (text or "").encode()
        known = first.setdefault(payload, i)
        r = rows[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if known == i else ("revisit", known))
        assert r.payload == ((text or "") if known == i else "")


def test_no_pages_and_repeated_rows(spark, scratch):
    table = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "b")], "page_id long, url string, html string")
    write_archive(table, f"{scratch}/some")
    rows = read_archive(spark, f"{scratch}/some").collect()
    assert sorted((r.page_id or 0, r.record_type, r.payload) for r in rows) == [
        (0, "response", "b"), (1, "response", "a"), (1, "response", "a")]
    write_archive(table.limit(0), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0


def test_damaged_payloads_show_in_the_measured_digest(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "good text"), (2, "u", "good text"), (3, "u", "other")], "page_id long, url string, html string")
    write_archive(pages.coalesce(1), f"{scratch}/warc")
    part = next(Path(f"{scratch}/warc").glob("part-*"))
    part.write_bytes(part.read_bytes().replace(b"good text", b"gone text"))  # damaged on purpose for this test
    next(Path(f"{scratch}/warc").glob(".part-*.crc")).unlink()
    found = {r.page_id: r for r in read_index(spark, f"{scratch}/warc").collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in found.items()} == {
        1: (9, digest(b"gone text")), 2: (9, digest(b"gone text")), 3: (5, digest(b"other"))}
