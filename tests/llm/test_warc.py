import base64
import hashlib

from orderlens.llm.warc import page_records, read_archives, write_archives
from orderlens.paths import fresh_output_dir

DATE = "2024-01-01T00:00:00Z"


def expected(pages, least):
    newest = {}
    for page_id, _, html in pages:
        newest[html or ""] = max(newest.get(html or "", page_id), page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original = newest[html or ""]
        revisit = len(payload) >= least and page_id != original
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if revisit else "response", original if revisit else None


def test_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [
        "<p>a</p>", "<p>a</p>", "", None, inner, f"x{inner}{inner}", "WARC/1.1\r\n", "é\r\n\r\n😀\n", "\r\n", "\n\r",
        "y" * 200_000, "<p>a</p>", "\x00\x01", "WARC/1.1", "Content-Length: 5\r\n\r\nWARC/1.1\r\nContent-Length: x",
    ]
    pages = [(i, f"http://a.b/{i} c\r\nX: y" if i % 3 else None, html) for i, html in enumerate(payloads)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    for least in (0, 5):
        path = fresh_output_dir(spark, "test-warc")
        write_archives(table, path, DATE, least)
        assert sorted(map(tuple, page_records(read_archives(spark, path)).collect())) == sorted(expected(pages, least))


def test_files_split_between_tasks(spark, words):
    pages = [(i, "u", f"{words(50, i)} WARC/1.1\r\n {words(50, -i)}") for i in range(200)]
    path = fresh_output_dir(spark, "test-warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, DATE)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = sorted(map(tuple, page_records(read_archives(spark, path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(expected(pages, 0))


def test_empty_table(spark):
    path = fresh_output_dir(spark, "test-warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, DATE)
    assert page_records(read_archives(spark, path)).count() == 0
