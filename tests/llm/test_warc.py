import pytest

from domusight.llm import warc


def test_pages_come_back_whole(spark, scratch):
    long = "é漢 text\r\n\r\nWARC/1.1\r\n" * 9_000
    rows = [(5, "http://a/", "same"), (3, "http://b/ x", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (4, "v", long), (6, "w", long),
            (None, "n", "same"), (None, "n", "only here"), (7, "r", "twice"), (7, "r", "twice"), (8, "l", "x" * 200_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, type int").repartition(3)
    warc.write_archives(pages, f"{scratch}/warc")
    found = warc.read_archives(spark, f"{scratch}/warc").collect()
    seen = sorted((r.source_id or 0, r.type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in found)
    size = len(long.encode())
    assert seen == sorted([
        (3, "response", None, 4, "same"), (5, "revisit", 3, 4, None), (9, "revisit", 3, 4, None), (0, "revisit", 3, 4, None), (0, "response", None, 9, "only here"),
        (1, "response", None, 0, ""), (2, "revisit", 1, 0, None), (4, "response", None, size, long), (6, "revisit", 4, size, None),
        (7, "response", None, 5, "twice"), (7, "response", None, 5, "twice"), (8, "response", None, 200_000, "x" * 200_000)], key=lambda r: r[:4])
    assert {r.digest for r in found if r.payload_bytes == 0} == {"3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}


def test_chunks():
    for size in (0, 1, 15, 16, 17, 50):
        payload = bytes(range(size))
        assert warc.dechunked(warc.chunked(payload, 16)) == payload
    with pytest.raises(ValueError):
        warc.dechunked(b"3\r\nabcd\r\n0\r\n\r\n")


def test_lost_segment_is_an_error(spark, scratch):
    records = list(warc.page_records("1", 1, "u", b"y" * 200_000, None))
    assert len(records) > 3
    broken = spark.createDataFrame([((records[0] + b"\r\n\r\n" + records[-1]).decode(),)], "value string")
    broken.write.option("lineSep", "\r\n\r\n").text(f"{scratch}/warc")
    with pytest.raises(Exception, match="segments missing"):
        warc.read_archives(spark, f"{scratch}/warc").collect()


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert warc.read_archives(spark, f"{scratch}/warc").count() == 0
