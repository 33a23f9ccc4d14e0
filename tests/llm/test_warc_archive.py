"""Archives: an exact round trip, one stored copy of equal payloads, and range reads."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.llm import warc_archive
from tillroll.session import ship_package


def test_round_trip(spark, scratch):
    ship_package(spark)
    pages = [
        (1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2", "<p>one</p>"), (3, None, None),
        (4, "http://a.example/\n4", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (6, "v", "long " * 50_000), (6, "v", "long " * 50_000),
    ]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, offset int").repartition(3)
    index = warc_archive.write_archive(table, f"{scratch}/archive")
    rows = sorted(warc_archive.read_records(index, f"{scratch}/archive").collect())
    assert [r["page_id"] for r in rows] == [1, 2, 3, 4, 5, 6, 6]
    assert [r["refers_to"] for r in rows] == [2, None, 4, None, None, None, None]
    for row, (page_id, url, html) in zip(rows, pages):
        payload = (html or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == ("response" if row["refers_to"] is None else "revisit")
        assert row["payload"] == (None if row["refers_to"] else payload.decode())

    one = index.where("page_id = 5").first()
    with open(f"{scratch}/archive/{one['file']}", "rb") as archive:
        whole = archive.read()
    assert gzip.decompress(whole).startswith(b"WARC/1.1\r\n")
    assert warc_archive.parse_record(whole[one["offset"] : one["offset"] + one["length"]])["page_id"] == 5
    picked = warc_archive.read_records(index.where("page_id in (1, 5)"), f"{scratch}/archive", payloads=False).collect()
    assert sorted(r["page_id"] for r in picked) == [1, 5] and {r["payload"] for r in picked} == {None}


def test_small_payloads_are_stored_each(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    index = warc_archive.write_archive(pages, f"{scratch}/archive", min_bytes=3)
    assert {r["page_id"]: r["refers_to"] for r in index.collect()} == {1: None, 2: None, 3: 4, 4: None}
    none = warc_archive.write_archive(pages.limit(0), f"{scratch}/empty")
    assert warc_archive.read_records(none, f"{scratch}/empty").count() == 0


def test_reading_is_shared_by_tasks_and_record_ids_are_unique(spark, scratch):
    ship_package(spark)
    rng = random.Random(1)
    rows = [(None if i % 9 == 0 else i // 2, "u", "".join(rng.choices("abcdefghij", k=5000)) if i % 3 else "same") for i in range(1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc_archive.write_archive(pages, scratch + "/warc")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    read = warc_archive.read_records(index, scratch + "/warc", task_bytes=200_000)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and len(sizes) > 1
    ids = []
    for file in Path(scratch, "warc").glob("*.warc.gz"):
        ids += re.findall(rb"WARC-Record-ID: (\S+)", gzip.decompress(file.read_bytes()))
    assert len(ids) == len(set(ids)) == 1200
