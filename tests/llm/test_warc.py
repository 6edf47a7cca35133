"""Archives are read back to the pages they were written from; the pages are made up for these tests."""

import base64
import hashlib

from tallyflow.llm import warc

PAGES = [
    (1, "u", "a"), (2, None, "a"), (3, "x\r\ny", "\r\n\r\n"), (4, "é", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\nü\r\n\r\nWARC/1.1\r\n"),
    (5, "", "\r\n"), (6, "b", None), (7, "b", ""), (8, "c", "日本 \n\n"), (9, "c", "a"), (9, "c", "a"), (-3, "c", "a"), (2, "z", "other"),
    (9, "c", "shared by id 9"), (10, "c", "shared by id 9"), (11, "long", "y" * 3_000_000),
]


def expected(pages, least_bytes=0):
    payloads, first = [(i, (html or "").encode()) for i, _, html in pages], {}
    for i, payload in payloads:
        first[payload] = min(i, first.get(payload, i))
    rows = []
    for i, payload in payloads:
        copy = len(payload) >= least_bytes and first[payload] != i
        rows.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "revisit" if copy else "response", first[payload] if copy else None))
    return sorted(rows, key=str)


def read_back(spark, path):
    records = warc.original_payloads(warc.read_archive(spark, path))
    return sorted((tuple(row) for row in records.drop("url").collect()), key=str)


def test_round_trip(spark, tmp_dir):
    pages = spark.createDataFrame([(*page, 1) for page in PAGES], "page_id long, url string, html string, uses int")
    for parts in (1, 5):
        path = f"{tmp_dir}/{parts}"
        warc.archive_pages(pages.repartition(parts), path)
        assert read_back(spark, path) == expected(PAGES)
        responses = warc.read_archive(spark, path).where("record_type = 'response'").collect()
        assert sorted({row.payload for row in responses}) == sorted({html or "" for _, _, html in PAGES})
        assert {row.url for row in responses if row.capture_id == 3} == {"x%0D%0Ay"}


def test_small_payloads_are_kept(spark, tmp_dir):
    warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_dir}/a", least_bytes=2)
    assert read_back(spark, f"{tmp_dir}/a") == expected(PAGES, 2)


def test_shared_payload_beside_many_others(spark, tmp_dir):
    pages = [(i, "u", "shared" if i % 3 == 0 else f"page {i // 2}") for i in range(4000)]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_dir}/a")
    assert read_back(spark, f"{tmp_dir}/a") == expected(pages)


def test_split_files(spark, tmp_dir):
    # Line breaks at the end of a payload look like the beginning of the end of a record.
    pages = [(i, f"u{i}", "z" * (i * 37 % 900) + "\r\n" * (i % 4) + "WARC/1.1\r\n" * (i % 3)) for i in range(3000)]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), f"{tmp_dir}/a", compression="none")
    sizes = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (3001, 70_000):
            for name in sizes:
                spark.conf.set(name, size)
            assert read_back(spark, f"{tmp_dir}/a") == expected(pages)
    finally:
        for name, size in sizes.items():
            spark.conf.set(name, size)


def test_empty_and_null(spark, tmp_dir):
    schema = "page_id long, url string, html string"
    warc.archive_pages(spark.createDataFrame([], schema), f"{tmp_dir}/empty")
    assert read_back(spark, f"{tmp_dir}/empty") == []
    warc.archive_pages(spark.createDataFrame([(None, "u", "a"), (1, "u", "a")], schema), f"{tmp_dir}/null")
    assert [(row[0], row[3]) for row in read_back(spark, f"{tmp_dir}/null")] == [(1, "response"), (None, "response")]
