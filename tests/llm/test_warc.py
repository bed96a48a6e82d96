import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from parcelscope.llm import queries, sql
from parcelscope.llm.warc import ArchiveLayout, read_warc, write_warc
from tests.llm.corpus import prose, table
from tests.llm.plain_sql import assert_matches_sql
from tests.support import collect_by_key, rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ArchiveLayout(max_file_bytes=4000, min_shards=3)


def create_pages_df(spark):
    pages = [
        (n * 7 - 90, f"https://example.com/{n}", prose(n % 25, 200)) for n in range(60)
    ]
    return table(spark, PAGES_SCHEMA, pages)


def read_archive_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_cases_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, either_size
):
    large_html = "é" * 500
    below_threshold_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (1, "http://a.example/\r\nWARC-Type: x é", large_html),
        (1, "http://a.example/\r\nWARC-Type: x é", large_html),
        (9, None, large_html),
        (4, "", large_html),
        (None, "http://b.example/", large_html),
        (2, "http://c.example/", below_threshold_html),
        (3, "http://c.example/", below_threshold_html),
        (5, "http://d.example/", None),
        (6, "http://e.example/", warc_like_html),
        (2**62, "http://f.example/", "long " * 600_000),
    ]
    write_warc(table(spark, PAGES_SCHEMA, pages), str(tmp_path), SMALL_FILES_LAYOUT)
    records = read_warc(spark, str(tmp_path)).collect()

    assert sorted(str(r.page_id) for r in records) == sorted(
        str(page[0]) for page in pages
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    for record in records:
        payload = payloads[record.page_id]
        is_revisit = record.page_id in (1, 4)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (record.record_type, record.refers_to, record.payload) == (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
    assert {r.url for r in records if r.page_id in (4, 9)} == {"about:blank"}


def test_files_are_sorted_rolled_and_listed_in_the_manifest(spark, tmp_path):
    manifest = write_warc(create_pages_df(spark), str(tmp_path), SMALL_FILES_LAYOUT)
    files = read_archive_bytes(tmp_path)

    assert collect_by_key(manifest, "file", "bytes", "sha256") == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len({name.split("-")[1] for name in files}) == 3 < len(files)
    assert max(map(len, files.values())) <= 4000
    assert not list(tmp_path.glob("*.open"))
    lines = b"".join(map(gzip.decompress, files.values())).decode().split("\r\n")

    def get_headers(field: str) -> list[str]:
        return [
            line.partition(": ")[2] for line in lines if line.startswith(f"{field}: ")
        ]

    assert list(map(int, get_headers("Page-ID"))) == [n * 7 - 90 for n in range(60)]
    assert len(set(get_headers("WARC-Record-ID"))) == 60
    assert (
        set() < set(get_headers("WARC-Refers-To")) < set(get_headers("WARC-Record-ID"))
    )


def test_bytes_do_not_depend_on_partitioning(spark, tmp_path):
    write_warc(create_pages_df(spark), str(tmp_path / "a"), SMALL_FILES_LAYOUT)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_warc(
            create_pages_df(spark).repartition(5),
            str(tmp_path / "b é"),
            SMALL_FILES_LAYOUT,
        )
    assert (
        read_archive_bytes(tmp_path / "a") == read_archive_bytes(tmp_path / "b é") != {}
    )


def test_ignores_files_from_interrupted_run_and_detects_corruption(spark, tmp_path):
    # Simulate corrupt files left by an interrupted run.
    (tmp_path / "shard-000000-00000.warc.gz").write_bytes(b"half")
    (tmp_path / "shard-000099-00000.warc.gz").write_bytes(b"stray")
    write_warc(create_pages_df(spark), str(tmp_path), SMALL_FILES_LAYOUT)
    assert read_warc(spark, str(tmp_path)).count() == 60
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark), str(tmp_path), SMALL_FILES_LAYOUT)

    first_file = tmp_path / "shard-000000-00000.warc.gz"
    corrupted = gzip.decompress(first_file.read_bytes()).replace(b"200 OK", b"200 KO")
    first_file.write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert rows(write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path))) == []
    assert rows(read_warc(spark, str(tmp_path))) == []


def test_round_trip_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), data_dir, sql.WARC_RECORDS
    )
