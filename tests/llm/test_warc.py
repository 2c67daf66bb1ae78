"""Tests for WARC archive round trips and file layout compatibility with other readers."""

import base64
import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from gaugeflow.files import MissingInputError
from gaugeflow.llm.jobs import archive_pages, read_table
from gaugeflow.llm.warc import ArchiveSettings, read_archives, write_archives
from gaugeflow.sources.tables import create_small_df
from tests.compare import rows
from tests.llm.corpus import with_colliding_columns, make_text
from tests.support import SimulatedStop, stopping_after

pytestmark = pytest.mark.side_by_side


def make_pages(spark, page_rows):
    return with_colliding_columns(
        create_small_df(spark, page_rows, "page_id bigint, url string, html string")
    )


def sha1_base32(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_all_sample_pages_round_trip(spark, data_dir):
    page_rows = rows(read_table(spark, data_dir, "pages").select("page_id", "html"))
    expected = [
        (page_id, len(html.encode()), sha1_base32(html), "response", None)
        for page_id, html in page_rows
    ]
    assert rows(archive_pages(spark, data_dir)) == expected


def test_edge_case_pages_round_trip_and_duplicates_refer_to_smallest_id(
    as_if_large, tmp_path
):
    # Synthetic pages that mimic WARC record headers and delimiters.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é😀"
    long_html = make_text(300_000, 1)
    page_rows = [
        (5, "http://a.example/", warc_like_html),
        (2, "http://b.example/x y\r\nWARC-Type: fake", warc_like_html),
        (None, "http://c.example/", warc_like_html),
        (7, None, None),
        (8, "", ""),
        *[(9, "http://d.example/", long_html)] * 2,
    ]
    write_archives(make_pages(as_if_large, page_rows), tmp_path / "with space")
    records = read_archives(as_if_large, tmp_path / "with space")
    assert rows(records.select("page_id", "record_type", "refers_to", "payload")) == [
        (2, "response", None, warc_like_html.encode()),
        (5, "revisit", 2, None),
        (7, "response", None, b""),
        (8, "revisit", 7, None),
        (9, "response", None, long_html.encode()),
        (9, "revisit", 9, None),
        (None, "revisit", 2, None),
    ]
    expected_metadata = {
        (page_id, len((html or "").encode()), sha1_base32(html or ""))
        for page_id, _, html in page_rows
    }
    assert (
        set(rows(records.select("page_id", "payload_bytes", "payload_digest")))
        == expected_metadata
    )
    urls = dict(rows(records.select("page_id", "url")))
    assert (urls[2], urls[7]) == (
        "http://b.example/x%20y%0D%0AWARC-Type:%20fake",
        "about:blank",
    )


def test_each_record_is_a_separate_zstd_frame_using_the_file_dictionary(
    spark, data_dir, tmp_path
):
    pages_df = read_table(spark, data_dir, "pages")
    warc_date = datetime(2025, 1, 2, tzinfo=timezone.utc)
    index = write_archives(
        pages_df, tmp_path, warc_date, ArchiveSettings(file_bytes=100_000)
    ).collect()
    assert len(index) == pages_df.count()
    (archive_dir,) = tmp_path.glob("archives-*")
    assert {row.file for row in index} == {file.name for file in archive_dir.iterdir()}
    assert len({row.file for row in index}) > 1

    size_without_dictionary = 0
    for row in index:
        content = (archive_dir / row.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[row.offset : row.offset + row.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in record
        assert b"Page-ID: %d\r\n" % row.page_id in record
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(row.length for row in index) < 0.8 * size_without_dictionary


def test_reading_truncated_file_raises(spark, tmp_path):
    write_archives(
        make_pages(spark, [(1, "http://a.example/", make_text(5000, 1))]), tmp_path
    )
    (file,) = tmp_path.glob("archives-*/*")
    # Deliberately truncate the file.
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, tmp_path).collect()


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    pages_df = make_pages(spark, [(n, None, make_text(9, n)) for n in range(3)])
    with pytest.raises(SimulatedStop), stopping_after(0, tmp_path):
        write_archives(pages_df, tmp_path)
    with pytest.raises(MissingInputError):
        read_archives(spark, tmp_path)
    write_archives(pages_df, tmp_path)
    assert rows(read_archives(spark, tmp_path).select("page_id")) == [(0,), (1,), (2,)]


def test_write_fails_fast_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./out", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="can't open"):
        write_archives(make_pages(spark, []), "viewfs://crawl/out/today")


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    assert write_archives(make_pages(spark, []), tmp_path).count() == 0
    assert read_archives(spark, tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, []), tmp_path)


def test_skewed_payload_is_written_by_more_tasks_than_salt_buckets(spark, tmp_path):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.shuffle.partitions", "130")
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
    )
    duplicates_df = skew_session.range(2000, numPartitions=2).selectExpr(
        "id AS page_id",
        "concat('https://example.org/', id) AS url",
        "'<p>Not found</p>' AS html",
    )
    index = write_archives(duplicates_df, tmp_path / "copies").collect()
    assert sorted(record.page_id for record in index) == list(range(2000))
    assert [record.page_id for record in index if record.record_type == "response"] == [
        0
    ]
    assert len({record.file for record in index}) > 64
