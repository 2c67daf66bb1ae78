"""Distributed reads and writes of WARC archives compressed with a shared Zstandard dictionary."""

import io
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.files import CommitLog, Location, MissingInputError
from gaugeflow.llm.shuffles import get_shuffle_partitions, with_group_aggregates
from gaugeflow.llm.task_files import resolve_uri, whole_file
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.llm.warc_format import (
    Page,
    build_dictionary_frame,
    build_info_record,
    payload_digest,
    read_fields,
    read_records,
    build_response_record,
    build_revisit_record,
)

_INDEX_SCHEMA = "page_id bigint, url string, record_type string, file string, offset bigint, length bigint"
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint,
    refers_to bigint, payload binary
"""
# Minimum sample count and dictionary size accepted by the dictionary trainer.
_MIN_SAMPLES, _MIN_DICTIONARY_BYTES = 16, 1024


@dataclass(frozen=True)
class ArchiveSettings:
    """Compression and file size settings for WARC archives.

    The dictionary is trained on at most ``sample_records`` records, with each payload truncated to
    ``sample_bytes``. The writer rolls over to a new file once the current one reaches ``file_bytes``.
    """

    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 1000
    sample_bytes: int = 16_384
    file_bytes: int = 1 << 30


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row to a new ``output_dir`` subfolder.

    Each ``.warc.zst`` file starts with the dictionary in a skippable frame, and each record is an
    independently readable frame. Payloads are deduplicated: the page with the smallest id gets the
    response record and the rest get revisit records. Records are dated ``captured_at``, which
    defaults to now.

    Returns the index: ``page_id``, ``url``, ``record_type``, ``file``, ``offset`` and ``length``.
    The index is stored alongside the archives, and a single commit publishes both. Nothing is
    visible to readers before the commit, so an interrupted write can simply be rerun. Committed
    output is never overwritten. Fails fast if PyArrow can't access ``output_dir``.

    Null html is written as an empty payload, and payloads are never truncated. A missing URL
    becomes ``about:blank``. Null ids sort last, ties are broken by URL, and only one of a set of
    duplicate rows can be the response. Other columns are ignored; empty input produces no archives.
    """
    spark = pages_df.sparkSession
    root = Location(spark, str(output_dir))
    commit_log = CommitLog(root)
    attempt_id = uuid.uuid4().hex
    if commit_log.latest():
        raise FileExistsError(f"There are archives in {root.uri} already")
    resolve_uri(root.make_folder())
    subdirs = {prefix: f"{prefix}-{attempt_id}" for prefix in ("archives", "index")}
    archive_dir = (root / subdirs["archives"]).make_folder()
    index_dir = root / subdirs["index"]
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    payloads_df = pages_df.select(
        F.struct(page_id.alias("page_id"), url.alias("url")).alias("page"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    writer = _ArchiveWriter(
        archive_dir, date, _train_dictionary(payloads_df, date, settings), settings
    )
    map_partitions(
        _with_originals(payloads_df), writer.write, _INDEX_SCHEMA
    ).write.parquet(index_dir.uri)
    commit_log.add(subdirs, after=None)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.uri)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from the files listed in the ``input_dir`` index.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest`` and ``payload_bytes``, plus
    ``payload`` for responses and ``refers_to`` (the original page's id) for revisits. The job fails
    on a corrupt record, a payload digest mismatch or a missing file.
    """

    def read_partition(file_rows: Rows) -> Rows:
        for (file_name,) in file_rows:
            file_system, path = resolve_uri(f"{archive_dir}/{file_name}")
            with file_system.open_input_file(path) as file:
                for fields, block in read_records(file):
                    if fields["warc-type"] in ("response", "revisit"):
                        yield _record_to_row(fields, block)

    root = Location(spark, str(input_dir))
    if not (commit := CommitLog(root).latest()):
        raise MissingInputError(f"No archives have been completed in {root.uri}")
    archive_dir = root.file_system.makeQualified(
        (root / commit["archives"]).path
    ).toString()
    files_df = (
        spark.read.schema("file string")
        .parquet((root / commit["index"]).uri)
        .distinct()
    )
    return map_partitions(
        files_df.repartition(get_shuffle_partitions(files_df)),
        read_partition,
        _RECORD_SCHEMA,
    )


def _train_dictionary(df: DataFrame, date: str, settings: ArchiveSettings) -> bytes:
    page_hash = F.xxhash64("page")
    sample_modulus = max(1, df.count() // (2 * settings.sample_records))
    payload = F.substring("payload", 1, settings.sample_bytes).alias("payload")
    truncated_df = df.select("page", payload)
    sampled_df = truncated_df.filter(page_hash % sample_modulus == 0).orderBy(
        page_hash, "payload"
    )
    sample = sampled_df.take(settings.sample_records) or truncated_df.take(
        settings.sample_records
    )
    if not sample:
        return b""
    records = [
        build_response_record(Page(*row.page), bytes(row.payload), date)
        for row in sample
    ]
    dict_size = min(settings.dictionary_bytes, sum(map(len, records)) // 10)
    records *= -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        max(dict_size, _MIN_DICTIONARY_BYTES), records, k=512, d=8
    )
    return dictionary.as_bytes()


def _with_originals(df: DataFrame) -> DataFrame:
    """Add the original page to each duplicate payload, in a row order that is stable on retries."""
    first_page = F.min(F.struct(F.col("page.page_id").isNull(), "page"))["page"]
    hashed_df = df.withColumn("digest", F.sha2("payload", 256))
    joined_df = with_group_aggregates(
        hashed_df, ["digest"], {"original": first_page}, spread_by="page"
    )
    # Include the page in the partition keys so the window doesn't reintroduce the join's skew.
    dedup_window = Window.partitionBy("digest", "salt", "page").orderBy("page")
    is_response = (F.col("page") == F.col("original")) & (
        F.row_number().over(dedup_window) == 1
    )
    original = F.when(~is_response, F.col("original")).alias("original")
    return joined_df.select("page", "payload", original).withColumn(
        "part", F.spark_partition_id()
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    dictionary: bytes
    settings: ArchiveSettings

    def write(self, rows: Rows) -> Rows:
        """Write one partition to archive files and yield an index row per record."""
        for file_number, first_row in enumerate(rows):
            file_name = f"pages-{first_row[-1]:05d}-{file_number:04d}.warc.zst"
            yield from self._fill_file(file_name, chain([first_row], rows))

    def _fill_file(self, file_name: str, rows: Rows) -> Rows:
        compress = zstandard.ZstdCompressor(
            self.settings.level,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        ).compress
        with whole_file(self.folder, file_name) as file:
            offset = file.write(build_dictionary_frame(self.dictionary))
            offset += file.write(compress(build_info_record(file_name, self.date)))
            for page, payload, original, _ in rows:
                page = Page(**page)
                if original is None:
                    record_type, record = "response", build_response_record(
                        page, payload, self.date
                    )
                else:
                    record_type, location = (
                        "revisit",
                        f"{self.folder}/{file_name}#{offset}",
                    )
                    record = build_revisit_record(
                        page, payload, self.date, Page(**original), location
                    )
                length = file.write(compress(record))
                yield *page, record_type, file_name, offset, length
                offset += length
                if offset >= self.settings.file_bytes:
                    break


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    http_response = io.BytesIO(block)
    payload_size = int(read_fields(http_response)["content-length"])
    record_type = fields["warc-type"]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = http_response.read() if record_type == "response" else None
    if payload is not None and (len(payload), payload_digest(payload)) != (
        payload_size,
        digest,
    ):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return (
        page_id,
        fields["warc-target-uri"],
        record_type,
        digest,
        payload_size,
        refers_to,
        payload,
    )
