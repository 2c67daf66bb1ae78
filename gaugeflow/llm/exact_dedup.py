"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.files import CommitLog, Location
from gaugeflow.llm import texts
from gaugeflow.llm.shuffles import with_group_aggregates
from gaugeflow.session import materialize


class DigestIndex:
    """Persistent index of each seen text's SHA-256 ``digest``, ``keep_id`` and ``batch_id``.

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. Joins shuffle only a
    batch's distinct digests, never the index itself. The bucket count is fixed when the folder is
    first used and defaults to the session's shuffle partition count. Later sessions can reopen the
    folder, but concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        location = Location(spark, str(folder))
        commit_log = CommitLog(location)
        metadata = {
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        }
        self.buckets = (commit_log.latest() or commit_log.add(metadata, after=None))[
            "buckets"
        ]
        uri = location.file_system.makeQualified(location.path).toString()
        self._spark = spark
        self._location = uri.replace("\\", "\\\\").replace("'", "\\'")

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._in_catalog() as table:
            return self._spark.table(table)

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Add ``keep_id`` to distinct, already indexed ``digests`` using a bucketed join."""
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the distinct ``digests`` not yet indexed, using a sort-merge anti-join."""
        # Materialize so the optimizer can't push the join below the upstream deduplication.
        return materialize(digests).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append new digests with their ``keep_id`` and ``batch_id``, one sorted file per bucket."""
        new_digests = self.unseen(digests.select("digest", "keep_id", "batch_id"))
        with self._in_catalog() as table:
            new_digests.write.insertInto(table)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark only reads bucketing metadata from a catalog. Dropping the table keeps its files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, batch_id STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self._location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def mark_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch_id: str | None = None
) -> DataFrame:
    """Add a batch of documents to ``index`` and flag which rows to keep.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space.
    For a new text, the row with the smallest id in the batch is kept. For a text indexed by an
    earlier batch, no row is kept, even one with the same id. The operation is idempotent: retrying
    a batch leaves the index unchanged and returns the same result. Batches are identified by
    ``batch_id``, which defaults to a fingerprint of the batch's ids and texts.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in
    the batch with that text), ``kept`` and ``text_sha256``.

    Null texts are treated as empty, and null ids sort last. Among rows with the same id and text,
    exactly one is kept. Texts are hashed in full, regardless of length. Other columns are ignored,
    and an empty batch returns no rows.
    """
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return _resolve_duplicates(docs, index, batch_id).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch_id: str | None = None
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their columns."""
    kept_keys = (
        _resolve_duplicates(docs, index, batch_id).filter("kept").select("identity")
    )
    rows = docs.select(_row_key(), texts.row_struct()).dropDuplicates(["identity"])
    return rows.join(kept_keys, "identity", "left_semi").select("row.*")


def _row_key() -> Column:
    """Build a null-safe join key that distinguishes rows sharing an id."""
    # Keep the hash nullable to match the schema read from Parquet; a cast would add a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    return F.struct(texts.doc_id(), text_hash).alias("identity")


def _resolve_duplicates(
    docs: DataFrame, index: DigestIndex, batch_id: str | None
) -> DataFrame:
    digest = F.unhex(F.sha2(texts.normalize_whitespace(), 256)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialize(docs.select(texts.doc_id(), _row_key(), digest, row_id))
    fingerprint = F.sum(F.xxhash64("doc_id", "digest").cast("decimal(28, 0)"))
    batch = F.lit(batch_id or str(rows.agg(fingerprint).first()[0]))
    index.add(
        rows.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), batch.alias("batch_id")
        )
    )

    first_row_id = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "serial"))[
        "serial"
    ]
    enriched = with_group_aggregates(
        rows,
        ["digest"],
        {"group_size": F.count("*"), "first_serial": first_row_id},
        spread_by="serial",
        refine=index.look_up,
    )
    is_first = (F.col("serial") == F.col("first_serial")) & F.col(
        "batch_id"
    ).eqNullSafe(batch)
    return enriched.withColumn(
        "kept", is_first & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
