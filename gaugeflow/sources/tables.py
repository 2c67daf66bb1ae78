"""Input table schemas, with batch and streaming readers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeflow.files import Location, MissingInputError

SCHEMAS = {
    "stations": "site_id string, basin_id bigint, site_role string, site_name string",
    "rain_locations": (
        "location_id bigint, basin_id bigint, series string, lat double, lon double, "
        "time_zone string"
    ),
    "board_targets": (
        "target string, display_name string, unit string, source_target string, ratio double"
    ),
    "gauge_readings": (
        "site_id string, code string, ts timestamp, value double, qualifier string, "
        "fetched_at timestamp"
    ),
    "rain_readings": (
        "location_id bigint, local_time timestamp_ntz, precip_mm double, fetched_at timestamp"
    ),
    "gauge_payloads": "payload_id bigint, site_id string, fetched_at timestamp, body string",
    "rain_payloads": "payload_id bigint, location_id bigint, fetched_at timestamp, body string",
    "outlook_payloads": "payload_id bigint, basin_id bigint, fetched_at timestamp, body string",
    "rating_downloads": "download_id bigint, site_id string, fetched_at timestamp, body string",
    "rating_params": "params_id bigint, site_id string, saved_at timestamp, body string",
    "published_forecasts": (
        "document_id bigint, basin_id bigint, published_at timestamp, body string"
    ),
    "network_files": "file_id bigint, basin_id bigint, exported_at timestamp, body string",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Malformed rows in a manually maintained CSV should fail the job instead of becoming nulls.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class Inputs:
    """A folder of input tables, each read from the first of these formats that exists.

    * ``NAME.parquet``: a Parquet file or folder.
    * ``NAME.csv``: a CSV file or folder with headers, suitable for manually maintained tables.
    * ``NAME.raw/SOURCE/*``: for tables with a ``body`` column, one file per downloaded body, in a
      folder named after its site, location or basin ID. The file's modification time is used as
      the row's timestamp.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Location(spark, str(data_dir))

    def read(self, name: str) -> DataFrame:
        """Read a required table, raising ``MissingInputError`` if it doesn't exist."""
        return self._load(self.spark.read, name)

    def has(self, name: str) -> bool:
        """Check whether the table exists in any supported format."""
        return self._form(name) is not None

    def read_optional(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read(name)
            if self.has(name)
            else create_small_df(self.spark, [], SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # By default a stream ignores files that are a week older than the newest it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, name)

    def files(self, name: str) -> DataFrame:
        """Return one ``_metadata`` row per file in the table, without opening the files."""
        file_format = self._required_form(name)
        location = self._folder / (
            f"{name}.raw/*" if file_format == "raw" else f"{name}.{file_format}"
        )
        return self.spark.read.load(location.uri, "binaryFile", _FILE_SCHEMA).select(
            "_metadata"
        )

    def _form(self, name: str) -> str | None:
        formats = (
            ("parquet", "csv", "raw") if "body" in SCHEMAS[name] else ("parquet", "csv")
        )
        return next(
            (fmt for fmt in formats if (self._folder / f"{name}.{fmt}").exists()), None
        )

    def _required_form(self, name: str) -> str:
        file_format = self._form(name)
        if file_format is None:
            raise MissingInputError(
                f"The input table {name} doesn't exist in {self._folder.uri}"
            )
        return file_format

    def _load(self, reader: DataFrameReader | DataStreamReader, name: str) -> DataFrame:
        file_format = self._required_form(name)
        if file_format == "raw":
            binary_reader = reader.format("binaryFile").schema(_FILE_SCHEMA)
            return _to_landing_rows(
                binary_reader.load((self._folder / f"{name}.raw/*").uri), SCHEMAS[name]
            )
        if file_format == "csv":
            reader = reader.options(**_STRICT_CSV_OPTIONS)
        # A stream's literal path must be a folder, whereas a glob pattern may also match a file.
        suffix = (
            f"{{{file_format}}}"
            if isinstance(reader, DataStreamReader)
            else file_format
        )
        return reader.load(
            (self._folder / f"{name}.{suffix}").uri, file_format, SCHEMAS[name]
        )


def _to_landing_rows(files_df: DataFrame, schema: str) -> DataFrame:
    """Map binary files to a landing table schema with ID, source, timestamp and body columns."""
    source_id = F.element_at(F.split("path", "/"), -2)
    values = [
        F.xxhash64("path"),
        source_id,
        F.col("modificationTime"),
        F.col("content"),
    ]
    fields = StructType.fromDDL(schema)
    return files_df.select(
        *[v.cast(f.dataType).alias(f.name) for v, f in zip(values, fields)]
    )
