"""Reading and writing wide CSV files: a timestamp column followed by one column per series."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import MEASURE_BY_CODE
from gaugeflow.files import CommitLog, Location, MissingInputError
from gaugeflow.functions.clock import utc_date
from gaugeflow.functions.parsing import (
    finite_or_null,
    parse_export_time,
    parse_number,
    split_lines,
)
from gaugeflow.sources.bodies import prevent_filter_pushdown
from gaugeflow.sources.small_files import get_local_path, read_files, write_lines

_CSV_OPTIONS = {"header": "true", "timeZone": "UTC"}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def parse_csv_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot raw CSV bodies into one row per numeric cell in the stage and flow columns.

    Each file has its own header, so cells are matched to column names by position per file. Adds
    ``line_no``, ``ts``, ``column_no``, ``series`` and ``value``.
    """
    metadata_cols = files_df.drop("body").columns
    header = F.split(F.regexp_extract("body", r"\A([^\n]*?)\r?\n", 1), ",")
    numbered_lines = F.posexplode(split_lines(F.col("body"))).alias("line_no", "line")
    lines_df = (
        files_df.withColumn("header", prevent_filter_pushdown(header))
        .select(*metadata_cols, "header", numbered_lines)
        .filter(F.col("line_no") > 0)
        .withColumn(
            "ts",
            prevent_filter_pushdown(
                parse_export_time(F.substring_index("line", ",", 1))
            ),
        )
        .filter(F.col("ts").isNotNull())
    )
    cells_df = lines_df.select(
        "*", F.posexplode(F.split("line", ",")).alias("column_no", "cell")
    )
    return (
        cells_df.withColumn("series", F.get("header", "column_no"))
        .filter((F.col("column_no") > 0) & (F.col("cell") != ""))
        .filter(F.col("series").rlike(rf"_({'|'.join(MEASURE_BY_CODE.values())})\z"))
        .withColumn("value", prevent_filter_pushdown(parse_number(F.col("cell"))))
        .filter(F.col("value").isNotNull())
        .select(*metadata_cols, "line_no", "ts", "column_no", "series", "value")
    )


def read_series_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read wide CSV files, applying ``schema`` by column position and ignoring header names.

    Timestamps without an offset are treated as UTC, and non-finite numbers become null.
    """
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    return df.withColumns(
        {n: finite_or_null(F.col(n)) for n, dtype in df.dtypes if dtype == "double"}
    )


def _write_by_basin(sorted_df: DataFrame, folder: Location) -> None:
    options = {**_CSV_OPTIONS, "timestampFormat": _TIME_FORMAT}
    if not (root := get_local_path(folder)):
        sorted_df.write.partitionBy("basin_id").options(**options).csv(folder.uri)
        return
    folder.make_folder()
    columns = sorted_df.drop("basin_id").columns
    partition_value = F.coalesce(F.col("basin_id").cast("string"), F.lit(_NULL_FOLDER))
    path_prefix = F.concat(
        F.lit("basin_id="), partition_value, F.lit("/part-"), F.spark_partition_id()
    )
    line = F.to_csv(F.struct(*columns), options)
    header = ",".join(columns) + "\n"
    write_lines(sorted_df, root, F.concat(path_prefix, F.lit(".csv")), line, header)


class BasinCsvExport:
    """A wide table stored as CSV files partitioned by basin, fully replaced by each export."""

    def __init__(self, location: Location) -> None:
        self._location = location
        self._commits = CommitLog(location)

    def write(self, wide_df: DataFrame) -> DataFrame:
        """Export a table whose first columns are ``basin_id`` and ``ts``, and read it back.

        Empty input is not committed, so the previous export remains current.
        """
        manifest = {"folder": f"export-{uuid.uuid4().hex}", "columns": wide_df.dtypes}
        sorted_df = (
            wide_df.withColumn("month", F.trunc(utc_date("ts"), "month"))
            .hint("rebalance", "basin_id", "month")
            .drop("month")
            .sortWithinPartitions("basin_id", "ts")
        )
        _write_by_basin(sorted_df, self._location / manifest["folder"])
        exported_df = self._read(manifest)
        if not exported_df.isEmpty():
            self._commits.add(manifest, after=self._commits.latest())
        return exported_df

    def current_folder(self) -> Location:
        """Return the folder of the current export."""
        return self._location / self._current()["folder"]

    def read(self) -> DataFrame:
        """Read the current export."""
        return self._read(self._current())

    def _current(self) -> dict[str, Any]:
        manifest = self._commits.latest()
        if manifest is None:
            raise MissingInputError(
                f"Nothing has been exported to {self._location.uri}"
            )
        return manifest

    def _read(self, manifest: dict[str, Any]) -> DataFrame:
        folder = self._location / manifest["folder"]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in manifest["columns"])
        df = read_files(folder, lambda uri: read_series_csv(folder.spark, uri, schema))
        return df.select(*dict(manifest["columns"]))
