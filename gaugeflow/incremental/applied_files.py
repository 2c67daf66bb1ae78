"""Track the input files a job has applied, so that late-arriving rows are still processed."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.sources.store import StoredTable
from gaugeflow.sources.tables import Inputs

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def file_id() -> Column:
    """Return a hash identifying the row's input file. It changes when the file is rewritten."""
    return F.expr(_FILE_ID).alias("file_id")


def in_files(file_ids: Collection[int]) -> Column:
    """Build a predicate for rows in the given files. Spark prunes other files without opening them.

    The ids use little driver memory compared with the file listing the driver already holds.
    """
    return (
        F.expr(f"{_FILE_ID} IN ({', '.join(f'{fid}L' for fid in file_ids)})")
        if file_ids
        else F.lit(False)
    )


class LandedTable:
    """A snapshot of an input table's ``files`` (by ``file_id``) and ``rows``.

    The files come from the directory listing, so detecting new ones doesn't scan any rows.
    """

    def __init__(self, inputs: Inputs, name: str) -> None:
        # List files first, so a file that lands between these calls is picked up by the next run.
        self.files = inputs.files(name).select(file_id())
        self.rows = inputs.read(name)

    def beyond(self, processed: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Return the files whose ``file_id`` is not in ``processed``, and their rows."""
        if not processed.exists:
            return self.files, self.rows
        new_files = self.files.join(processed.read(), "file_id", "left_anti")
        return new_files, self.rows.filter(
            in_files(new_files.agg(F.collect_list("file_id")).first()[0])
        )


class AppliedFiles:
    """A persisted list of applied input files. A rewritten file is treated as new."""

    def __init__(self, inputs: Inputs, table: StoredTable) -> None:
        self._inputs, self._table = inputs, table
        self._listings: list[DataFrame] = []

    def unapplied(self, name: str, optional: bool = False) -> DataFrame:
        """Return the rows from a table's new files, without opening already applied files."""
        if optional and not self._inputs.has(name):
            return self._inputs.read_optional(name)
        landed = LandedTable(self._inputs, name)
        self._listings.append(landed.files)
        _, new_rows = landed.beyond(self._table)
        return new_rows

    def record(self) -> None:
        """Mark all files listed by earlier ``unapplied`` calls as applied."""
        self._table.replace(reduce(DataFrame.union, self._listings))
