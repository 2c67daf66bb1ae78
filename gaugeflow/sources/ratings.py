"""Parsing and serialization of rating curves: official tables and parameter documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.parsing import finite_or_null, parse_number, split_lines
from gaugeflow.sources.bodies import prevent_filter_pushdown, parse_bodies

# The header names of the stage and flow columns in an official table.
STAGE_HEADER = "INDEP"
FLOW_HEADER = "DEP"

RATING_DOCUMENT_SCHEMA = """
    piecewise_breakpoint double,
    low_flow struct<A: double, B: double>,
    high_flow struct<A: double, B: double>
"""


def _table_lines(body: Column) -> Column:
    return F.filter(
        split_lines(body), lambda line: (line != "") & ~line.startswith("#")
    )


def is_rating_table(body: Column) -> Column:
    """Check whether the first non-blank, non-comment line has two or more tab-separated fields."""
    return F.coalesce(F.get(_table_lines(body), 0).contains("\t"), F.lit(False))


def normalize_rating_table(downloads: DataFrame) -> DataFrame:
    """Replace ``body`` with ``points``, the table's ``(stage, flow)`` entries in file order.

    The two columns are located by header name if both names are present; otherwise the first two
    columns are used. Lines without two numeric values, such as the format row, are dropped.
    """
    header = F.split(F.get("lines", 0), "\t")
    stage_pos, flow_pos = (
        F.array_position(header, name) for name in (STAGE_HEADER, FLOW_HEADER)
    )
    positions = F.when((stage_pos > 0) & (flow_pos > 0), F.array(stage_pos, flow_pos))

    def parse_point(cells: Column) -> Column:
        stage, flow = (F.try_element_at(cells, F.col("positions")[i]) for i in range(2))
        return F.struct(
            parse_number(stage).alias("stage"), parse_number(flow).alias("flow")
        )

    rows = F.transform(
        F.slice("lines", 2, F.size("lines")), lambda line: F.split(line, "\t")
    )
    points = F.filter(
        F.transform(rows, parse_point),
        lambda p: p.stage.isNotNull() & p.flow.isNotNull(),
    )
    return (
        downloads.withColumn("lines", _table_lines(F.col("body")))
        .withColumn(
            "positions",
            prevent_filter_pushdown(
                F.coalesce(positions.cast("array<int>"), F.lit([1, 2]))
            ),
        )
        .withColumn("points", prevent_filter_pushdown(points))
        .drop("body", "lines", "positions")
    )


def parse_rating_params(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with the five rating parameters, each null unless it is a finite number."""
    field_paths = {
        "breakpoint": "piecewise_breakpoint",
        "low_a": "low_flow.A",
        "low_b": "low_flow.B",
        "high_a": "high_flow.A",
        "high_b": "high_flow.B",
    }
    param_cols = {
        name: finite_or_null(F.col(f"doc.{path}")) for name, path in field_paths.items()
    }
    parsed_df = parse_bodies(documents, f"struct<{RATING_DOCUMENT_SCHEMA}>")
    return parsed_df.withColumns(param_cols).drop("doc")


def rating_params_json() -> Column:
    """Serialize the row's rating parameters to the JSON that ``parse_rating_params`` reads."""
    segments = [
        F.struct(F.col(f"{side}_a").alias("A"), F.col(f"{side}_b").alias("B")).alias(
            f"{side}_flow"
        )
        for side in ("low", "high")
    ]
    return F.to_json(
        F.struct(F.col("breakpoint").alias("piecewise_breakpoint"), *segments)
    )


def to_rating_documents(curves: DataFrame) -> DataFrame:
    """Convert curves to ``rating_params`` rows, with ``saved_at`` set to the current time."""
    saved_at = F.current_timestamp()
    return curves.select(
        F.xxhash64("site_id", saved_at).alias("params_id"),
        "site_id",
        saved_at.alias("saved_at"),
        rating_params_json().alias("body"),
    )
