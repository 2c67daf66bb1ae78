"""Select, validate and interpolate official stage-to-flow rating tables.

A site's table comes from a single download, so it is handled as one array of ``points``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.hydrology import apply_rating
from gaugeflow.operators.revisions import keep_latest
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.session import materialize
from gaugeflow.sources.ratings import is_rating_table, normalize_rating_table

_STEPS_PER_CELL = 2


def get_latest_official_tables(downloads: DataFrame) -> DataFrame:
    """Return the ``points`` of each site's latest valid download, ignoring failed downloads."""
    valid_df = downloads.filter(is_rating_table(F.col("body")))
    return normalize_rating_table(
        keep_latest(valid_df, ["site_id"], ["fetched_at", "download_id"])
    )


def explode_table_points(tables: DataFrame) -> DataFrame:
    """Explode each table to one row per point, with a 1-based ``point_no`` in file order."""
    return (
        tables.select("*", F.posexplode("points").alias("index", "point"))
        .select("*", (F.col("index") + 1).alias("point_no"), "point.*")
        .drop("points", "index", "point")
    )


def build_table_steps(tables: DataFrame) -> DataFrame:
    """Pair each table point with the ``next_stage`` and ``next_flow`` in ascending stage order.

    Points with the same stage are deduplicated to the last one in the file; ``n_points`` is their
    count before deduplication.
    """
    stage_window = Window.partitionBy("site_id").orderBy("stage")
    return (
        explode_table_points(tables)
        .groupBy("site_id", "stage")
        .agg(F.max_by("flow", "point_no").alias("flow"), F.count("*").alias("n_points"))
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(stage_window)
                for name in ("stage", "flow")
            }
        )
    )


def summarize_rating_tables(tables: DataFrame, n: int = 3) -> DataFrame:
    """Summarize each table's size, stage range and first ``n`` points.

    Also counts duplicate stages and steps where the flow decreases.
    """
    stats_df = (
        build_table_steps(tables)
        .groupBy("site_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.min("stage").alias("stage_min"),
            F.max("stage").alias("stage_max"),
            F.sum(F.col("n_points") - 1).alias("n_repeated"),
            F.count_if(F.col("next_flow") < F.col("flow")).alias("n_falling"),
        )
    )
    first_points = F.slice("points", 1, n)
    preview_df = tables.select(
        "site_id",
        first_points["stage"].alias("first_stages"),
        first_points["flow"].alias("first_flows"),
    )
    return stats_df.join(preview_df, "site_id").select(
        "site_id",
        "n_points",
        "stage_min",
        "stage_max",
        "first_stages",
        "first_flows",
        "n_repeated",
        "n_falling",
    )


def interpolate_flow(
    stages: DataFrame, tables: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Convert stage to flow for the sites in ``ratings``, by table if in range, else by formula.

    Finding the step that contains a stage is a range join. To make it an equi-join, each table's
    range is binned into equal-width cells, and a reading is compared only with the steps that
    overlap its cell. Binning also spreads a skewed site across partitions, and adaptive query
    execution splits a skewed cell.
    """
    tables = materialize(tables)
    stage_ranges = tables.select(
        "site_id",
        F.array_min("points.stage").alias("stage_min"),
        F.array_max("points.stage").alias("stage_max"),
        F.ceil(F.size("points") / _STEPS_PER_CELL).alias("n_cells"),
    )
    stage, step = F.col("stage"), F.col("step")
    overlapping_cells = F.sequence(
        _cell_index(stage), _cell_index(F.coalesce("next_stage", stage))
    )
    binned_steps = (
        build_table_steps(tables)
        .join(stage_ranges, "site_id")
        .select(
            F.struct("site_id", "stage", "flow", "next_stage", "next_flow").alias(
                "step"
            ),
            F.explode(overlapping_cells).alias("step_cell"),
        )
    )

    in_range = (stage > 0) & stage.between(F.col("stage_min"), F.col("stage_max"))
    # Salt readings that no table covers with non-matching cells to avoid skew on a null join key.
    unmatched_cell = -1 - F.spark_partition_id()
    site_lookup = materialize(ratings.join(stage_ranges, "site_id", "left"))
    binned_readings = join_lookup_table(stages, site_lookup, ["site_id"]).select(
        *stages.columns,
        apply_rating(stage).alias("formula_flow"),
        F.when(in_range, _cell_index(stage)).otherwise(unmatched_cell).alias("cell"),
    )

    is_exact_match = stage == step.stage
    join_conditions = [
        F.col("site_id") == step.site_id,
        F.col("cell") == F.col("step_cell"),
        is_exact_match | ((stage > step.stage) & (stage < step.next_stage)),
    ]
    fraction = (stage - step.stage) / (step.next_stage - step.stage)
    flow = (
        F.when(step.isNull(), F.col("formula_flow"))
        .when(is_exact_match, step.flow)
        .otherwise(step.flow + fraction * (step.next_flow - step.flow))
    )
    method = F.when(step.isNull(), "formula").otherwise("table")
    return binned_readings.join(
        materialize(binned_steps), join_conditions, "left"
    ).select(*stages.columns, method.alias("method"), flow.alias("flow_est"))


def _cell_index(stage: Column) -> Column:
    fraction = F.try_divide(
        stage - F.col("stage_min"), F.col("stage_max") - F.col("stage_min")
    )
    return F.coalesce(F.floor(fraction * F.col("n_cells")), F.lit(0))


def compare_with_formula(tables: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize the ratio of formula flow to official flow over each site's table points."""
    points = explode_table_points(tables.join(ratings, "site_id"))
    return (
        points.filter((F.col("stage") > 0) & (F.col("flow") > 0))
        .withColumn("ratio", F.try_divide(apply_rating(F.col("stage")), F.col("flow")))
        .groupBy("site_id", "origin")
        .agg(
            F.count("ratio").alias("n_points"),
            F.avg("ratio").alias("mean_ratio"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
        .filter(F.col("n_points") > 0)
    )
