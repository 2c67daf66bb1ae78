"""Jobs that apply, calibrate and validate rating curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import calibration, official
from gaugeflow.operators.features import recompute_bridge_flow
from gaugeflow.operators.hourly import BASIN_HOUR_KEY
from gaugeflow.operators.rating import (
    COEFFICIENTS,
    get_current_stages,
    select_curves_to_roll_out,
    has_both_segments,
    estimate_flow_from_stages,
    resolve_rating_params,
    resolve_river_ratings,
    apply_rollouts,
)
from gaugeflow.operators.refinement import fit_without_spikes, search_breakpoints
from gaugeflow.operators.revisions import POINT_ORDER_COLUMNS
from gaugeflow.plans.features import steps as features
from gaugeflow.session import materialize
from gaugeflow.sources.gauges import flatten_gauge_json
from gaugeflow.sources.ratings import (
    is_rating_table,
    to_rating_documents,
    rating_params_json,
)
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs


def rating_params_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station's rating parameters from its latest document, or use the defaults."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.read("stations").select("site_id")
    return resolve_rating_params(sites, inputs.read_optional("rating_params"))


def rated_flow_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flow for every archived river stage using the site's rating formula."""
    inputs = Inputs(spark, data_dir)
    ratings = resolve_river_ratings(
        inputs.read("stations"), inputs.read_optional("rating_params")
    )
    return estimate_flow_from_stages(
        get_current_stages(inputs.read("gauge_readings")), materialize(ratings)
    )


def rating_curve_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each site's curve to raw gauge responses; write stage-flow pairs and rating documents."""
    outputs = Outputs(spark, out_dir)
    points = flatten_gauge_json(Inputs(spark, data_dir).read("gauge_payloads"))
    pairs = calibration.pair_stage_flow(points, POINT_ORDER_COLUMNS)
    pairs = outputs.table("paired_stage_flow").replace(pairs)
    curves = materialize(calibration.fit_rating_curves(pairs).drop("n_low"))
    documents = to_rating_documents(curves.filter(has_both_segments()))
    table = outputs.table("calibrated_rating_params", key="site_id")
    table.upsert(documents, scope=documents.select("site_id"))
    return curves.withColumn(
        "document", F.when(has_both_segments(), rating_params_json())
    )


def _read_archive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.pair_stage_flow(Inputs(spark, data_dir).read("gauge_readings"))


def _split_at_median(pairs: DataFrame) -> DataFrame:
    pairs = materialize(pairs)
    medians = calibration.median_breakpoints(calibration.stage_levels(pairs))
    return calibration.split_segments(pairs, materialize(medians))


def stage_flow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair simultaneous stage and flow readings, labelled low or high by site median stage."""
    return _split_at_median(_read_archive_pairs(spark, data_dir)).drop("anchor")


def rating_segment_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each site's low and high segments over the archive, with error factors."""
    levels = calibration.stage_levels(_read_archive_pairs(spark, data_dir))
    fits = materialize(calibration.fit_segments(levels))
    return calibration.with_error_factor(fits, levels).drop("anchor", "intercept")


def rating_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both fitted segments at 200 stages across each site's range, for plotting."""
    return calibration.curve_points(
        calibration.fit_rating_curves(_read_archive_pairs(spark, data_dir))
    )


def rating_params_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the stations from the archive and update the parameter store where both segments fit.

    New stations are initialized with their saved parameters. The new curves are also written to
    ``refitted_rating_params``, using the schema of the ``rating_params`` input.
    """
    outputs = Outputs(spark, out_dir)
    params_table = outputs.table("rating_store", key="site_id")
    current_params = rating_params_resolved(spark, data_dir)
    if params_table.exists:
        new_stations = current_params.join(params_table.read(), "site_id", "left_anti")
        current_params = params_table.read().unionByName(
            new_stations, allowMissingColumns=True
        )
    curves = calibration.fit_rating_curves(_read_archive_pairs(spark, data_dir))
    updated_params = params_table.replace(
        calibration.adopt_curves(current_params, curves)
    )
    refitted_params = updated_params.filter(F.col("origin") == "fitted")
    outputs.table("refitted_rating_params").replace(
        to_rating_documents(refitted_params)
    )
    return updated_params


def rating_refit_rollout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit and roll out the ratings, backfill all stored history and return the new hourly flows.

    All later feature builds in ``out_dir`` use these curves, as do its incremental table and its
    streams, which backfill automatically. ``flow_before`` is the flow under the manually
    configured rating.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    manual_ratings = features.read_bridge_ratings(inputs)
    old_ratings = materialize(features.read_bridge_ratings(inputs, outputs))
    feature_rows = features.build_operational_features(inputs, outputs)
    initial_features = features.open_feature_table(outputs).replace(feature_rows)

    refreshed_params = rating_params_refresh(spark, data_dir, outputs.folder.uri)
    saved_params = rating_params_resolved(spark, data_dir)
    active_params = apply_rollouts(saved_params, features.read_rollouts(outputs))
    curves = select_curves_to_roll_out(
        active_params, refreshed_params.filter(F.col("origin") == "fitted")
    )
    features.open_rollout_table(outputs).replace(curves)
    features.backfill_ratings(
        outputs, old_ratings, features.read_bridge_ratings(inputs, outputs)
    )

    old_flows = recompute_bridge_flow(
        initial_features, manual_ratings.subtract(old_ratings)
    ).select(*BASIN_HOUR_KEY, F.col("bridge_flow_est").alias("flow_before"))
    bridges = inputs.read("stations").filter(F.col("site_role") == "bridge")
    return (
        features.read_stored_features(outputs)
        .join(old_flows.hint("merge"), list(BASIN_HOUR_KEY))
        .join(bridges.join(refreshed_params, "site_id"), "basin_id", "left")
        .select(
            *BASIN_HOUR_KEY,
            "site_id",
            "origin",
            "bridge_height",
            "flow_before",
            "bridge_flow_est"
        )
    )


def rating_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's measured flow with its fitted curve by day, to track riverbed shifts."""
    pairs = materialize(_read_archive_pairs(spark, data_dir))
    fits = calibration.fit_segments(calibration.stage_levels(pairs))
    return calibration.daily_drift(pairs, materialize(fits))


def rating_breakpoint_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-fitting breakpoint for each site's curve among all its observed stages."""
    return search_breakpoints(
        calibration.stage_levels(_read_archive_pairs(spark, data_dir))
    )


def rating_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each segment's power law, iteratively removing sensor spikes and refitting."""
    return fit_without_spikes(_split_at_median(_read_archive_pairs(spark, data_dir)))


def rating_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's curve with an approximate median as the breakpoint, for long histories."""
    curves = calibration.fit_rating_curves_approx(
        materialize(_read_archive_pairs(spark, data_dir))
    )
    return curves.select("site_id", "n_pairs", "breakpoint", "n_low", *COEFFICIENTS)


def official_rating_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the points of each site's latest valid official table; report invalid downloads."""
    downloads = Inputs(spark, data_dir).read("rating_downloads")
    outputs = Outputs(spark, out_dir)
    invalid_downloads = downloads.filter(~is_rating_table(F.col("body"))).drop("body")
    outputs.report("unusable_rating_downloads", invalid_downloads)
    official_tables = official.get_latest_official_tables(downloads)
    points = official.explode_table_points(official_tables).select(
        "site_id", "point_no", "stage", "flow", "download_id"
    )
    output_table = outputs.table("official_ratings", key="site_id")
    output_table.upsert(points, scope=official_tables.select("site_id"))
    return output_table.read()


def official_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each official table's size, range, first points and data quality issues."""
    downloads = Inputs(spark, data_dir).read("rating_downloads")
    return official.summarize_rating_tables(
        official.get_latest_official_tables(downloads)
    )


def official_rating_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate flow for archived river stages from official tables, or use the formula."""
    inputs = Inputs(spark, data_dir)
    return official.interpolate_flow(
        get_current_stages(inputs.read("gauge_readings")),
        official.get_latest_official_tables(inputs.read("rating_downloads")),
        resolve_river_ratings(
            inputs.read("stations"), inputs.read_optional("rating_params")
        ),
    )


def rating_formula_vs_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rating formula with its official table, as flow ratios."""
    official_tables = official.get_latest_official_tables(
        Inputs(spark, data_dir).read("rating_downloads")
    )
    return official.compare_with_formula(
        official_tables, rating_params_resolved(spark, data_dir)
    )
