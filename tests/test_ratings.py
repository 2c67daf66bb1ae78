"""Check rating curve fits against known synthetic curves and brute-force references."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.config import RATING_COLUMNS
from gaugeflow.operators.rating import resolve_rating_params
from gaugeflow.plans.ratings import jobs
from gaugeflow.sources.store import Outputs
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.support import (
    FLOW,
    STAGE,
    at,
    run_with_interruptions,
    parametrize_networks,
    make_reading,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def write_gauge_readings(data_dir, **pairs_by_site: list[tuple[float, float]]) -> str:
    readings = [
        make_reading(site, code, hour, value)
        for site, pairs in pairs_by_site.items()
        for hour, pair in enumerate(pairs)
        for code, value in zip((STAGE, FLOW), pair)
    ]
    return write_tables(data_dir, gauge_readings=readings)


def group_rating_pairs(data_dir: str, *keys: str) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for pair in run_reference_query(data_dir, "stage_flow_pairs").to_pylist():
        groups[tuple(pair[key] for key in keys)].append((pair["stage"], pair["flow"]))
    return {key: np.array(pairs) for key, pairs in groups.items()}


def least_squares(pairs: np.ndarray) -> tuple[float, float, np.ndarray]:
    x, y = np.log(pairs).T
    slope, intercept = np.polyfit(x, y, 1)
    return math.exp(intercept), slope, y - intercept - slope * x


def has_varying_stage(pairs: np.ndarray) -> bool:
    return len(set(pairs[:, 0])) > 1


def to_arrow_table(df, records: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(df.columns, record)) for record in records])


def test_segment_fits_recover_exact_power_laws(spark, tmp_path):
    stepped = [(h, 10 * h**2 if h < 4 else 5 * h**3) for h in range(1, 7)]
    lake = [(911 + n / 100, 3 * (911 + n / 100) ** 1.5) for n in range(40)]
    data_dir = write_gauge_readings(
        tmp_path, stepped=stepped, lake=lake, stuck=[(2, 5), (2, 6)]
    )
    fits_df = jobs.rating_segment_fits(spark, data_dir).drop(
        "n_pairs", "stage_min", "stage_max"
    )
    expected = [
        ("lake", "high", 911.195, 3, 1.5, 1),
        ("lake", "low", 911.195, 3, 1.5, 1),
        ("stepped", "high", 3.5, 5, 3, 1),
        ("stepped", "low", 3.5, 10, 2, 1),
        ("stuck", "low", 2, None, None, None),
    ]
    assert_same_rows(fits_df, to_arrow_table(fits_df, expected))


def test_breakpoint_search_finds_known_breakpoint_and_breaks_ties_by_lowest_stage(
    spark, tmp_path
):
    stages = [n / 10 for n in range(10, 70)]
    data_dir = write_gauge_readings(
        tmp_path,
        bent=[(h, 8 * h**2 if h <= 4 else 2 * h**3) for h in stages],
        straight=[(h, 8 * h**2) for h in stages],
        short=[(h, h) for h in stages[:19]],
    )
    actual_df = jobs.rating_breakpoint_search(spark, data_dir)
    expected = [
        ("bent", 3.9, 30, 30, 8, 2, 2, 3, 1),
        ("straight", 1.9, 10, 50, 8, 2, 8, 2, 1),
    ]
    assert_same_rows(actual_df, to_arrow_table(actual_df, expected))


@parametrize_networks
def test_breakpoint_search_matches_brute_force(networks, network):
    spark, data_dir = networks[network]
    expected = []
    for (site,), pairs in group_rating_pairs(data_dir, "site_id").items():
        candidates = []
        for stage in sorted(set(pairs[:, 0])):
            segments = pairs[pairs[:, 0] <= stage], pairs[pairs[:, 0] > stage]
            if all(
                len(segment) >= 10 and has_varying_stage(segment)
                for segment in segments
            ):
                low, high = map(least_squares, segments)
                error = math.exp(np.sqrt(np.mean(np.append(low[2], high[2]) ** 2)))
                candidates.append(
                    (site, stage, *map(len, segments), *low[:2], *high[:2], error)
                )
        min_error = min((candidate[-1] for candidate in candidates), default=0)
        expected += [
            candidate for candidate in candidates if candidate[-1] <= min_error + 1e-9
        ][:1]
    actual_df = jobs.rating_breakpoint_search(spark, data_dir)
    assert_same_rows(actual_df, to_arrow_table(actual_df, expected))


def compute_clipped_fits(data_dir: str) -> list[tuple]:
    fits = []
    for key, pairs in group_rating_pairs(data_dir, "site_id", "segment").items():
        if not has_varying_stage(pairs):
            continue
        inliers, refits = pairs, 0
        while refits < 10:
            residuals = least_squares(inliers)[2]
            next_inliers = inliers[
                np.abs(residuals) <= 1e-6 + 3 * np.sqrt(np.mean(residuals**2))
            ]
            if len(next_inliers) == len(inliers) or not has_varying_stage(next_inliers):
                break
            inliers, refits = next_inliers, refits + 1
        fits.append(
            (*key, len(pairs), len(inliers), refits, *least_squares(inliers)[:2])
        )
    return fits


def test_robust_fit_matches_iterative_sigma_clipping(spark, data_dir):
    actual_df = jobs.rating_robust_fit(spark, data_dir)
    assert_same_rows(
        actual_df, to_arrow_table(actual_df, compute_clipped_fits(data_dir))
    )


def test_robust_fit_stops_after_ten_refits_or_before_stage_becomes_constant(
    as_if_large, tmp_path
):
    exact = [(1 + n / 500, 7 * (1 + n / 500) ** 2) for n in range(1500)]
    decaying_spikes = [
        (1.5, 15.75 * math.exp(20 / 1.1**n * (-1) ** n)) for n in range(170)
    ]
    single_inlier_stage = [(1, 5)] * 60 + [(1.5, 0.01), (1.5, 900)] + [(3, 9)] * 62
    data_dir = write_gauge_readings(
        tmp_path,
        spiky=exact[::6] + decaying_spikes,
        lone=single_inlier_stage,
        exact=exact,
    )
    actual_df = jobs.rating_robust_fit(as_if_large, data_dir)
    assert_same_rows(
        actual_df, to_arrow_table(actual_df, compute_clipped_fits(data_dir))
    )
    refits = dict(
        actual_df.filter("segment = 'low'").select("site_id", "rounds").collect()
    )
    assert refits == {"spiky": 10, "lone": 0, "exact": 0}


@parametrize_networks
def test_approx_fit_has_near_median_breakpoint_and_exact_segment_fits(
    networks, network
):
    spark, data_dir = networks[network]
    pairs_by_site = group_rating_pairs(data_dir, "site_id")
    curves = jobs.rating_fit_approx(spark, data_dir).collect()
    assert len(curves) == len(pairs_by_site)
    for curve in curves:
        pairs = pairs_by_site[curve.site_id,]
        is_low = pairs[:, 0] <= curve.breakpoint
        assert curve.breakpoint in pairs[:, 0]
        assert is_low.mean() >= 0.49 and (pairs[:, 0] < curve.breakpoint).mean() <= 0.51
        assert (curve.n_pairs, curve.n_low) == (len(pairs), is_low.sum())
        for segment, actual in (
            (pairs[is_low], curve[4:6]),
            (pairs[~is_low], curve[6:8]),
        ):
            assert actual == pytest.approx(
                least_squares(segment)[:2]
                if has_varying_stage(segment)
                else (None, None)
            )


@parametrize_networks
def test_calibration_writes_documents_readable_by_feature_job(
    networks, network, tmp_path
):
    spark, data_dir = networks[network]
    curves_df = jobs.rating_curve_calibration(spark, data_dir, tmp_path)
    assert_same_rows(
        curves_df.drop("document"), run_reference_query(data_dir, "calibrated_curves")
    )

    outputs = Outputs(spark, tmp_path)
    fitted_df = curves_df.dropna(subset=["low_b", "high_b"])
    documents_df = outputs.table("calibrated_rating_params").read()
    resolved_df = resolve_rating_params(fitted_df.select("site_id"), documents_df)
    param_columns = ["site_id", *RATING_COLUMNS]
    assert_same_rows(resolved_df.select(param_columns), fitted_df.select(param_columns))
    returned_df = curves_df.dropna(subset="document").select("site_id", "document")
    assert rows(documents_df.select("site_id", "body")) == rows(returned_df)
    n_pairs = sum(curve.n_pairs for curve in curves_df.collect())
    assert outputs.table("paired_stage_flow").read().count() == n_pairs


def test_params_refresh_is_restartable_and_idempotent(spark, odd_dir, tmp_path):
    params_df = run_with_interruptions(
        jobs.rating_params_refresh, spark, odd_dir, tmp_path
    )
    assert_same_rows(params_df, run_reference_query(odd_dir, "rating_params_refresh"))
    documents_df = Outputs(spark, tmp_path).table("refitted_rating_params").read()
    fitted_df = params_df.filter("origin = 'fitted'").drop("origin", "n_pairs")
    resolved_df = resolve_rating_params(fitted_df.select("site_id"), documents_df)
    assert_same_rows(resolved_df.select(*fitted_df.columns), fitted_df)


def test_failed_download_preserves_stored_official_rating(spark, tmp_path):
    rating_table = "INDEP\tDEP\n1\t10\n2\t40"
    output_dir = tmp_path / "out"
    first_batch = [(n, site, at(0), rating_table) for n, site in enumerate("abc")]
    second_batch = [
        (3, "a", at(1), "error"),
        (4, "b", at(1), "x\ty\n3\t90"),
        (5, "c", at(1), "x\ty"),
    ]
    for n, downloads in enumerate([first_batch, second_batch]):
        landing_dir = write_tables(tmp_path / str(n), rating_downloads=downloads)
        stored_df = jobs.official_rating_ingest(spark, landing_dir, output_dir)
    assert rows(stored_df) == [
        ("a", 1, 1, 10, 0),
        ("a", 2, 2, 40, 0),
        ("b", 1, 3, 90, 4),
    ]
    report_df = (
        Outputs(spark, output_dir).table("reports/unusable_rating_downloads").read()
    )
    assert rows(report_df.select("download_id")) == [(3,)]
