"""Approximate aggregates stay within their stated error bounds."""

import numpy as np

from gaugeflow.crosscheck import duckdb_sql
from gaugeflow.plans.monitoring.jobs import network_coverage_approx
from gaugeflow.plans.rivers.jobs import flow_duration_approx
from tests.compare import rows, run_sql
from tests.support import parametrize_networks


@parametrize_networks
def test_daily_coverage_is_within_five_percent(networks, network):
    spark, data_dir = networks[network]
    exact_counts = run_sql(
        data_dir,
        """SELECT ts::DATE AS day, code, count(*) AS n, count(DISTINCT site_id) AS sites,
                  count(DISTINCT (site_id, ts)) AS readings
           FROM gauge_readings GROUP BY ALL""",
    )
    for actual, expected in zip(
        rows(network_coverage_approx(spark, data_dir)), rows(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert np.allclose(actual[3:], expected[3:], rtol=0.05, atol=0)


@parametrize_networks
def test_flow_percentile_rank_error_is_within_one_percent(networks, network):
    spark, data_dir = networks[network]
    flows_by_site = run_sql(
        data_dir,
        f"""SELECT site_id, list(value) AS flows FROM ({duckdb_sql("current_readings")})
            WHERE code = '00060' AND value IS NOT NULL GROUP BY ALL""",
    )
    actual = rows(flow_duration_approx(spark, data_dir))
    assert len(actual) == 7 * flows_by_site.num_rows
    for site, flows in rows(flows_by_site):
        site_rows, flows = [row[1:] for row in actual if row[0] == site], np.array(
            flows
        )
        assert [percent for percent, _, _ in site_rows] == [1, 10, 25, 50, 75, 90, 99]
        assert site_rows == sorted(site_rows, key=lambda row: row[2])
        for percent, n_readings, flow in site_rows:
            assert n_readings == len(flows) and flow in flows
            assert 100 * np.mean(flows <= flow) >= percent - 1
            assert 100 * np.mean(flows < flow) <= percent + 1
