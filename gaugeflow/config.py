"""Gauge network constants and settings shared by all jobs."""

# Gauge service parameter codes and their series name suffixes.
FLOW_CODE = "00060"
STAGE_CODE = "00065"
MEASURE_BY_CODE = {FLOW_CODE: "flow", STAGE_CODE: "height"}

# Station roles within a basin, from upstream to downstream.
GAUGE_ROLES = ("headwater", "tributary", "midstream", "bridge", "lake", "outlet")

NETWORK_SERIES = tuple(
    f"{role}_{measure}" for role in GAUGE_ROLES for measure in MEASURE_BY_CODE.values()
)
# Bridge and lake gauges rarely measure flow, so the hourly tables include only their stage.
GAUGE_SERIES = tuple(
    name for name in NETWORK_SERIES if name not in ("bridge_flow", "lake_flow")
)
UPSTREAM_SERIES = ("headwater_height", "tributary_flow")
DOWNSTREAM_SERIES = ("midstream_flow", "bridge_height", "lake_height", "outlet_flow")
# The feature table only includes hours with an observation in at least one of these series.
ANCHOR_SERIES = ("bridge_height", "outlet_height")

OBSERVED_RAIN = ("precip_south", "precip_east", "precip_north", "precip_west")
EXPECTED_RAIN = "precip_expected_mm"
RAIN_SERIES = (EXPECTED_RAIN, *OBSERVED_RAIN)
# The rainfall location covered by the weather service's forecast.
FORECAST_LOCATION = "precip_south"

# Model target and feature columns.
TARGETS = ("midstream_flow", "bridge_flow_est", "lake_height", "outlet_flow")
FEATURES = (
    "headwater_height",
    "tributary_flow",
    "bridge_height",
    "headwater_height_3h_ago",
    "headwater_height_6h_ago",
    "tributary_flow_3h_ago",
    "tributary_flow_6h_ago",
    *OBSERVED_RAIN,
    "precip_south_saturation",
    "seasonal_cycle",
    "lake_headroom",
)

LOOKBACK_DAYS = 5
LAG_HOURS = (3, 6)
HORIZON_HOURS = 6
SATURATION_HOURS = 72
MIN_EXAMPLES = 10
SPILLWAY_FEET = 911.0
DASHBOARD_TIMEZONE = "America/Chicago"

# Fallback rating curve for sites without valid saved parameters: flow = a * stage ** b on each
# side of the breakpoint.
DEFAULT_RATING = {
    "breakpoint": 2.5,
    "low_a": 38.5,
    "low_b": 1.85,
    "high_a": 42.0,
    "high_b": 2.1,
}
RATING_COLUMNS = tuple(DEFAULT_RATING)
