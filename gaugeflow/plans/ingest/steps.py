"""The three ingest steps. Each overwrites one stored table and returns the rows it produced."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import LOOKBACK_DAYS
from gaugeflow.functions.clock import ntz_to_utc
from gaugeflow.incremental.applied_files import LandedTable
from gaugeflow.incremental.response_index import ResponseIndex
from gaugeflow.operators.network import (
    ingest_gauges,
    ingest_hourly_precip,
    ingest_precip_forecast,
    build_network_table,
    find_stations_without_values,
    lookback_bounds,
)
from gaugeflow.operators.revisions import POINT_ORDER_COLUMNS
from gaugeflow.operators.timeseries import get_max_timestamp
from gaugeflow.sources.gauges import gauge_entries
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs
from gaugeflow.sources.weather import rain_entries

NETWORK_TABLE = "gauge_network"
OBSERVED_RAIN_TABLE = "observed_rain"
FORECAST_RAIN_TABLE = "forecast_rain"


@dataclass(frozen=True)
class Feed:
    """A table of raw responses that is ingested over a lookback window."""

    table: str
    decoder: Callable[[DataFrame], DataFrame]
    by_local_date: bool = False

    def window(self, as_of: datetime | None, days: int) -> tuple[Column, Column]:
        """Return the inclusive start and end of the lookback window."""
        return lookback_bounds(as_of, days, whole_days=self.by_local_date)

    def index(self, inputs: Inputs, outputs: Outputs) -> ResponseIndex:
        """Update and return the stored index of the feed's reading times."""
        event_time = (
            ntz_to_utc(F.col("local_time")) if self.by_local_date else F.col("ts")
        )
        index_table = outputs.table(f"response_index/{self.table}")
        return ResponseIndex(
            index_table, LandedTable(inputs, self.table), self._decode, event_time
        )

    def recent_entries(
        self, inputs: Inputs, outputs: Outputs, days: int, as_of: datetime | None
    ) -> tuple[DataFrame, datetime | None]:
        """Return a superset of the window's parsed entries, and the resolved ``as_of``.

        ``as_of`` defaults to the latest fetch time. The index, which lets later runs skip old
        responses, is only built if the output folder will be reused.
        """
        if not outputs.is_reused:
            responses = inputs.read(self.table)
            return self._decode(responses), as_of or get_max_timestamp(
                responses, "fetched_at"
            )
        index = self.index(inputs, outputs)
        as_of = as_of or index.newest_fetch
        return index.entries(*self.window(as_of, days)), as_of

    def _decode(self, responses: DataFrame) -> DataFrame:
        return self.decoder(responses).drop("readable", "raw_time", "raw_value")


GAUGE_FEED = Feed("gauge_payloads", gauge_entries)
RAIN_FEED = Feed("rain_payloads", rain_entries, by_local_date=True)


def store_network(
    inputs: Inputs,
    outputs: Outputs,
    days: int = LOOKBACK_DAYS,
    as_of: datetime | None = None,
    keep_if_empty: bool = True,
) -> DataFrame:
    """Parse the gauge responses into the network table, and report stations without readings."""
    stations = inputs.read("stations")
    entries, as_of = GAUGE_FEED.recent_entries(inputs, outputs, days, as_of)
    points = ingest_gauges(entries, stations, as_of, days)
    table = outputs.table(NETWORK_TABLE, time="ts")
    network = table.replace(
        build_network_table(points, POINT_ORDER_COLUMNS), keep_if_empty
    )
    outputs.report(
        "stations_without_readings", find_stations_without_values(network, stations)
    )
    return network


def store_observed_rain(
    inputs: Inputs,
    outputs: Outputs,
    days: int = LOOKBACK_DAYS,
    as_of: datetime | None = None,
    keep_if_empty: bool = False,
) -> DataFrame:
    """Parse the rain responses into the observed-rain table."""
    locations = inputs.read("rain_locations")
    entries, as_of = RAIN_FEED.recent_entries(inputs, outputs, days, as_of)
    rain = ingest_hourly_precip(entries, locations, as_of, days)
    return outputs.table(OBSERVED_RAIN_TABLE, time="local_time").replace(
        rain, keep_if_empty
    )


def store_rain_forecast(
    inputs: Inputs, outputs: Outputs, keep_if_empty: bool = False
) -> DataFrame:
    """Parse the weather service's responses into the forecast-rain table."""
    forecast_rain = ingest_precip_forecast(inputs.read("outlook_payloads"))
    return outputs.table(FORECAST_RAIN_TABLE, time="ts").replace(
        forecast_rain, keep_if_empty
    )
