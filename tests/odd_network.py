"""A small gauge network covering every kind of data quality issue the inputs may contain.

All data is synthetic, including the malformed response bodies and error pages. The readings span
four days around the end of daylight saving time on 2025-11-02.
"""

import json
import random
from datetime import datetime

from gaugeflow.config import OBSERVED_RAIN, GAUGE_ROLES
from tests.support import FLOW, STAGE, at, naive_at, make_reading

NAN, INF = float("nan"), float("inf")
MALFORMED_BODIES = [None, "", "<html>Try again later</html>"]


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "stations": _stations(),
        "rain_locations": _rain_locations(),
        "board_targets": _board_targets(),
        "gauge_readings": _gauge_readings(),
        "rain_readings": _rain_readings(),
        "gauge_payloads": _to_landing_rows(_gauge_payloads()),
        "rain_payloads": _to_landing_rows(_rain_payloads()),
        "outlook_payloads": _to_landing_rows(_outlook_payloads()),
        "rating_downloads": _to_landing_rows(_rating_downloads()),
        "rating_params": _to_landing_rows(_rating_params()),
        "published_forecasts": _to_landing_rows(_published_forecasts()),
        "network_files": _to_landing_rows(_network_files()),
    }


def _to_landing_rows(payloads: list[tuple]) -> list[tuple]:
    return [
        (n, source, at(hours), body)
        for n, (source, hours, body) in enumerate(payloads, 1)
    ]


def _stations() -> list[tuple]:
    """Return the station rows for four basins.

    Basin 1 has every gauge role, basin 2 has no lake or bridge gauge, basin 3 has its only lake
    reading superseded by a null, and basin 4 has no readings.
    """
    roles = {
        1: GAUGE_ROLES,
        2: ("headwater", "outlet"),
        3: ("bridge", "lake"),
        4: ("outlet",),
    }
    return [
        (
            f"0{basin}{GAUGE_ROLES.index(role)}",
            basin,
            role,
            None if basin == 4 else f" Río {role} ",
        )
        for basin in roles
        for role in roles[basin]
    ]


def _rain_locations() -> list[tuple]:
    return [
        *[
            (n, 1, name, 36.0, -94.0, "America/Chicago")
            for n, name in enumerate(OBSERVED_RAIN, 10)
        ],
        (20, 2, "precip_south", 27.0, 85.0, "Asia/Kathmandu"),
        (40, 4, "precip_west", 33.0, -112.0, "America/Phoenix"),
        (90, 9, "precip_south", 51.0, 0.0, "Europe/London"),
    ]


def _board_targets() -> list[tuple]:
    return [
        ("midstream_flow", "Middle", "cfs", None, None),
        ("bridge_flow_est", "Bridge", "FT³/s", None, None),
        ("lake_height", "Lake", "ft", None, None),
        ("outlet_flow", "Outlet", "cfs", None, None),
        ("park_flow", "Park", "cfs", "outlet_flow", 0.82),
        ("headwater_height", "Spring", "ft", None, None),
        ("Outlet_Flow", "Wrong case", "cfs", None, None),
    ]


def _gauge_readings() -> list[tuple]:
    rng, rows = random.Random(7), []
    hours_by_site = {
        site: range(90) for site in ("010", "011", "012", "013", "014", "015")
    }
    hours_by_site |= {
        "020": [*range(4, 10), *range(88, 92)],
        "025": [*range(4, 12), *range(86, 90)],
    }
    for site, hours in hours_by_site.items():
        for hour in hours:
            for time in (hour, hour + 0.75)[: rng.choice([0, 1, 1, 2, 2, 2])]:
                stage = round(
                    1 + (hour - 2 * int(site[2])) % 19 / 7 + rng.choice([0, 0, 0.1]), 1
                )
                values = {
                    STAGE: stage,
                    FLOW: round(20 * stage**2 * rng.uniform(0.95, 1.05), 1),
                }
                if site == "014":
                    values = {STAGE: 908.7 + stage}
                for code, value in values.items():
                    rows.append(
                        make_reading(
                            site, code, time, value, rng.choice([0.25, 1, 2.25, 3])
                        )
                    )
                    if rng.random() < 0.15:
                        revised_value = rng.choice(
                            [value, value + 0.5, None, NAN, INF, 0.0, -1.0]
                        )
                        rows.append(
                            make_reading(
                                site, code, time, revised_value, rng.choice([1, 3, 30])
                            )
                        )
    return [
        *rows,
        *rows[::25],
        *[make_reading("020", STAGE, 9 + n / 64, 2.0) for n in range(1, 30)],
        make_reading("020", STAGE, 1.0001, None, delay=130),
        make_reading("020", FLOW, 5.5, 7.0, delay=120),
        make_reading("025", "00010", 3, 12.5),
        make_reading("25", STAGE, 3, 1.0),
        *[
            make_reading("25", code, hour, 2.0)
            for code in (STAGE, FLOW)
            for hour in (4, 5)
        ],
        *[make_reading("033", STAGE, hour, 2.0 + hour / 4) for hour in range(1, 6)],
        make_reading("033", STAGE, 5, None, delay=120),
        make_reading("033", FLOW, 7, NAN),
        make_reading("034", STAGE, 2, 911.0),
        make_reading("034", STAGE, 2, None, delay=125),
    ]


def _rain_readings() -> list[tuple]:
    rng = random.Random(11)
    rows = [
        (
            location_id,
            naive_at(hour),
            rng.choice([0.0] * 9 + [0.1, 2.5, None, NAN]),
            at(hour + delay),
        )
        for location_id in (10, 11, 12, 20, 90, 77)
        for hour in range(-8, 96)
        for delay in rng.choice([[], [7], [7], [7], [7], [7], [7, 7], [7, 31]])
    ]
    dst_start_rows = [
        (10, datetime(2025, 3, 9, hour, 30), 1.0, at(0)) for hour in (1, 2, 3)
    ]
    anomalous_rows = [(20, naive_at(2.5), 4.0, at(9)), (20, naive_at(30), -1.0, at(99))]
    return [*rows, *rows[::20], *dst_start_rows, *anomalous_rows]


def _gauge_body(*series: tuple) -> str:
    def make_series(codes: list[str], *blocks: list[tuple]) -> dict:
        values = [
            {"value": [p and {"dateTime": p[0], "value": p[1]} for p in b]}
            for b in blocks
        ]
        return {
            "variable": {"variableCode": [{"value": c} for c in codes]},
            "values": values,
        }

    return json.dumps(
        {"note": 1, "value": {"timeSeries": [s and make_series(*s) for s in series]}}
    )


def _gauge_payloads() -> list[tuple]:
    def make_points(hours: range, value_fn: object) -> list[tuple]:
        return [(at(hour).isoformat(), str(value_fn(hour))) for hour in hours]

    stages = make_points(range(80, 104), lambda hour: 1 + hour % 7 / 2)
    flows = make_points(
        range(80, 104), lambda hour: 9 * (1 + hour % 7 / 2) ** 2 + hour % 3
    )
    raw_values = [
        "Ice",
        "NaN",
        "",
        " 1.84 ",
        "1e1",
        "1d",
        "0x10",
        "1e999",
        "-.5",
        "+2.",
        "1_0",
        None,
    ]
    invalid_times = [
        "2025-11-04",
        "2025-11-04T10:00:00",
        "2025-02-30T10:00:00Z",
        "soon",
        None,
    ]
    dirty_points = [
        *[(at(100 + n / 4).isoformat(), text) for n, text in enumerate(raw_values)],
        *[(time, "1.0") for time in invalid_times],
        None,
        ("2025-11-02T01:30:00.250-05:00", "3.0"),
        ("2025-11-02T06:30:00.250Z", "3.5"),
    ]
    boundary_points = make_points(range(-11, -8), abs) + make_points(
        range(110, 112), abs
    )
    valid_body = _gauge_body(([STAGE], stages), ([FLOW, "99"], flows, stages))
    return [
        ("015", 104, valid_body),
        ("015", 104, _gauge_body(([STAGE], dirty_points))),
        ("015", 82, _gauge_body(([FLOW], make_points(range(78, 84), float)))),
        (
            "010",
            110,
            _gauge_body(
                ([STAGE], boundary_points),
                (["00010"], dirty_points),
                ([], stages),
                None,
            ),
        ),
        ("011", 104, _gauge_body(([STAGE], stages), ([FLOW], flows), ([STAGE],))),
        ("012", 104, valid_body),
        ("012", 105, valid_body[:-1]),
        ("013", 104, valid_body[: len(valid_body) // 2]),
        ("014", 104, _gauge_body()),
        ("020", 104, '{"value": null}'),
        *[("025", 104, body) for body in MALFORMED_BODIES],
        ("15", 104, valid_body),
        ("15", 104, None),
    ]


def _rain_payloads() -> list[tuple]:
    def make_body(times: list | None, amounts: list | None) -> str:
        return json.dumps({"hourly": {"time": times, "precipitation": amounts}})

    hours = [
        naive_at(hour).isoformat(timespec="minutes")
        for hour in (-25, -24, 60, 61, 119, 120)
    ]
    dirty_times = [
        "2025-11-02T01:00",
        "2025-11-02T01:00",
        None,
        "n/a",
        "2025-11-31T01:00",
        "2025-11-02",
    ]
    return [
        (10, 100, make_body(hours, [1, 2, 0.0, 4, 5, 6])),
        (10, 100, make_body(dirty_times, [1.0, None, 1, 1, 1, 1])),
        (11, 62, make_body(hours, [0.5] * 6)),
        (11, 99, make_body(hours, [9.0])),
        (12, 99, make_body(hours, None)),
        (13, 99, make_body([], [])),
        (20, 99, '{"error": true, "reason": "out of range"}'),
        *[
            (90, 99, text)
            for text in [*MALFORMED_BODIES, make_body(hours, [1] * 6)[:-1]]
        ],
        (77, 101, make_body(hours, [7] * 6)),
    ]


def _outlook_payloads() -> list[tuple]:
    def make_body(*entries: tuple) -> str:
        values = [{"validTime": time, "value": value} for time, value in entries]
        return json.dumps(
            {"properties": {"quantitativePrecipitation": {"values": values}}}
        )

    def format_interval(hours: float, duration: str) -> str:
        return at(hours).isoformat() + duration

    valid_entries = [
        (format_interval(hour, "/PT2H"), hour % 3 * 0.5) for hour in range(0, 100, 2)
    ]
    durations = [
        "",
        "/",
        "/P",
        "/PT0H",
        "/PT30M",
        "/P1D",
        "/P1DT6H",
        "/P1DT",
        "/P9999D",
        "/PT1H/x",
    ]
    dirty_entries = [
        (format_interval(20.5 + n, duration), 3.0)
        for n, duration in enumerate(durations)
    ]
    overlapping_entries = [
        (format_interval(40, "/PT6H"), 1.0),
        (format_interval(40, "/PT1H"), None),
    ]
    return [
        (1, -30, make_body(*valid_entries)),
        (1, 20.7501, make_body(*dirty_entries)),
        (
            1,
            20.7501,
            make_body(
                *overlapping_entries,
                (format_interval(18, "/PT6H"), 6.0),
                ("tbd/PT1H", 1),
                (None, 1),
            ),
        ),
        (2, 120, make_body(*valid_entries)),
        (3, 5, '{"properties": {}}'),
        *[
            (2, 121, text)
            for text in [*MALFORMED_BODIES, make_body(*valid_entries)[:-2]]
        ],
        (9, 0, make_body(*valid_entries)),
    ]


def _rating_downloads() -> list[tuple]:
    lines = [
        "# made up",
        "",
        "DEP\tx\tINDEP\tDEP",
        "16N\t1S\t16N",
        "40\t\t 2.0 ",
        "#",
        "10\t\t1.2",
    ]
    lines += ["--\t\t1.5", "7", "35\t\t2", "30\t\t2.6", "900\t\t3.5", "0\t\t-1"]
    return [
        ("010", 1, "INDEP\tDEP\n1\t1\n"),
        ("010", 2, "\r\n".join(lines)),
        *[("010", 3, body) for body in MALFORMED_BODIES],
        (
            "011",
            1,
            "INDEP\tflow\n"
            + "".join(f"{n / 7}\t{n * n}\n" for n in (*range(8, 20), 900)),
        ),
        ("012", 1, "a\tb\n2.0\t55"),
        ("013", 1, "a\tb\n2.0\t55"),
        ("013", 1, "a\tb\n"),
        ("014", 1, "# nothing\tbut comments"),
        ("99", 1, "a\tb\n1\t2\n3\t4"),
    ]


def _rating_params() -> list[tuple]:
    def make_body(low: dict, high: dict | None, **extra_fields: object) -> str:
        return json.dumps(
            {**extra_fields, "low_flow": low, "high_flow": high}, indent=2
        )

    low = {"A": 21.0, "B": 2}
    high = {"A": 30, "B": 1.7}
    return [
        ("010", 1, make_body(low, high)),
        ("011", 1, make_body(low, high, piecewise_breakpoint=1.9)),
        ("011", 2, make_body({"A": 21.0, "B": NAN}, high)),
        ("012", 1, make_body(low, {"A": 0, "B": 2}, piecewise_breakpoint=1.9)),
        ("013", 1, make_body(low, None)),
        ("013", 1, make_body(low, high, piecewise_breakpoint=2.22)),
        ("015", 1, make_body(low, {"A": 1, "B": 700}, piecewise_breakpoint=None)),
        ("020", 1, make_body({"a": 1, "b": 2}, high)),
        ("025", 1, make_body(low, high)[:-2]),
        *[("033", 1, text) for text in MALFORMED_BODIES],
        ("99", 1, make_body(low, high)),
    ]


def _published_forecasts() -> list[tuple]:
    def make_body(timestamp: str | None, **targets: tuple | None) -> str:
        entries = {
            t: v and dict(zip(("current", "projected"), v)) for t, v in targets.items()
        }
        return json.dumps({"timestamp": timestamp, **entries}, indent=4)

    default_targets = dict(
        outlet_flow=(80.25, 95.35), lake_height=(910.125, 2.675), bridge_flow_est=(9, 9)
    )
    hourly_forecasts = [
        (1, 30 + n, make_body(f"2025-11-01 {n:02}:00 AM", **default_targets))
        for n in range(1, 13)
    ]
    return [
        *hourly_forecasts,
        (
            1,
            50,
            make_body(
                "2025-11-02 01:00 AM", outlet_flow=(1, 2), midstream_flow=(70, 60)
            ),
        ),
        (
            1,
            50,
            make_body("2025-11-02 01:00 AM", outlet_flow=(NAN, 2), midstream_flow=None),
        ),
        (1, 51, make_body("2025-03-09 02:00 AM", outlet_flow=(1,))),
        (1, 52, make_body("2025-02-30 01:00 PM", **default_targets)),
        (1, 53, make_body("2025-11-01 13:00 PM", **default_targets)),
        (
            1,
            60,
            make_body(
                "",
                **default_targets,
                midstream_flow=(None, 3),
                headwater_height=(-1.005, 0.995),
            ),
        ),
        (2, 10, make_body("2025-10-31 12:00 PM", **default_targets)),
        (2, 11, make_body("2025-10-31 01:00 PM", **default_targets)[:-1]),
        (3, 10, make_body("2025-10-30 05:00 PM", **default_targets)),
        *[(3, 11, text) for text in MALFORMED_BODIES],
        (9, 10, make_body(None, outlet_flow=(12345678.96, 0))),
    ]


def _network_files() -> list[tuple]:
    lines = [
        "time_flow,outlet_flow,lake_temp,lake_height,outlet_flow,LAKE_HEIGHT",
        "2025-10-20 14:15:00,1,2,3,4,5,6",
        "",
        "time_flow,outlet_flow",
        "2025-10-20 14:15:00+00:00,Ice,2, 7.5 ",
        "2025-10-20 09:30:00-05:00,8,,NaN,",
        "2025-10-20,9,9,9",
        "2025-10-20 14:45:00",
    ]
    return [
        (1, 2, "\r\n".join(lines) + "\r\n"),
        (
            1,
            1,
            ",lake_height,outlet_flow\n2025-10-20 14:15:00,0,0\n2025-10-20 14:30:00,-2,0",
        ),
        (2, 1, "2025-10-20 14:15:00,outlet_flow"),
        *[(3, 1, body) for body in MALFORMED_BODIES],
    ]
