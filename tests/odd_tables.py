"""Small input tables covering edge cases. All data, including the malformed JSON, is synthetic."""

import json
from random import Random

from tests.rows import at, body, load, nth_day, raw_row, response_row

CITIES = [
    *("Aby", "aby", " Aby ", "", "A|2026-01-01", 'Port "Q", East'),
    *("S\N{LATIN SMALL LETTER E WITH ACUTE}r", "Se\N{COMBINING ACUTE ACCENT}r"),
    *(
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{MATHEMATICAL BOLD CAPITAL A}",
        "a\nb\\N",
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "weather_daily": _make_daily_rows(rng),
        "weather_loads": _make_loads(rng),
        "api_responses": _make_responses(),
        "locations": _make_locations(),
        "location_lists": _make_location_lists(),
        "dashboard_filters": _make_filters(),
    }


def _make_reading(rng: Random, city: str | None, day: int, **overrides) -> dict:
    """Build a random raw row, sampling from small sets so that ties, nulls and threshold values are common."""
    choice = rng.choice
    values = {
        "mean": choice([None, 7.0, 9.0, 10.0, 10.005, 11.0, 13.0, 14.5, 25.0]),
        "rain": choice([None, 0.0, 0.0, 0.0, 0.99, 1.0, 4.125, day / 10 % 30]),
        "latitude": choice([None, 1.0, 1.5]),
        "temperature_max": choice([None, 15.0, 15.1, 16 + day / 100]),
        "temperature_min": choice([None, -0.0, 5.0, 4 - day / 100]),
        "precipitation_hours": choice([None, 0.0, 3.0]),
        "wind_speed_max": choice([None, 8.0, 20.5]),
    }
    return raw_row(day, city=city, **values | overrides)


def _make_daily_rows(rng: Random) -> list[dict]:
    rows = []
    for city_index, city in enumerate(CITIES):
        for day in range(-400 if city_index < 2 else 30, 100):
            if rng.random() < 0.08 or 50 <= day < 50 + city_index:
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                is_forecast = None if rng.random() < 0.03 else day > 92
                ingested_at = rng.choice([None, at(90), at(92)])
                rows.append(
                    _make_reading(
                        rng, city, day, is_forecast=is_forecast, ingested_at=ingested_at
                    )
                )
    rows += rng.sample(rows, 40)
    rows += [
        raw_row(day, 20 if 70 <= day <= 72 else 10, city="Stuck", ingested_at=at(91, 5))
        for day in range(30, 80)
    ]
    rows += [
        raw_row(day, city="Only forecasts", is_forecast=True, ingested_at=None)
        for day in range(85, 95)
    ]
    rows += [
        raw_row(80, city="No flags", is_forecast=None),
        raw_row(80, None, city="Unusable"),
    ]
    rows += [
        raw_row(88, rain=-2, city="Faulty"),
        raw_row(89, city="Faulty", temperature_min=9, temperature_max=8),
    ]
    rng.shuffle(rows)
    return rows


def _make_loads(rng: Random) -> list[dict]:
    def make_batch(fetch_day: int) -> list[dict]:
        return [
            _make_reading(
                rng, city, day, is_forecast=day > fetch_day, ingested_at=at(fetch_day)
            )
            for city in [*rng.sample(CITIES, 8), "New", None]
            for day in range(fetch_day - 5, fetch_day + 6)
            for _ in range(rng.choice([1, 1, 2]))
        ]

    steady_rows = [
        raw_row(90, city="Steady", precipitation_hours=n, longitude=n // 2)
        for n in range(4)
    ]
    return [
        *load(
            93,
            *make_batch(93),
            raw_row(88, city="Faulty"),
            raw_row(89, None, city="Faulty"),
            steady_rows[0],
        ),
        *load(
            96, *make_batch(96), raw_row(95, rain=-1.0, city="Faulty"), steady_rows[1]
        ),
        *load(97, *make_batch(94), raw_row(95, city="Faulty"), steady_rows[2]),
        *load(99, *make_batch(99), steady_rows[3]),
        *load(100, raw_row(100, city=None)),
    ]


def _make_responses() -> list[dict]:
    days = [nth_day(89), nth_day(100), nth_day(101), nth_day(102)]
    valid_body = body(days, offset=-25200)
    units = {
        "temperature_2m_max": "°F",
        "precipitation_sum": "mm ",
        "precipitation_hours": 5,
        "wind_speed_10m_max": None,
    }
    invalid_arrays = [[1.0], None, {}, [1, 2, 3, "n/a"], [True] * 4, ["75F"] * 4]
    loadable_bodies = [
        valid_body,
        body([]),
        body(
            ["2026-4-9", "2026-04-09", "2024-02-29"],
            offset=None,
            temperature_2m_mean=[1, 2.5, None, "surplus"],
        ),
        body(days, offset="64800", precipitation_sum=["0.5", 1e-3, -0.0, None]),
        json.dumps(
            {"daily_units": units, "hourly": {"time": [1]}, **json.loads(valid_body)},
            indent=1,
        ),
        json.dumps({**json.loads(valid_body), "daily_units": "metric"}),
    ]
    malformed_bodies = [
        *(
            None,
            "",
            "null",
            "<html>",
            valid_body[:-1],
            valid_body + "}",
            f"[{valid_body}]",
        ),
        *("{}", '{"daily": []}', '{"daily": {"time": "2026-01-01"}}'),
        *(body(days, precipitation_hours=array) for array in invalid_arrays),
        *(
            body([day])
            for day in (
                "2026-02-30",
                "26-01-01",
                "2026-01-01T00:00",
                "2026-01",
                None,
                20260101,
            )
        ),
        body(days, offset="east"),
    ]
    rows = [
        response_row(10 + n, text, 101, CITIES[n // 2])
        for n, text in enumerate(loadable_bodies)
    ]
    rows += [
        response_row(1, body(days, temperature_2m_mean=[5, 6, 7, 8]), 103, "Aby"),
        response_row(2, valid_body, 102, "aby"),
    ]
    rows += [
        response_row(3, body([nth_day(88), nth_day(89)]), 103, "Faulty"),
        response_row(4, body([]), 104),
    ]
    rows += [
        response_row(100 + n, text, 102) for n, text in enumerate(malformed_bodies)
    ]
    rows += [
        response_row(5, valid_body, 102, None),
        response_row(6, valid_body, 102, status=400),
        response_row(7, None, 102, status=None),
    ]
    return rows + rows[::3]


def _make_locations() -> list[dict]:
    coordinates = [
        (0, 179.9),
        (0, -179.9),
        (0, 180),
        (0, -180),
        (0, 180),
        (90, 0),
        (90, 70),
        (89.9, -120),
    ]
    rows = [
        (city, *lat_lon, ["North", "South", None][n % 3])
        for n, (city, lat_lon) in enumerate(zip(CITIES, coordinates))
    ]
    rows += [
        ("Aby", 0.0, 179.8, "South"),
        ("Aby", 95.0, 0.0, None),
        rows[0],
        (None, 0.0, 179.9, "North"),
    ]
    rows += [
        ("Stuck", 0.1, 179.95, "North"),
        ("No data", 10.0, 10.0, "North"),
        ("Nowhere", None, 3.0, "South"),
    ]
    return [
        dict(zip(("city", "latitude", "longitude", "region_name"), row)) for row in rows
    ]


def _make_location_lists() -> list[dict]:
    def make_entry(city, latitude=1, longitude=2.5):
        return {"city": city, "latitude": latitude, "longitude": longitude}

    payloads = [
        [
            make_entry("Aby", 3),
            make_entry("Aby", 4),
            make_entry("aby", 0, -179.9),
            make_entry("Nowhere"),
            make_entry("Ü\t", -90, 180),
        ],
        [
            make_entry("Aby", 5),
            make_entry("Aby", 91),
            make_entry(7),
            make_entry(None),
            make_entry("Text", "1"),
            make_entry("Flag", True),
            {},
        ],
        [
            None,
            1,
            "text",
            [make_entry("Nested")],
            json.dumps(make_entry("Quoted")),
            make_entry("Extra") | {"note": {"city": "x"}},
        ],
        [],
        make_entry("Lone"),
    ]
    bodies = [*map(json.dumps, payloads), None, "", '[{"city": "Cut"', "[] []"]
    return [
        {"list_id": list_id, "submitted_at": at(1), "body": text}
        for list_id, text in enumerate(bodies)
    ]


def _make_filters() -> list[dict]:
    rows = [
        (CITIES + ["Stuck", "Only forecasts"], None, None, None),
        (["Aby", "Aby", None, "ABY", "aby"], nth_day(90), None, at(96, 7)),
        (["Aby", "Stuck", "New"], None, nth_day(60), at(1)),
        (["Aby", "aby"], nth_day(95), nth_day(90), at(100)),
        ([], None, None, None),
        (None, None, None, None),
        *(
            (
                ["Aby", CITIES[n % 5]],
                nth_day(88 + n % 9),
                nth_day(96),
                at(93 + n % 7, 7),
            )
            for n in range(150)
        ),
    ]
    columns = ("cities", "start_date", "end_date", "viewed_at")
    return [
        {"filter_id": filter_id, **dict(zip(columns, row))}
        for filter_id, row in enumerate(rows)
    ]
