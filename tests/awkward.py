"""Synthetic input tables covering the edge cases that the jobs must handle."""

import math
import random
from codecs import BOM_UTF8
from datetime import date, datetime, timedelta

from tarn.plans.yearly import CLASS_BOUNDS

NAN = math.nan
LONG = 2**40
LATE_START = -2
ONE_DAY = 3
CONSTANT = 4
BEFORE_1980 = 5
NO_WEATHER = 6
SITE_DATE_RANGES = {
    LONG: (date(1997, 10, 15), date(2018, 2, 10)),
    LATE_START: (date(1979, 6, 1), date(1984, 5, 2)),
    ONE_DAY: (date(2000, 8, 1), date(2000, 8, 1)),
    CONSTANT: (date(2009, 12, 1), date(2013, 11, 30)),
    BEFORE_1980: (date(1979, 1, 1), date(1979, 3, 1)),
    NO_WEATHER: (date(1998, 1, 1), date(2001, 1, 1)),
}


def _generate_series(
    rng: random.Random, day_fraction: float, value_ranges: dict, sites=SITE_DATE_RANGES
) -> list[dict]:
    rows = []
    for site in sites:
        start, end = SITE_DATE_RANGES[site]
        for day in (start + timedelta(n) for n in range((end - start).days + 1)):
            in_gap = day.year == 2004 or (day.year, day.month) == (1982, 1)
            if day not in (start, end) and (in_gap or rng.random() > day_fraction):
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                row = {
                    name: (
                        20.0 if site == CONSTANT else _random_measurement(rng, *bounds)
                    )
                    for name, bounds in value_ranges.items()
                }
                received_at = datetime(*day.timetuple()[:3]) + timedelta(
                    rng.choice([1, 1, 1, 300])
                )
                row |= {"site_id": site, "obs_date": day, "received_at": received_at}
                row |= {"sample_id": len(rows), "provider": _random_provider(rng, site)}
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_measurement(rng: random.Random, low: float, high: float) -> float | None:
    return rng.choice([None, NAN, 0.0, *[round(rng.uniform(low, high), 1)] * 12])


def _random_provider(rng: random.Random, site: int) -> str:
    return rng.choice(
        ["agency", "Waterworks", *["waterworks"] * (site in (LONG, LATE_START))]
    )


def _generate_survey_years(rng: random.Random) -> list[dict]:
    rows = []
    for lake_id, n_years in {
        1: 1,
        2: 2,
        -3: 7,
        4: 39,
        5: 39,
        6: 39,
        7: 39,
        2**40: 39,
    }.items():
        for year in range(2019 - n_years, 2019):
            level = rng.uniform(0.5, 1.5)
            row = {
                name: rng.choice(
                    [bounds[0], *[round(bounds[-1] * rng.gauss(level, 0.2), 1)] * 8]
                )
                for name, bounds in CLASS_BOUNDS.items()
            }
            if rng.random() < 0.2:
                row[rng.choice(list(row))] = rng.choice([None, NAN])
            if lake_id == 4:
                row |= {
                    "cyano_es": 0.0,
                    "cyano_ls": 0.0,
                    "cyano_prev": 0.0,
                    "rain_es": 210.1,
                }
            if lake_id == 5:
                row |= {"colour_es": None, "colour_ls": NAN}
            if lake_id == 6:
                row |= {"tp_prev": 30.0 + year % 7, "tp_es": 61.0 + 2 * (year % 7)}
                row |= {"chla_prev": 0.1 * row["tp_es"]}
            rows += [row | {"survey_lake_id": lake_id, "obs_year": year}] * rng.choice(
                [1, 1, 3]
            )
    return rows


def make_ring(
    basin_id: int, points: list[tuple], polygon_no: int = 0, ring_no: int = 0
) -> list[dict]:
    """Build a ring's vertex rows, with non-contiguous sequence numbers starting below zero."""
    ids = {"basin_id": basin_id, "polygon_no": polygon_no, "ring_no": ring_no}
    return [
        {**ids, "seq_no": 3000 * i - 4000, "x": 4_400_000.0 + x, "y": 4_100_000.0 + y}
        for i, (x, y) in enumerate(points)
    ]


def _generate_basin_vertices() -> list[dict]:
    grid_aligned = make_ring(1, [(0, 0), (3000, 0), (3000, 3000), (0, 3000), (0, 0)])
    hole = make_ring(
        1, [(1000, 1000), (2000, 1000), (2000, 2000), (1000, 2000)], ring_no=2
    )
    island = make_ring(
        1, [(100, 6100), (900, 6200), (900, 6200), (500, 7900)], polygon_no=1
    )
    concave = [
        (500, 500),
        (500, 7500),
        (7300, 7100),
        (7300, 5200),
        (2100, 5900),
        (2600, 300),
    ]
    sliver = make_ring(3, [(999.9, 10), (1800, 10), (1800, 20)])
    off_grid = make_ring(4, [(-9000, -9000), (-7000, -8500), (-8000, -7000)])
    return [
        *grid_aligned * 2,
        *hole,
        *island,
        *make_ring(2, concave),
        *sliver,
        *off_grid,
    ]


def _generate_grid_slices(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        tile = [[_random_measurement(rng, 1, 290) for _ in range(6)] for _ in range(4)]
        row = {
            "slice_id": len(rows),
            "var_name": rng.choice(["RR", "RR", "TG", "TG", "tg"]),
            "obs_date": rng.choice(
                [date(2017, 12, 31), date(2018, 1, 1), date(2020, 1, 1)]
            ),
            "ix0": rng.choice([4400, 4406]),
            "iy0": rng.choice([4100, 4104]),
            "cell_values": rng.choice(
                [None, [], [tile[0][:2], None, []], tile, tile, tile]
            ),
            "received_at": datetime(2018, 1, rng.randint(1, 28)),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_inbox_files() -> list[dict]:
    # Synthetic, deliberately malformed input files.
    contents = [
        BOM_UTF8
        + b"Date , TP,colour,Colour\r\n2000-08-01, 1.5 ,,-2\r\n\r\n  \r\n01/08/2000,3,4,5",
        b"Date,TP\n01.08.00.,7\n01.08.00.,7\n"
        b"2001-02-29,1\n2001-2-3,1\n2001-02-03,1e3\n2001-02-03,.5\n",
        b"Date,Cyano_biovol_mm3_per_m3\n29/02/2000,120\n"
        b"29/02/2000\n29/02/2000,1,2\n,\n29/02/2000,NaN",
        b"Date,TP,TP\n2000-08-01,1,2\n",
        b"\nDate,TP\n2000-08-01,1\n",
        b"Date,TP\n2000-08-01,\xff\n",
        b"Date",
        b"",
        None,
    ]
    files = [
        {"file_name": "a.CSV", "content": content, "site_id": ONE_DAY}
        for content in contents
    ]
    return [*files, {"file_name": "a.csv.txt", "content": contents[1]}]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic test rows, keyed by table name."""
    rng = random.Random(1)
    weather = {"rr": (-1, 12), "tg": (-9, 30), "wind": (0, 9), "pet": (0, 4)}
    chemistry = dict.fromkeys(
        ("colour", "chla", "tp", "ss_min", "ss", "toc", "tdp"), (1, 45)
    )
    upstream = {
        LONG: CONSTANT,
        CONSTANT: LONG,
        LATE_START: NO_WEATHER,
        NO_WEATHER: None,
    }
    return {
        "weather_daily": _generate_series(
            rng, 0.6, weather, [s for s in SITE_DATE_RANGES if s != NO_WEATHER]
        ),
        "discharge_daily": _generate_series(rng, 0.2, {"q": (0, 9)}),
        "river_samples": _generate_series(rng, 0.03, {"tp": (5, 90)}),
        "lake_samples": _generate_series(rng, 0.06, chemistry),
        "ecology_samples": _generate_series(
            rng, 0.04, dict.fromkeys(("pti", "biovolume", "cyano"), (0, 3))
        ),
        "stations": [
            {"site_id": site, "upstream_site_id": up} for site, up in upstream.items()
        ],
        "survey_years": _generate_survey_years(rng),
        "basin_vertices": _generate_basin_vertices(),
        "grid_slices": _generate_grid_slices(rng),
        "inbox_files": _generate_inbox_files(),
    }
