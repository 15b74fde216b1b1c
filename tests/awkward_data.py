"""A small synthetic edge-case dataset with frequent ties, nulls and duplicate keys.

Values are sampled from short lists to force collisions. CSV lines are deliberately corrupted.
"""

import random
from datetime import date
from pathlib import Path

from isotherm.metrics import TOPIC_CODES
from isotherm.schemas import YEARS
from tests.support import make_indicator_row, make_timestamp, month, write_tables

COUNTRIES = [
    "United States",
    "India",
    "Mexico",
    "india ",
    "Åland",
    "A\u030aland",
    "",
    None,
]
CITIES = [
    "Ash",
    "ash",
    "Ash ",
    'The "Quay", East',
    "Жук",
    "\U0001f30d",
    "Ａ",
    "a\nb",
    "",
    None,
]
STATES = ["Texas", "Ohio", "texas", "", None]
LATITUDES = [
    "10.00N",
    "10.20N",
    "10.45N",
    "0.00S",
    "5S",
    "90N",
    "90.01N",
    "12.6n",
    "",
    None,
]
LONGITUDES = [
    "179.95E",
    "179.95W",
    "180E",
    "180.0W",
    "0E",
    "20.10E",
    "181E",
    "8,75E",
    None,
]
TEMPERATURES = [-40.0, -1.5, 0.0, 0.1, 15.0, 15.000000000000002, 27.25, 81.5, None]
MARGINS = [0.05, 0.5, 1.0, 1.5, 3.25, None]
MONTHS = [
    month(1743, 11),
    *[month(1755, n) for n in (8, 9, 10)],
    month(1830),
    month(1972, 6),
]
MONTHS += [month(1999, n) for n in range(11, 16)] + [month(2013, 9), None]
LABELS = [
    "Survival to age 65, male (% of cohort)",
    "Death rate, crude (per 1,000 people)",
    "Population, total",
    ' padded "label" ',
    None,
]
CODES = sorted({code for codes in TOPIC_CODES.values() for code in codes}) + [
    "sp.pop.totl",
    None,
]

DATE_FIELDS = [
    "2000-02-29",
    '"1743-11-01"',
    "",
    '""',
    "1900-02-29",
    "2000-1-1",
    "0000-01-01",
]
NUMBER_FIELDS = [
    "1",
    "-0.5",
    '"2e3"',
    "1E-400",
    "",
    "1e999",
    " 1",
    "+1",
    ".5",
    "5.",
    "NaN",
    "٣",
]
TEXT_FIELDS = [
    "Ash",
    " Ash ",
    '"a,b"',
    '"""x"""',
    '""""',
    '""',
    "",
    "Жук",
    '"open',
    'a"b',
    '"a"b',
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def random_measurement():
        return pick(MONTHS), pick(TEMPERATURES), pick(MARGINS)

    def random_city_row():
        return (
            *random_measurement(),
            pick(CITIES),
            pick(COUNTRIES),
            pick(LATITUDES),
            pick(LONGITUDES),
        )

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) * 5 // 4
        )

    def generate_time_series(*location_fields):
        """Yield twenty years of monthly rows with seasonality, ties, gaps and a few outliers."""
        for n in range(1, 241):
            base_temp = (
                10.0 + n % 12 + pick([-1, -0.5, 0, 0.5, 1, rng.random() * 2]) + n // 200
            )
            if rng.random() > 0.015:
                reported_temp = pick(
                    [base_temp] * 90 + [base_temp * 9, -base_temp, base_temp * 1.8 + 32]
                )
                yield (month(1994, n), reported_temp, pick(MARGINS), *location_fields)

    def random_year_values():
        return {
            y: pick([0.0, -1.5, 2.0, 1e9, rng.random()])
            for y in YEARS
            if rng.random() < 0.7
        }

    locations = [(c, n, "10.20N", "20.10E") for c in CITIES[:3] for n in COUNTRIES[:2]]
    country_rows = [(*random_measurement(), pick(COUNTRIES)) for _ in range(160)]
    state_rows = [
        (*random_measurement(), pick(STATES), pick(COUNTRIES)) for _ in range(200)
    ]
    country_names = [*COUNTRIES, "Mexica", "ALAND", "Unted Sates", "Nowhere"]
    return write_tables(
        folder,
        city_temps=add_duplicates(
            [random_city_row() for _ in range(400)]
            + [row for location in locations for row in generate_time_series(*location)]
        ),
        major_city_temps=add_duplicates([random_city_row() for _ in range(60)]),
        country_temps=add_duplicates(
            [row for row in country_rows if row[3] != "India" or row[1] != 81.5]
            + list(generate_time_series("Mexico"))
        ),
        state_temps=add_duplicates(
            [row for row in state_rows if row[3] != "Texas" or row[2] != 3.25]
        ),
        globe_temps=[_random_global_temp_row(rng, dt) for dt in MONTHS[1:-1]],
        indicators=add_duplicates(
            [
                make_indicator_row(
                    pick(country_names), pick(CODES), random_year_values(), pick(LABELS)
                )
                for _ in range(150)
            ]
            + [
                make_indicator_row(n, c, random_year_values(), LABELS[2])
                for n in ("India", "Mexico")
                for c in CODES
            ]
            + [
                make_indicator_row("Silent", "SP.POP.TOTL", {}),
                make_indicator_row("Silent", CODES[0], {1960: 0.0}),
            ]
            + [make_indicator_row("Mexico", "FLAT", dict.fromkeys(YEARS, 0.1))]
        ),
        city_csv_lines=_generate_csv_lines(
            rng, [DATE_FIELDS] + [NUMBER_FIELDS] * 2 + [TEXT_FIELDS] * 4
        ),
        indicator_csv_lines=_generate_csv_lines(
            rng, [TEXT_FIELDS] * 4 + [NUMBER_FIELDS] * 57
        ),
        city_feed=add_duplicates(
            [
                (
                    n,
                    make_timestamp(pick([-139_000, -1, 0, 11, 13, 24])),
                    *random_city_row(),
                )
                for n in range(500)
            ]
        ),
        indicator_revisions=[
            (n, make_timestamp(pick([0, 1, 2, 3, 4, 24, 25, 26, 2000])))
            + (
                pick([date(1960, 1, 1), date(2016, 1, 1), None]),
                pick(["India", "Mexico", None]),
            )
            + (
                "XXX",
                pick(LABELS),
                pick(["SP.DYN.TO65.MA.ZS", "SP.URB.GROW", "other", None]),
            )
            + (pick([0.0, 1.5, None]),)
            for n in range(900)
        ],
    )


def _random_global_temp_row(rng: random.Random, dt: date) -> tuple:
    numeric_strings = [
        "8.242",
        "-0.0000000005",
        "0.0000000005",
        "14.870000000000001",
        "7",
        "7.0",
        None,
    ]
    land_temp = (
        None if dt in MONTHS[1:3] or dt == month(2000, 2) else rng.choice([3.5, 8.25])
    )
    return (dt, land_temp, rng.choice(MARGINS), *rng.choices(numeric_strings, k=6))


def _generate_csv_lines(
    rng: random.Random, column_choices: list[list[str]]
) -> list[tuple]:
    """Generate lines for CSV files with valid, missing or malformed headers, or only a header."""

    def random_line() -> str:
        fields = [rng.choice(choices[:4]) for choices in column_choices]
        fuzz_index = rng.randrange(len(column_choices))
        fields[fuzz_index] = rng.choice(column_choices[fuzz_index])
        return ",".join(rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []]))

    header = ",".join(f'"column {n}"' for n in range(len(column_choices)))
    files = {
        "mixed.csv": [header, *[random_line() for _ in range(300)], header],
        "short.csv": [header, random_line(), random_line()],
        "narrow.csv": ["whole,,long", "1,,1234567890123456789", "-22,,1"],
        "header_only.csv": [header],
        "bad_header.csv": ['"dt', random_line()],
        "no_header.csv": [None, random_line()],
    }
    numbered_lines = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    return [
        (line_id, *row)
        for line_id, row in enumerate(numbered_lines)
        if row[2] is not None
    ]
