"""Small synthetic input tables covering edge cases: nulls, ties, duplicates and malformed text."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from epitide.schemas import REQUIRED_FIELDS

REGIONS = [
    "NORTE",
    " norte ",
    "Sur",
    "Cañón",
    "CA\ufffdON",
    "",
    " ",
    None,
    "\tSUR",
    'A,"B";',
    "#1",
]
NAMES = ["ALTA", "alta ", "BAJA", "Peña", "PE\ufffdA", "", None]
CODES = ["010101"] * 4 + ["10101", "010101 ", "020202", "030303", "040404", "", None]
LOCALITIES = [
    "0101010001",
    "0101010002",
    "0202020001",
    "010101001",
    "0101010001\n",
    "s/d",
    None,
]
DISEASES = [
    "x sin signos",
    " CON SIGNOS ",
    "no grave",
    "GRAVE SIN SIGNOS",
    "otra",
    "",
    None,
]
INVALID_NUMBERS = [
    None,
    "",
    "x",
    "2O19",
    "7,5",
    "1e1",
    "1.2.3",
    "٧",
    "4294969320",
    "-",
    ".",
    "0",
    "-1",
]
AGES = [
    "0",
    "4",
    "4.9",
    "5",
    "+12",
    "18",
    " 30 ",
    "45",
    "60",
    "999",
    "2147483647",
    *INVALID_NUMBERS,
]
NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]
NEW_YEAR = datetime(2025, 1, 1)


def _format_number_randomly(rng: Random, value: int) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(INVALID_NUMBERS)
    return rng.choice(["{}", "{}", " {} ", "0{}", "{}.0", "+{}.9", "\t{}\n"]).format(
        value
    )


def _generate_case(rng: Random, years: list[int]) -> dict[str, str | None]:
    week = rng.choice([rng.randint(1, 54), rng.randint(1, 54), rng.randint(1, 6), 53])
    return {
        "region": rng.choice(REGIONS),
        "province": rng.choice(NAMES),
        "district": rng.choice(NAMES),
        "geo_code": rng.choice(CODES),
        "locality_code": rng.choice(LOCALITIES),
        "health_office": rng.choice(["Oficina", " OFICINA", "", None]),
        "disease": rng.choice(DISEASES),
        "diagnosis_code": rng.choice(["A97.0", " a97.1", "A97.2", "A97", None]),
        "year": _format_number_randomly(rng, rng.choice(years)),
        "week": _format_number_randomly(rng, week),
        "age": rng.choice(AGES),
        "age_unit": rng.choice(["A", " m", "d", "?", None]),
        "sex": rng.choice(["M", " f ", "X", "", None]),
    }


def _generate_notifications(rng: Random) -> list[dict]:
    rows = [
        _generate_case(rng, [*range(1999, 2026), *range(2015, 2025)])
        for _ in range(4000)
    ]
    single_case_regions = [
        ("LATE", "2024", "50"),
        ("ONCE", "2003", "53"),
        ("GONE", "2000", "1"),
    ]
    rows += [
        {**rows[0], "region": r, "geo_code": r, "year": y, "week": w}
        for r, y, w in single_case_regions
    ]
    return rows + rows[:200]


def _generate_feed(rng: Random) -> list[dict]:
    rows = [
        {
            "report_id": report_id,
            "reported_at": NEW_YEAR + timedelta(hours=rng.randrange(-20, 60) * 71),
            **_generate_case(rng, [2025] * 8 + [2024, 2026]),
        }
        for report_id in range(-5, 600)
    ]
    rows[0] |= {"geo_code": "NEW", "region": "SUR", "province": "P", "district": "D"}
    rows[0] |= {"year": "2025", "week": "3"}
    rows += rng.choices(rows, k=100) + [rows[0]] * 300
    return rng.sample(rows, len(rows))


def _generate_corrections(rng: Random) -> list[dict]:
    rows = [
        {
            "correction_id": correction_id,
            "report_id": rng.choice([7, rng.randrange(650), rng.randrange(60)]),
            "corrected_at": NEW_YEAR + timedelta(days=rng.choice([-900, 0, 1, 2])),
            "change_kind": rng.choice(["AMEND", "AMEND", "WITHDRAW", "withdraw"]),
            **(
                _generate_case(rng, [2024, 2025, 2025, 2026])
                if rng.random() < 0.9
                else {}
            ),
        }
        for correction_id in rng.sample(range(-50, 1000), 300)
    ]
    return rows + rows[:40]


def _generate_export_lines(rng: Random) -> list[dict]:
    rows = []
    for file_id in range(16):
        columns = rng.sample(
            [*REQUIRED_FIELDS, "locality_code"], len(REQUIRED_FIELDS) + 1
        )
        header = ";".join(columns)
        header_overrides = {
            1: "\ufeff" + header.upper(),
            2: header.replace(";", ","),
            3: header + ";SEX",
            4: header.replace("week", " week"),
            5: header.replace("year", '"year"'),
            6: "",
        }
        lines = [header_overrides.get(file_id, header)]
        for _ in range(0 if file_id == 7 else 25):
            case = _generate_case(rng, [2020, 2024, 2025]) | {
                "region": rng.choice(["sur", '"A;B"', '""'])
            }
            fields = [(case[column] or "").replace("\n", "") for column in columns]
            line = ";".join(fields)
            malformed_lines = [";".join(fields[:-2]), line + ";;", "", " ", header]
            lines.append(rng.choice([line] * 6 + malformed_lines))
        first_line_no = 2 if file_id == 8 else 1
        rows += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, first_line_no)
        ]
    return rng.sample(rows, len(rows))


def _generate_climate(rng: Random) -> list[dict]:
    def sample_reading(mean: float) -> float | None:
        return (
            rng.choice(NON_FINITE_VALUES)
            if rng.random() < 0.005
            else rng.gauss(mean, 2)
        )

    rows = [
        {
            "region": region,
            "year_month": year * 100 + month,
            "temperature": 20.1 if region == "SUR" else sample_reading(24),
            "humidity": sample_reading(70),
            "precipitation": sample_reading(8),
        }
        for region in [
            "NORTE",
            "SUR",
            "CAÑÓN",
            "CA\ufffdON",
            "",
            "\tSUR",
            'A,"B";',
            "#1",
            "norte",
        ]
        for year in range(1999, 2026)
        for month in range(14)
        for _ in range(rng.choices([0, 1, 2], [1, 200, 10])[0])
    ]
    return [
        *rows,
        {"region": "LATE", "year_month": 202403},
        {"region": "SUR", "year_month": -99},
    ]


def _generate_visits(rng: Random) -> list[dict]:
    def sample_measurement(mean: float) -> float | None:
        return (
            rng.choice(NON_FINITE_VALUES)
            if rng.random() < 0.05
            else round(rng.gauss(mean, 1), 1)
        )

    return [
        {
            "visit_id": visit_id,
            "patient_id": rng.choice([1, rng.randrange(80), rng.randrange(80)]),
            "seen_at": datetime(rng.randint(2021, 2025), 1, 1),
            "age": rng.choice([None, *range(30, 70)]),
            **{
                name: sample_measurement(10)
                for name in ("bmi", "glucose", "hba1c", "systolic")
            },
            "creatinine": 0.7,
            "adverse_outcome": rng.choice([0, 0, 1, 2, None]),
        }
        for visit_id in range(400)
    ]


def _generate_accidents(rng: Random) -> list[dict]:
    raw_dates = [
        "2022-07-04",
        " 7/4/2022 ",
        "12/31/2022",
        "01/02/2022",
        "2021-12-31",
        "2022-02-30",
    ]
    raw_dates += [
        "13/1/2022",
        "7/4/22",
        "2022-7-4",
        "2022-07-04 10:00",
        "2022",
        "",
        None,
    ]
    raw_dates += ["0000-01-01", "1/1/0000", "0001-01-01", "12/31/9999"]
    raw_counts = ["0", " 2 ", "02", "2.0", "2147483647", "n/a", "-1", None]
    rows = [
        {
            "accident_id": rng.randrange(20),
            "occurred_on": rng.choice(raw_dates),
            "state_name": rng.choice(["Alba", " ALBA", "Brisa", " ", None]),
            "deaths": rng.choice(raw_counts),
            "injured": rng.choice(raw_counts),
        }
        for _ in range(150)
    ]
    return (
        rows
        + rows[:30]
        + [{**row, "narrative": text} for row in rows[:9] for text in ("", "x")]
    )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "notifications": _generate_notifications(rng),
        "weekly_feed": _generate_feed(rng),
        "feed_corrections": _generate_corrections(rng),
        "export_lines": _generate_export_lines(rng),
        "climate_monthly": _generate_climate(rng),
        "clinic_visits": _generate_visits(rng),
        "road_accidents": _generate_accidents(rng),
    }
