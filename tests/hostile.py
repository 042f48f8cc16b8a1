"""Randomly generated test tables with a high rate of edge cases.

Regular values are multiples of a power of two, so sums are order-independent and
comparisons with zero or with each other give the same result in every engine.
"""

from __future__ import annotations

import itertools
from math import inf, nan
from pathlib import Path
from random import Random

from hearthcast.sources.tables import SHEET_YEARS
from tests import builders
from tests.builders import HOUSEHOLDS, Workbook

_STOCKS = [HOUSEHOLDS, "Commercial Floor Area", None]
_ZONES = ["north", " North ", 'Évr, "old"\r\ntown', "", None, "south", "east"]
_SERVICES = ["Space Heating", "Space Cooling", "Water Heating", "Lighting", None]
_DEMANDS = ["Residential Main", "Residential Extra", "Residential Lighting", None]
_FUELS = ["Electricity", "Natural Gas", "Wood", None]
_TECHNOLOGIES = ["pump", "boiler", "panel", ' odd, "name"\n', "", None]
_EDGE_CASE_NUMBERS = [None, None, 0.0, -0.0, -2.0, 512.0, nan, inf, -inf]
_EDGE_CASE_CELLS = [
    None,
    "",
    " \t",
    "n/a",
    "1,250",
    "2025F",
    "1899",
    "2101",
    "2026.7",
    " 2027 ",
    "1e999",
]
_EDGE_CASE_CELLS += [
    "NaN",
    "0x10",
    "7.",
    ".5",
    "-0",
    "0",
    "3\n",
    "١٢",
    "Stock",
    "1e10",
    "-1",
    "1",
]


def write_tables(folder: Path, seed: int) -> None:
    """Generate all input tables and write them to `folder`."""
    rng = Random(seed)
    books = workbooks(seed)
    tables = builders.combine_studies(
        *(_generate_study(rng, study_id) for study_id in range(1, 61))
    )
    tables["adoption_plans"].append((1, 999, "pump", 0.5))
    tables["emission_factors"] = [
        ("usual", "Electricity", 3.5),
        ("usual", "Natural Gas", 5.0),
        ("odd", "Electricity", 0.0),
        ("odd", "Natural Gas", None),
        ("odd", "Wood", -1.0),
        ("wild", "Wood", inf),
        ("wild", "Electricity", nan),
        ("unused", "Hydrogen", 1.0),
    ]
    tables["stock_revisions"] = _generate_revisions(rng)
    tables["sheet_rows"] = builders.sheet_rows(books)
    tables["workbook_files"] = _generate_uploads(rng, books)
    tables["tech_turnover"] = _generate_turnover(Random(seed))
    for name, rows in tables.items():
        rng.shuffle(rows)
        builders.write_table(folder / f"{name}.parquet", name, rows)


def workbooks(seed: int) -> dict[int, Workbook]:
    """Return copies of the valid workbook keyed by ID, each with up to three random corruptions."""
    rng, books = Random(seed), {}
    for workbook_id in range(1, 151):
        books[workbook_id] = book = builders.scaled_workbook(rng.choice([1, 1, 2]))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            _corrupt_workbook(rng, book)
    return books


def _generate_study(rng: Random, study_id: int) -> dict[str, list[tuple]]:
    """Generate a study. Every third one has unique keys and valid shares, so some pass validation."""
    has_unique_keys = study_id % 3 == 0
    edge_case_rate = rng.choice([0, 0.03, 0.25])

    def sample_value(*regular_values: float) -> float | None:
        return rng.choice(
            _EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else regular_values
        )

    def sample_keys(fraction: float, *labels: list) -> list[tuple]:
        sampled = [key for key in itertools.product(*labels) if rng.random() < fraction]
        copy_counts = [1] if has_unique_keys else [1, 1, 1, 2, 3]
        return [
            (study_id, *key) for key in sampled for _ in range(rng.choice(copy_counts))
        ]

    def fill_years(keys: list[tuple], *regular_values: float) -> list[tuple]:
        return [
            (*key, *(sample_value(*regular_values) for _ in SHEET_YEARS))
            for key in keys
        ]

    fuel_mix = fill_years(sample_keys(0.6, _SERVICES, _FUELS), 0.25, 0.5, 1.0)
    if study_id % 3 != 1:
        fuel_mix = [
            builders.constant_row(study_id, service, fuel, 0.5)
            for service in rng.sample(_SERVICES, 4)
            for fuel in rng.sample(_FUELS, 2)
        ]
    tech_keys = sample_keys(
        0.12, _TECHNOLOGIES, ["Residential", None], _SERVICES, _FUELS
    )
    plan_keys = sample_keys(0.3, [1, 2, 3, 4, 5], [*_TECHNOLOGIES, "unknown"])
    study = {
        "stock": fill_years(sample_keys(0.7, _STOCKS, _ZONES), 64.0, 96.0, 200.0),
        "demand_scaling": fill_years(
            sample_keys(0.15, _DEMANDS, _SERVICES, _ZONES, _STOCKS), 1.0, 2.5, 8.0
        ),
        "fuel_mix": fuel_mix,
        "baseline_efficiency": fill_years(
            sample_keys(0.8, _SERVICES, _FUELS), 0.5, 1.0, 2.0
        ),
        "tech_characteristics": [
            (*key, sample_value(0.125, 0.5, 1.0)) for key in tech_keys
        ],
        "tech_efficiency": fill_years(
            sample_keys(0.8, _TECHNOLOGIES) + sample_keys(0.1, ["pump"]), 1.0, 2.0, 4.0
        ),
        "tech_unit_cost": fill_years(
            sample_keys(0.7, _TECHNOLOGIES, ["Residential"], ["each", None]),
            100.0,
            150.0,
            400.0,
        ),
        "adoption_plans": [
            (
                scenario,
                study_id,
                technology,
                sample_value(1 / 64, 1 / 8, 1 / 4, -1 / 32),
            )
            for _, scenario, technology in plan_keys
        ],
    }
    if rng.random() < 0.15:
        study.update({name: [] for name in rng.sample(sorted(study), 2)})
    return study


def _generate_revisions(rng: Random) -> list[tuple]:
    rows = []
    for revision_id in range(1500):
        edited_hour = rng.randrange(0, 240, 12)
        row = (
            revision_id,
            rng.randint(1, 12),
            rng.choice([HOUSEHOLDS, *_STOCKS]),
            rng.choice(_ZONES),
            rng.choice(
                [2025, 2025, 2026, 2030, 2030, 2021, 2040, 1900, 1899, 2101, None]
            ),
            rng.choice([*_EDGE_CASE_NUMBERS, 32.0, 64.0, 100.0, 128.0, 150.0]),
            rng.random() < 0.25,
            builders.hour(edited_hour),
            builders.hour(edited_hour + rng.choice([0, 1, 24, 25, 200])),
            rng.choice([None, "note"]),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_turnover(rng: Random) -> list[tuple]:
    def sample_value(*regular_values: float | None) -> float | None:
        return rng.choice(_EDGE_CASE_NUMBERS if rng.random() < 0.2 else regular_values)

    return [
        (
            study_id,
            technology,
            sample_value(0.5, 4.0, 8.0, 16.0, 96.0),
            rng.choice([None, 2020, 2026, 2028, 27, 20_270]),
            sample_value(0.125, 0.25, 0.5, 1.0, 75.0),
            sample_value(None, -1 / 4, -1 / 64, 1 / 128, 1 / 4),
            sample_value(None, -1 / 8, 1 / 64, 1 / 2),
        )
        for study_id in range(1, 56)
        for technology in rng.choices([*_TECHNOLOGIES, "unknown"], k=7)
    ]


def _generate_uploads(rng: Random, books: dict[int, Workbook]) -> list[tuple]:
    contents = {file_id: builders.build_xlsx(book) for file_id, book in books.items()}
    contents |= {1001: b"", 1002: b"Stock;Zone\r\n", 1003: contents[1][:700]}
    paths = [f"Évr/plan {i}.xlsx" for i in range(30)]
    return [
        builders.upload(
            file_id, rng.choice(paths), *rng.choices(range(20), k=2), content
        )
        for file_id, content in contents.items()
    ]


def _corrupt_workbook(rng: Random, book: Workbook) -> None:
    name = rng.choice(sorted(book))
    rows = book[name]
    manifest = book.get("Input_Params", [[]])
    row = rng.choice(rows)
    column = rng.randrange(max(map(len, rows)) + 1)
    match rng.randrange(14):
        case 0 | 1 | 2:
            row[column : column + 1] = [rng.choice(_EDGE_CASE_CELLS)]
        case 3:
            del book[name]
        case 4 | 5:
            rows.append(list(row))
        case 6:
            book[name] = (
                rows[: rng.choice([1, 2])] if rng.random() < 0.7 else [[None, " "]]
            )
        case 7:
            book[name] = [[], [" ", None], *rows, ["\t"]]
        case 8:
            book[name] = [cells[:column] + cells[column + 1 :] for cells in rows]
        case 9:
            book[name] = [cells + cells[column : column + 1] for cells in rows]
        case 10:
            book[name] = [cells[:2][::-1] + cells[2:] for cells in rows]
        case 11:
            new_name = name.replace("_", rng.choice([" ", "  ", " "]))
            book[new_name] = book.pop(name)
            manifest[:] = [
                [new_name if cell == name else cell for cell in entry]
                for entry in manifest
            ]
        case 12:
            extra_sheet = rng.choice(
                ["Fuel Prices", "Stock Turnover", "Demand Scaling"]
            )
            price = rng.choice([2, "?"])
            book[extra_sheet] = [
                ["Fuel", None, 2025, "2025.5"],
                ["Wood", "x", 1, price],
            ]
            manifest.insert(rng.choice([1, len(manifest)]), [extra_sheet, "3.9", None])
        case 13:
            book[name] = [
                [None if c is None else f" {c}\t" for c in cells] for cells in rows
            ]
