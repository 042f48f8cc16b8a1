"""Brute-force reference implementations of the workbook jobs, computed file by file and row by row."""

from __future__ import annotations

import io
import itertools
import math
import zipfile
from collections import defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq

from hearthcast.queries import sheets_sql
from tests.builders import HEAT_PUMP, HOUSEHOLDS, YEARS, arrow_table
from tests.comparison import connect

_FACTORS = {"Electricity": 3.5, "Natural Gas": 5.0}
_LABELS = {
    "Stock": ["Stock", "Climate Zone"],
    "Demand_Scaling": ["Demand", "Service Demand", "Climate Zone", "Stock"],
    "Baseline_Demand_Fuel_Mix": ["Service Demand", "Fuel Type"],
    "Baseline_Efficiency": ["Service Demand", "Fuel Type"],
    "Demand_Tech_Efficiency": ["Demand Technology"],
}


def decode(content: bytes) -> list[tuple]:
    """Parse XLSX bytes into sheet rows. This naive reference reader supports only the test data."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        path = f"xl/{part.removeprefix('/xl/')}"
        return ElementTree.fromstring(archive.read(path)).findall(f".//{{*}}{tag}")

    rels = find_elements("_rels/workbook.xml.rels", "Relationship")
    string_parts = [
        rel.get("Target") for rel in rels if rel.get("Type").endswith("Strings")
    ]
    strings = [
        "".join(item.itertext())
        for part in string_parts
        for item in find_elements(part, "si")
    ]
    rows = []
    for sheet in find_elements("workbook.xml", "sheet"):
        [part] = [
            rel.get("Target") for rel in rels if rel.get("Id") in sheet.attrib.values()
        ]
        for row_no, row in enumerate(find_elements(part, "row"), start=1):
            cells = [None] * 60
            for index, cell in enumerate(row):
                if letters := cell.get("r", "").rstrip("0123456789"):
                    index = (
                        26 * sum(ord(c) - 64 for c in letters[:-1])
                        + ord(letters[-1])
                        - 65
                    )
                text = cell.findtext("{*}v")
                match cell.get("t"):
                    case "s":
                        text = strings[int(text)]
                    case "inlineStr":
                        text = "".join(cell.itertext())
                    case "b":
                        text = ["FALSE", "TRUE"][int(text)]
                    case "e":
                        text = None
                cells[index] = text
            rows.append((sheet.get("name"), int(row.get("r", row_no)), cells))
    return rows


class Uploads:
    """A folder's `workbook_files`, loaded and validated with the reference sheet SQL."""

    def __init__(self, folder: str) -> None:
        self.files = pq.read_table(Path(folder, "workbook_files.parquet")).to_pylist()
        self.files.sort(key=lambda file: (file["modified_at"], file["file_id"]))
        self.sheet_rows = [
            (file["file_id"], *row)
            for file in self.files
            if zipfile.is_zipfile(io.BytesIO(file["file_bytes"]))
            for row in decode(file["file_bytes"])
        ]
        self.status = defaultdict(
            lambda: "unreadable", self._rows(sheets_sql.WORKBOOK_VALIDATION_SQL)
        )
        self._technologies = self._rows(sheets_sql.TECH_TABLE_LOAD_SQL)
        self._cells = defaultdict(list)
        self._values = defaultdict(dict)
        for file_id, table, *_, names, ids, year, _, value in self._rows(
            sheets_sql.MANIFEST_LOAD_SQL
        ):
            self._cells[file_id, table].append((year, value))
            if self.status[file_id] == "ok" and table in _LABELS:
                labels = tuple(ids[names.index(header)] for header in _LABELS[table])
                self._values[file_id, table, year][labels] = value

    def _rows(self, sql: str) -> list[tuple]:
        with connect() as connection:
            connection.register(
                "sheet_rows", arrow_table("sheet_rows", self.sheet_rows)
            )
            return connection.sql(sql).fetchall()

    def _versions(self, *, accepted: bool) -> dict[str, list[int]]:
        ids_by_path = defaultdict(list)
        for file in self.files:
            if not accepted or self.status[file["file_id"]] == "ok":
                ids_by_path[file["file_path"]].append(file["file_id"])
        return ids_by_path

    def _year(self, file_id: int, year: int) -> tuple[float, float]:
        stock, scaling, mix, efficiency, tech = (
            self._values[file_id, t, year] for t in _LABELS
        )
        base_mix = self._values[file_id, "Baseline_Demand_Fuel_Mix", 2025]
        heat_pump_shares = [
            (
                service,
                _multiply(base_mix[service, fuel], saturation) + 0.01 * (year - 2025),
            )
            for tech_file_id, _, name, _, service, fuel, saturation in self._technologies
            if (tech_file_id, name) == (file_id, HEAT_PUMP)
            and (service, fuel) in base_mix
        ]
        fuel_terms, scenario_terms = defaultdict(list), []
        for (demand_name, service, zone, stock_name), scale in scaling.items():
            if stock_name != HOUSEHOLDS or (HOUSEHOLDS, zone) not in stock:
                continue
            demand = _multiply(stock[HOUSEHOLDS, zone], scale)
            for key, share in mix.items():
                if key[0] == service and demand_name not in (
                    None,
                    "Residential Lighting",
                ):
                    fuel_terms[zone, *key].append(
                        _divide(_multiply(demand, share), efficiency.get(key))
                    )
            for pump_service, share in heat_pump_shares:
                if pump_service == service:
                    scenario_terms.append(
                        _divide(share * demand, tech.get((HEAT_PUMP,)))
                    )
        emissions = (
            _nansum(terms) * _FACTORS.get(key[2], 0)
            for key, terms in fuel_terms.items()
        )
        return _nansum(emissions), _nansum(scenario_terms)

    def results(self) -> list[tuple]:
        file_ids = [file["file_id"] for file in self.files]
        return [
            (f, self.status[f], None, None, None)
            for f in file_ids
            if self.status[f] != "ok"
        ] + [
            (f, "ok", y, *self._year(f, y))
            for f in file_ids
            if self.status[f] == "ok"
            for y in YEARS
        ]

    def stored_summary(self) -> list[tuple]:
        annual_tables = {
            (file_id, table)
            for file_id, table, *_ in self._rows(sheets_sql.YEAR_COVERAGE_SQL)
        }
        rows = []
        for file_id, table, n_rows, _ in self._rows(sheets_sql.TABLE_SUMMARY_SQL):
            if self.status[file_id] != "ok" or n_rows == 0:
                continue
            years = [year for year, _ in self._cells[file_id, table]]
            values = [
                value for _, value in self._cells[file_id, table] if value is not None
            ]
            stats = [None] * 4
            if (file_id, table) in annual_tables:
                stats = [len(values), sum(values, 0.0), min(years), max(years)]
            rows.append((file_id, table, n_rows, *stats))
        return rows

    def current_stock(self) -> list[tuple]:
        return [
            (path, file_ids[-1], *labels, year, value)
            for path, file_ids in self._versions(accepted=True).items()
            for year in YEARS
            for labels, value in self._values[file_ids[-1], "Stock", year].items()
        ]

    def differences(self) -> list[tuple]:
        histories = self._versions(accepted=True).values()
        pairs = [
            pair for file_ids in histories for pair in itertools.pairwise(file_ids)
        ]
        rows = []
        for (previous_id, file_id), table, year in itertools.product(
            pairs, list(_LABELS)[:4], YEARS
        ):
            old = self._values[previous_id, table, year]
            new = self._values[file_id, table, year]
            for key in old.keys() | new.keys():
                change = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                if change != "changed" or old[key] != new[key]:
                    values = old.get(key), new.get(key)
                    rows.append(
                        (file_id, previous_id, table, list(key), year, change, *values)
                    )
        return rows

    def overview(self) -> list[tuple]:
        rows = []
        for path, file_ids in self._versions(accepted=False).items():
            accepted_ids = [
                file_id for file_id in file_ids if self.status[file_id] == "ok"
            ]
            current = [None] * 3
            if accepted_ids:
                yearly = [self._year(accepted_ids[-1], year) for year in YEARS]
                current = [accepted_ids[-1], *map(_nansum, zip(*yearly))]
            counts = len(file_ids), len(file_ids) - len(accepted_ids)
            rows.append((path, *counts, self.status[file_ids[-1]], *current))
        return rows


def _multiply(left: float | None, right: float | None) -> float:
    return math.nan if left is None or right is None else left * right


def _divide(numerator: float, divisor: float | None) -> float:
    if divisor is None:
        return math.nan
    return numerator * math.inf if divisor == 0 else numerator / divisor


def _nansum(terms) -> float:
    return sum((term for term in terms if not math.isnan(term)), 0.0)
