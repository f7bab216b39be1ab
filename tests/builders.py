"""Builders for small test input tables. All flights, airlines and data errors are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airside.schemas import (
    FEED_PATHS,
    INTEGER_COLUMNS,
    SECTION_FIELDS,
    TIMESTAMP_COLUMNS,
)
from airside.sources.inputs import INPUT_SCHEMAS

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to 1 March 2024 if only a time of day is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-01T{text}")


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty; omitted columns are null."""
    for table in INPUT_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def record(iata=None, icao=None, leaves=None, lands=None, **overrides) -> dict:
    """Build a feed record for a flight from LIS to OPO."""
    return {
        "flight": {"iata": iata, "icao": icao},
        "departure": {"iata": "LIS", "scheduled": leaves},
        "arrival": {"iata": "OPO", "scheduled": lands},
    } | overrides


def make_response(poll_id: int, *records, status=200, body=None) -> dict:
    """Build an API response row retrieved ``poll_id`` hours after the start of 1 March 2024."""
    return {
        "poll_id": poll_id,
        "retrieved_at": at("00:00") + poll_id * HOUR,
        "http_status": status,
        "body": json.dumps({"data": records}) if body is None else body,
    }


def assign_report_ids(rows: list[dict]) -> list[dict]:
    """Assign sequential IDs to reports, with a default retrieval time derived from the ID."""
    return [
        {"report_id": n, "batch_id": n, "data_retrieved_at": at("00:00") + n * MINUTE}
        | row
        for n, row in enumerate(rows)
    ]


class EdgeCaseGenerator:
    """Generates random tables with frequent ties, nulls, duplicates, boundary times and hot keys."""

    # The day before the DST transition in New York.
    START = datetime(2025, 3, 8)
    AIRPORTS = [
        "LIS",
        "LIS",
        "LIS",
        "LIS",
        "OPO",
        "OPO",
        "OPO",
        "FNC",
        "AAA",
        "lis",
        "",
        None,
    ]
    NAMES = [
        "Alpha",
        "alpha",
        "Alpha ",
        "\u00c9vora",
        "E\u0301vora",
        "\uff21",
        "\U0001f6eb",
        "",
    ]
    ZONES = [
        "Europe/Lisbon",
        "America/New_York",
        "Asia/Kathmandu",
        "UTC",
        "EST",
        "+01:00",
    ]
    STATUSES = [
        "scheduled",
        "active",
        "active",
        "landed",
        "Landed",
        "cancelled",
        "diverted",
        "",
    ]
    BAD_VALUES = [
        "",
        "soon",
        "2025-04-31T10:00:00",
        "99999999999",
        "2025-03-08T24:00",
        "12 min",
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, days: int = 3) -> datetime:
        offset = self.random.randrange(days * 96) * 15 * MINUTE
        return self.START + offset + self.pick(*[0] * 8, 1, 500_000) * TICK

    def flat(self, flight_iata: str | None, leaves: datetime) -> dict:
        """Generate the 38 flattened feed columns of one flight report."""
        lands = leaves + self.pick(-15, 0, 45, 60, 60, 75, 120, 24 * 60) * MINUTE
        row = dict.fromkeys(FEED_PATHS) | {
            "flight_iata": flight_iata,
            "flight_icao": self.pick("XAA1", "XAA2", "XA1", ""),
            "flight_number": self.pick("1", "007", " "),
            "aircraft_registration": self.pick(
                "HOT", "HOT", "HOT", "R1", "r1", "R2", ""
            ),
            "airline_id": self.pick(1, 2, 10, -3, None),
            "airline_name": self.pick(*self.NAMES),
            "airline_iata": self.pick("XA", "XA", "XB", "xa", " XB", "XC", ""),
            "airline_icao": self.pick("XAA", "XBB", " ", None),
            "codeshare_flight_iata": self.pick(
                *[None] * 9, "", f" xa{self.random.randrange(60)}"
            ),
            "flight_status": self.pick(*self.STATUSES),
            "flight_updated": leaves + self.pick(-2, -1, 0, 1) * HOUR,
        }
        for prefix, scheduled in (("dep", leaves), ("arr", lands)):
            delay = self.pick(-5, 0, 0, 14, 15, 15, 15, 20, 20, 30, 45, 24 * 60)
            row |= {
                f"{prefix}_iata": self.pick(*self.AIRPORTS),
                f"{prefix}_icao": self.pick("LPPT", "LPPR", "", None),
                f"{prefix}_airport": self.pick(*self.NAMES),
                f"{prefix}_gate": self.pick("7", "07", "A", ""),
                f"{prefix}_timezone": self.pick(
                    *self.ZONES, "europe/lisbon", "Nowhere/Land"
                ),
                f"{prefix}_delay": delay + self.pick(0, 0, 1, 2, 45),
                f"{prefix}_scheduled": scheduled,
                f"{prefix}_estimated": scheduled + self.pick(0, 0, 15, 30) * MINUTE,
                f"{prefix}_actual": scheduled
                + delay * MINUTE
                + self.pick(0, 0, 0, 1, -1) * TICK,
            }
        return {
            name: None if self.chance(0.07) else value for name, value in row.items()
        }

    def code(self, num_codes: int = 60) -> str:
        return self.pick("XA1", "", *[f"XA{self.random.randrange(num_codes)}"] * 8)

    def as_text(self, name: str, value):
        """Serialize a typed value in one of the feed's formats, occasionally injecting a bad one."""
        if value is None or name not in INTEGER_COLUMNS + TIMESTAMP_COLUMNS:
            return value
        if self.chance(0.004):
            return self.pick(*self.BAD_VALUES)
        if name in INTEGER_COLUMNS:
            return self.pick(f"{value}", f" {value} ", f"{value}.5", f"{value}.49")
        return self.pick(
            value.isoformat(),
            f" {value.isoformat(' ')}Z ",
            f"{(value + 5 * HOUR + 45 * MINUTE).isoformat()}+05:45",
            f"{(value - 30 * MINUTE).isoformat(timespec='minutes')}-00:30",
        )

    def nested(self, flat_row: dict) -> dict:
        nested_row: dict = {}
        for name, path in FEED_PATHS.items():
            section, _, field = path.rpartition(".")
            parent = nested_row.setdefault(section, {}) if section else nested_row
            parent[field] = self.as_text(name, flat_row[name])
        return nested_row | {
            section: None for section in SECTION_FIELDS if self.chance(0.04)
        }

    def loose_json(self, nested_row: dict) -> dict:
        """Randomly add schema drift to a record: unknown keys and unexpected JSON types."""
        return nested_row | self.pick(
            *[{}] * 6,
            {
                "aircraft": {
                    "icao": self.pick("X100", "", 42, None, ["X"]),
                    "ICAO": "no",
                }
            },
            {
                self.pick(*SECTION_FIELDS): self.pick(
                    "n/a", 7, [{"iata": "ZZ"}], '{"iata":"ZZ"}'
                )
            },
            {"flight": {"iata": self.code(), "number": 12, "extra": {"deep": 1}}},
            {
                "live": self.pick(None, {"speed": 1.5}),
                "Flight_Status": "x",
                "note": '"{ \u00e9',
            },
            {"flight_status": self.pick(True, 3, {"a": [1]})},
        )

    def batch(self) -> list[dict]:
        size = self.pick(1, 2, 3, 5, 8, 20)
        flat_rows = [self.flat(self.code(), self.time()) for _ in range(size)]
        if self.chance(0.25):
            shared_arrival = {
                "arr_scheduled": self.pick(None, flat_rows[0]["arr_scheduled"])
            }
            flat_rows[0] |= shared_arrival
            flat_rows.append(flat_rows[0] | {"dep_gate": "again"})
        if self.chance(0.15):
            flat_rows = [flat_row | {"flight_iata": None} for flat_row in flat_rows]
        return [self.nested(flat_row) for flat_row in flat_rows]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def body(self) -> str | None:
        data = [self.loose_json(nested_row) for nested_row in self.batch()]
        if self.chance(0.3):
            data.insert(
                self.random.randrange(len(data)), self.pick(None, 5, "{}", [data[0]])
            )
        if self.chance(0.05):
            data = [None] * 98 + data
        text = json.dumps({"pagination": {}, "data": data}, indent=self.pick(None, 1))
        malformed = [
            None,
            "",
            "<html>",
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            "null",
        ]
        empty = [
            "{}",
            '{"data": null}',
            '{"data": {}}',
            '{"data": "[{}]"}',
            '{"Data": [{}]}',
        ]
        return self.pick(*malformed, *empty) if self.chance(0.2) else f" {text}\n"

    def tables(self) -> dict[str, list[dict]]:
        responses = [
            {
                "poll_id": poll - 3,
                "retrieved_at": self.time(),
                "http_status": self.pick(*[200] * 8, 206, None),
                "body": self.body(),
            }
            for poll in range(70)
        ]
        records = [
            nested_row
            | {
                "batch_id": batch - 3,
                "retrieved_at": self.pick(polled_at, polled_at, self.time()),
            }
            for batch, polled_at in enumerate(self.time() for _ in range(25))
            for nested_row in self.batch()
        ]
        self.random.shuffle(records)
        bronze_rows = []
        for n in range(200):
            flat_row = self.flat(self.code(90), self.pick(self.START, self.time()))
            raw = json.dumps(self.loose_json(self.nested(flat_row)))
            bronze_rows.append(
                flat_row
                | {
                    "record_id": f"{self.random.random():.6f}-{n}",
                    "flight_id": flat_row["flight_iata"] or "",
                    "data_retrieved_at": self.pick(
                        None, self.START, self.START, self.time()
                    ),
                    "aircraft_icao": self.pick(None, None, None, "KEPT"),
                    "raw_json": self.pick(
                        *[raw] * 8, None, raw[:-1], raw + "]", f"[{raw}]"
                    ),
                }
            )
        reports = []
        for _ in range(500):
            flight_iata, leaves = self.code(), self.pick(
                self.time(), self.time(), self.time(12)
            )
            reports += [
                self.flat(flight_iata, leaves)
                | {"data_retrieved_at": leaves + self.pick(-7, -1, -1, 0, 1, 5) * HOUR}
                for _ in range(self.pick(1, 2, 3) if reports else 200)
            ]
        self.random.shuffle(reports)
        for n, report in enumerate(reports):
            report |= {"report_id": n - 5, "batch_id": n // 6}
            if report["batch_id"] % 9 == 0:
                report["flight_iata"] = None
        markers = [
            " 2025-03-09T02:30:00\n",
            "2025-03-09T09:00:00+08:00",
            "2025-03-10",
            "",
            None,
        ]
        return {
            "api_responses": self.with_copies(responses),
            "flight_records": self.with_copies(
                [row | {"record_seq": n - 5} for n, row in enumerate(records)]
            ),
            "bronze_flights": bronze_rows,
            "flight_reports": self.with_copies(reports),
            "run_markers": [
                {"run_id": n, "last_timestamp": m} for n, m in enumerate(markers)
            ],
            "region_airports": [
                {
                    "airport_iata": airport_iata,
                    "country_name": country,
                    "region_name": region,
                }
                for airport_iata, country, region in [
                    ("LIS", "Portugal", "West"),
                    ("LIS", "Portugal", "West"),
                    ("LIS", "Lusitania", "South"),
                    ("OPO", "Portugal", "West"),
                    ("FNC", None, "Islands"),
                    ("", "Nowhere", "South"),
                ]
            ],
        }
