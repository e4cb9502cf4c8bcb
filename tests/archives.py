"""Build small test archives. All records are synthetic, and many are deliberately malformed."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadsieve.operators.metrics import TOTALS
from roadsieve.sources.archive import SCHEMAS

HEADER = "UNIQUE_ID,COLLISION_ID,VEHICLE_TYPE,VEHICLE_MAKE,VEHICLE_YEAR"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    fields = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def write_archive(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def file(
    file_id: int,
    folder: str,
    modified_at: str,
    name: str | None = None,
    header: str | None = HEADER,
) -> tuple:
    return (
        file_id,
        folder,
        name or f"{file_id}.csv",
        datetime.fromisoformat(modified_at),
        header,
    )


def vehicle(row_id: int, file_id: int, unique_id: object, **fields: object) -> dict:
    """Build a raw vehicle record with valid defaults, overridden by ``fields``."""
    defaults = {
        "collision_id": "500",
        "crash_date": "03/04/2024",
        "vehicle_type": "Van",
        "vehicle_year": "2010",
    }
    raw_values = {
        name: None if value is None else str(value)
        for name, value in (defaults | fields).items()
    }
    return {
        "row_id": row_id,
        "file_id": file_id,
        "unique_id": None if unique_id is None else str(unique_id),
        **raw_values,
    }


_JUNK_VALUES = [
    None,
    "",
    "NULL",
    "N/A",
    " N/A ",
    "#N/A N/A",
    "  ",
    "\u3000",
    "\u200b",
    "-",
]
_JUNK_VALUES += ['a,"b"', "x\ny", "x\r\ny", "\r", "\\"]
_NOT_INTEGERS = [
    "12.5",
    "1d",
    "1,000",
    "inf",
    "９",
    "1e-2",
    "1e400",
    str(2**63),
    "2010.0000000000000000000001",
]
_EDGE_IDS = [
    "9223372036854775807",
    "-9223372036854775808",
    "9007199254740993",
    "9007199254740995",
    "0",
    "-3",
    "0e99",
]
_DAYS = [
    *(
        f"{day}/{year}"
        for year in (2021, 2023, 2024, 2025)
        for day in ("01/01", "01/02", "12/31")
    ),
    *(
        "2024-01-01",
        "2024-02-29",
        " 2018-11-04\t",
        "02/29/2023",
        "1/2/2024",
        "01/01/1899",
        "2099-12-31",
        "1900-01-01",
    ),
]
_TIMES = [
    "0:0",
    "00:30",
    "004:07",
    "4:7:0",
    " 23:59:59 ",
    "13:10",
    "24:00",
    "1:2:60",
    "1: 2",
    "12",
]
_MAKES = [
    "RUMO",
    "RUM",
    "RUMOS",
    "rumosk",
    "RUMOSK ",
    "RUMASK",
    "RUMASKI",
    "DUVUN",
    "DUVÜN",
    "DUV🚗N",
    "DVUUN",
    "ßmake",
]
_LONG_MAKES = [
    "LONG" * 300,
    "LONG" * 299 + "LANG",
    "LONG" * 150 + "ONG" + "LONG" * 149,
    "LONG" * 299 + "LNOG",
]
_TYPES = [
    "Sedan",
    "SEDAN",
    "\tsedan\u00a0",
    "Van",
    "Vélo",
    "Bus",
    "unknown",
    "ｚ",
    "🚗",
]
_FACTORS = ["Too fast", "too fast", "Looked away", "Not stated"]
_FILES = [
    file(9, "full", "2025-03-03T00:00:00"),
    file(3, "full", "2025-06-02T06:00:00", header=None),
    file(4, "full", "2025-12-01T23:59:59", "b.csv", header=HEADER + ",UNIQUE_ID"),
    file(7, "full", "2025-12-01T23:59:59", "a [1].csv"),
    file(8, "full", "2025-12-01T23:59:59", "a [1].csv", header=""),
    file(1, "full", "2026-01-01T00:00:00", "old/late.csv"),
    file(2, "full", "2026-01-02T00:00:00", "LATE.CSV"),
    file(20, "incremental", "2025-11-01T05:00:00"),
    file(21, "incremental", "2025-12-01T23:59:59"),
    file(22, "incremental", "2026-01-05T05:00:00"),
    file(23, "incremental", "2026-01-05T05:00:00"),
    file(24, "incremental", "2026-02-01T05:00:00", "no records.csv"),
    file(30, "trial", "2026-01-20T14:30:00"),
    file(31, "trial", "2026-01-02T00:00:00", "resent.csv"),
    file(32, "trial", "2026-01-03T00:00:00", "swapped.csv"),
    file(40, "manual", "2025-01-01T09:00:00"),
    file(
        41,
        "manual",
        "2025-01-02T09:00:00",
        header="X,VEHICLE_YEAR,VEHICLE_MAKE," + HEADER,
    ),
    file(42, "manual", "2025-01-03T09:00:00"),
    file(43, "manual", "2025-01-04T09:00:00", header=None),
    file(
        44,
        "manual",
        "2025-01-05T09:00:00",
        header="unique_id,COLLISION_ID,VEHICLE_TYPE,VEHICLE_MAKE,VEHICLE_YEAR ",
    ),
    file(50, "staging", "2026-02-24T18:00:00", "notes.txt", header=None),
]
_UNLISTED_FILE = 99
_VALID_LINES = [
    "1,500,Van,RUMO,2010",
    ' 2 ,"5,0","a ""b""","line\nbreak",2010.0',
    '3,"N/A",20" wheels,back\\slash,1899',
    '4,,"",\t',
    '5,500,"cr\r\nlf"',
    ' "6,x"',
    '"7" ,"5"00,"a""b"c""d"',
    ",,,,",
    "",
    " \t ",
    "\u00a0",
    HEADER,
]
_MALFORMED_LINES = ["1,2,3,4,5,", '1,"open', "1,2\n3", "1,2\r", '"""']


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with nulls, duplicates, ties, unlisted files, extreme IDs and a hot key on a third of rows."""
    rng = random.Random(seed)

    def random_value(values: Sequence, junk_rate: float = 0.1) -> object:
        return rng.choice(_JUNK_VALUES if rng.random() < junk_rate else values)

    def random_numeric_string(value: int) -> object:
        variants = [
            *[str(value)] * 8,
            f"00{value}",
            f" +{value}.0\n",
            f"{value}0e-1",
            rng.choice(_NOT_INTEGERS),
        ]
        return random_value(variants, 0.04)

    def random_collision_id() -> object:
        return random_value(["0", str(rng.randrange(90)), str(rng.randrange(90))])

    def random_vehicle(row_id: int) -> dict:
        key = 7 if rng.random() < 1 / 3 else rng.randrange(400)
        return vehicle(
            row_id,
            rng.choice(
                [7, 7, 7, 7, 8, 9, 3, 4, 1, 2, 20, 21, 22, 23, 30, _UNLISTED_FILE]
            ),
            (
                rng.choice(_EDGE_IDS)
                if rng.random() < 0.05
                else random_numeric_string(key)
            ),
            collision_id=random_collision_id(),
            crash_date=random_value(_DAYS),
            crash_time=random_value(_TIMES),
            vehicle_id=random_value(["1", "🚗" * 7, f"vehicle{rng.randrange(4)}"]),
            state_registration=random_value(["QA", "qa", "XB"]),
            vehicle_type=random_value(_TYPES),
            vehicle_make=random_value(
                [*_MAKES, *_LONG_MAKES, *(letter * 5 for letter in "ABCDEFGH")]
            ),
            vehicle_model=random_value(["Lu", "LU ", "007", "7", "Do"]),
            vehicle_year=random_numeric_string(
                rng.choice(
                    [*[2010] * 12, 2011, 2012, 1899, 1900, 2025, 2026, 2027, 2028, 2029]
                )
            ),
            vehicle_occupants=random_numeric_string(rng.choice([0, 1, 1, 2, 99, 100])),
            driver_sex=random_value(["M", "F", "U", "m"]),
            driver_license_status=random_value(["Licensed", "Learner"]),
            pre_crash=random_value(["Reversing", "Turning"]),
            contributing_factor_1=random_value(_FACTORS, 0.4),
            contributing_factor_2=random_value(_FACTORS, 0.6),
            damage_notes=random_value([None] * 50 + ['dent, "deep"\n' * 2_000]),
        )

    vehicles = [
        random_vehicle(row_id)
        for row_id in rng.sample(range(-(10**15), 10**15, 10), 1_500)
    ]
    vehicles += [
        record | {"row_id": record["row_id"] + offset}
        for record in vehicles[:150]
        for offset in (1, 2)
    ]
    for record in [record for record in vehicles if record["file_id"] == 20]:
        swapped = {
            "vehicle_year": record["vehicle_make"],
            "vehicle_make": record["vehicle_year"],
        }
        vehicles.append(record | {"row_id": record["row_id"] + 3, "file_id": 31})
        vehicles.append(
            record | {"row_id": record["row_id"] + 6, "file_id": 32} | swapped
        )
    crashes = [
        {
            "row_id": row_id,
            "collision_id": random_collision_id(),
            "crash_date": random_value(_DAYS),
            "crash_time": random_value(_TIMES),
            "district": random_value(["North", " South"]),
            "zip_code": rng.choice([" 007 ", "-4", "NA"]),
            "latitude": rng.choice(
                ["1", "1", "1.0019", "1001e-3", "1.5e3", "-.5", f".{row_id}", None]
            ),
            "longitude": rng.choice([None, "nan", *["-0.0004", "-1e-3"] * 9]),
            "street_name": random_value(["Main", "side"]),
            "persons_injured": random_value(["0", "0", "1", "2.0", "-1"]),
            "persons_killed": rng.choice(["0", str(2**63)]),
        }
        for row_id in rng.sample(range(10_000), 200)
    ]
    valid_lines = [
        (file_id, text)
        for file_id in (40, 41, 42, 43, 44, _UNLISTED_FILE)
        for text in _VALID_LINES * 2
    ]
    lines = [
        (line_id, *line)
        for line_id, line in enumerate(
            valid_lines + [(42, text) for text in _MALFORMED_LINES]
        )
    ]
    timestamps = [
        None,
        datetime(2026, 2, 1),
        datetime(2026, 2, 1, 23, 59, 59, 999_999),
        datetime(2018, 11, 4),
    ]
    run_dates = [
        "2026-02-01",
        "2026-02-02",
        "2026-02-30",
        "2026-02-01 ",
        "2026-02-01\n",
        "../up",
        "1899-12-31",
    ]
    typed_vehicles = [
        {
            "unique_id": rng.choice([None, 0, -1, 7, 7, 2**63 - 1]),
            "collision_id": rng.choice([None, 0, 0, 5]),
            "vehicle_type": random_value(_TYPES),
            "vehicle_make": random_value(_MAKES),
            "vehicle_year": rng.choice([None, 1899, 1900, 2010, 2027, 2028, -(2**63)]),
            "state_registration": random_value(["QA"]),
            "run_date": random_value(run_dates),
            "reported_at": rng.choice(timestamps),
        }
        for _ in range(300)
    ]
    totals, reasons = _generate_past_metrics(rng)
    return {
        "bronze_files": _FILES,
        "bronze_vehicles": vehicles,
        "bronze_lines": lines,
        "bronze_crashes": crashes,
        "typed_vehicles": typed_vehicles + typed_vehicles[:20],
        "run_totals": totals,
        "run_reasons": reasons,
    }


def _generate_past_metrics(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate metrics for 40 runs, including missing, duplicate and conflicting values and unexpected names."""

    def generate_metric_rows(
        day: date, metrics: Iterable[tuple[str, int]]
    ) -> list[tuple]:
        offsets = [[0]] * 20 + [[], [0, 0], [0, 1], [50]]
        return [
            (day, name, value + offset)
            for name, value in metrics
            for offset in rng.choice(offsets)
        ]

    route_counts = [
        (0, 0, 0),
        (10, 1, 0),
        (80, 40, 5),
        *[(90, 10, 5)] * 5,
        (2**60, 2**59, 0),
    ]
    start_date = date(2024, 12, 10)
    totals = [
        (start_date, ' odd, "name"\r\n', 1),
        (start_date, "", 2),
        (date(2020, 1, 1), "discard_missing_id", 3),
    ]
    reasons = [
        (start_date, "total_clean", 4),
        (start_date, "", 5),
        (date(2020, 1, 2), "NULL", 6),
    ]
    for day in (start_date + timedelta(days) for days in rng.sample(range(60), 40)):
        clean, quarantined, discarded = rng.choice(route_counts)
        totals += generate_metric_rows(
            day,
            zip(
                TOTALS, (clean + quarantined + discarded, clean, quarantined, discarded)
            ),
        )
        reasons += generate_metric_rows(
            day,
            [
                ("invalid_vehicle_year_range", quarantined),
                ("discard_missing_id", discarded),
            ],
        )
    return totals, reasons
