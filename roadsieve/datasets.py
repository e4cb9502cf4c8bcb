"""Dataset definitions for the Silver run: required columns, types and quality rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from roadsieve.operators.conform import DAY, INTEGER, TIME, Field
from roadsieve.operators.rules import DISCARD, Rule, in_range, required

# Reason codes used in quarantine tables and metrics reports.
INVALID_YEAR = "invalid_vehicle_year_range"
NO_YEAR_COLUMN = "No_vehicle_year"
MISSING_ID = "discard_missing_id"

EARLIEST_VEHICLE_YEAR = 1900


@dataclass(frozen=True)
class Dataset:
    """A versioned dataset definition. The CSV header must contain each field name in upper case.

    ``rules`` takes the current year (``None`` uses the system date) and returns the rules in reporting order.
    """

    name: str
    version: str
    fields: tuple[Field, ...]
    rules: Callable[[int | None], Sequence[Rule]]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header_names(self) -> dict[str, str]:
        """Mapping of required CSV column names to their Silver column names."""
        return {name.upper(): name for name in self.columns}

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind.sql_type}" for field in self.fields)


def vehicle_rules(current_year: int | None = None) -> list[Rule]:
    """Return rules requiring both ids and a plausible model year, allowing next year's models already on sale."""
    latest_year = (current_year or date.today().year) + 1
    return [
        in_range(
            INVALID_YEAR,
            "vehicle_year",
            EARLIEST_VEHICLE_YEAR,
            latest_year,
            code_if_absent=NO_YEAR_COLUMN,
        ),
        required(MISSING_ID, ["unique_id", "collision_id"], severity=DISCARD),
    ]


def crash_rules(current_year: int | None = None) -> list[Rule]:
    """Return rules requiring a crash date, crash time and collision id. ``current_year`` is unused."""
    return [
        required("invalid_crash_date", ["crash_date"]),
        required("invalid_crash_time", ["crash_time"]),
        required(MISSING_ID, ["collision_id"], severity=DISCARD),
    ]


UNIQUE_ID = Field("unique_id", INTEGER)

VEHICLES = Dataset(
    "vehicles",
    "v1",
    (
        UNIQUE_ID,
        Field("collision_id"),
        Field("vehicle_type"),
        Field("vehicle_make"),
        Field("vehicle_year", INTEGER),
    ),
    vehicle_rules,
)

CRASHES = Dataset(
    "crashes",
    "v1",
    (
        Field("collision_id"),
        Field("crash_date", DAY),
        Field("crash_time", TIME),
        Field("district"),
        Field("persons_injured", INTEGER),
        Field("persons_killed", INTEGER),
    ),
    crash_rules,
)

DATASETS = (VEHICLES, CRASHES)

# Non-key columns of a vehicle record.
VEHICLE_ATTRIBUTES = [name for name in VEHICLES.columns if name != "unique_id"]

# Casualty count columns of a collision record.
CASUALTIES = ("persons_injured", "persons_killed")

# Sentinel collision ids meaning "not linked to a collision yet".
UNLINKED_COLLISION_IDS = ("", "0")

# Fields that reports read in addition to a dataset's required ones.
CRASH_DAY = Field("crash_day", DAY, "crash_date")
CRASH_TIME = Field("crash_time", TIME)
OCCUPANTS = Field("vehicle_occupants", INTEGER)
PERSONS_INJURED = Field("persons_injured", INTEGER)

# A vehicle's age in the year of its crash. It is negative for next year's models.
VEHICLE_AGE_SQL = "cast(year(crash_day) - vehicle_year AS int)"

# Occupant counts outside this range are placeholders or data entry errors.
PLAUSIBLE_OCCUPANTS_SQL = (
    "CASE WHEN vehicle_occupants BETWEEN 0 AND 99 THEN vehicle_occupants END"
)


def find_dataset(name: str, version: str) -> Dataset:
    """Look up a dataset; raise ``ValueError`` if it is unknown."""
    for dataset in DATASETS:
        if (dataset.name, dataset.version) == (name, version):
            return dataset
    known_datasets = ", ".join(
        f"{dataset.name}/{dataset.version}" for dataset in DATASETS
    )
    raise ValueError(f"unknown dataset {name}/{version}; known are {known_datasets}")
