"""Source schemas and table specs for the motor-racing data. All racing-specific load configuration is here."""

from __future__ import annotations

from pitlake.functions.text import join_fields
from pitlake.functions.values import parse_day
from pitlake.operators.conform import DedupStrategy, LoadMode, TableSpec
from pitlake.sources.spec import Format, Source

CIRCUITS = TableSpec(
    Source(
        "circuits",
        Format.CSV,
        fields={
            "circuitId": "string",
            "url": "string",
            "circuitName": "string",
            "lat": "double",
            "long": "double",
            "locality": "string",
            "country": "string",
        },
        key=["circuitId"],
        folders=["batch_id"],
    ),
    drop=["url"],
    rename={
        "circuitId": "circuit_id",
        "circuitName": "circuit_name",
        "lat": "latitude",
        "long": "longitude",
    },
    title_case=["circuitName", "locality"],
)

RACES = TableSpec(
    Source(
        "races",
        Format.CSV,
        fields={
            "season": "int",
            "round": "bigint",
            "url": "string",
            "raceName": "string",
            "date": "date",
            "circuitId": "string",
        },
        key=["season", "round"],
    ),
    drop=["url"],
    rename={"raceName": "race_name", "date": "race_date", "circuitId": "circuit_id"},
    title_case=["raceName"],
    require_key=False,
    load=LoadMode.REPLACE,
)

CONSTRUCTORS = TableSpec(
    Source(
        "constructors",
        Format.JSON_LINES,
        fields={
            "constructorId": "string",
            "url": "string",
            "name": "string",
            "nationality": "string",
        },
        key=["constructorId"],
    ),
    drop=["url"],
    rename={"constructorId": "constructor_id", "name": "constructor_name"},
    title_case=["nationality"],
    require_key=False,
    load=LoadMode.REPLACE,
)

DRIVERS = TableSpec(
    Source(
        "drivers",
        Format.JSON_LINES,
        fields={
            "driverId": "string",
            "name": "struct<givenName: string, familyName: string>",
            "url": "string",
            "dateOfBirth": "string",
            "nationality": "string",
        },
        key=["driverId"],
    ),
    drop=["url"],
    rename={
        "driverId": "driver_id",
        "name": "driver_name",
        "dateOfBirth": "date_of_birth",
    },
    title_case=["nationality"],
    convert={"name": lambda name: join_fields(name, "givenName", "familyName")},
    require_key=False,
    load=LoadMode.REPLACE_SCHEMA,
)

# Race and sprint results have one record per car and share the same source fields and silver column names.
_SESSION_FIELD_TYPES = {
    "date": "date",
    "raceName": "string",
    "round": "bigint",
    "season": "int",
    "url": "string",
    "constructorId": "string",
    "driverId": "string",
    "grid": "int",
    "laps": "int",
    "number": "int",
    "points": "float",
    "position": "int",
    "positionText": "string",
    "status": "string",
}
_SESSION_RENAMES = {
    "date": "race_date",
    "raceName": "race_name",
    "constructorId": "constructor_id",
    "driverId": "driver_id",
    "grid": "grid_position",
    "laps": "completed_laps",
    "number": "car_number",
    "position": "final_position",
    "positionText": "final_position_text",
}
_SESSION_KEY = ["season", "round", "constructorId", "driverId"]

RESULTS = TableSpec(
    Source(
        "results",
        Format.JSON_LINES,
        _SESSION_FIELD_TYPES,
        _SESSION_KEY,
        folders=["batch_id", "file_name"],
    ),
    drop=["url"],
    rename=_SESSION_RENAMES,
    title_case=["raceName"],
    dedup=DedupStrategy.ROW,
    load=LoadMode.REPLACE_SCHEMA,
    partition_by="season",
)

SPRINTS = TableSpec(
    Source(
        "sprints",
        Format.JSON_DOCUMENT,
        {**_SESSION_FIELD_TYPES, "date": "string"},
        _SESSION_KEY,
        folders=["batch_id", "file_name"],
    ),
    drop=["url"],
    rename=_SESSION_RENAMES,
    title_case=["raceName"],
    convert={"date": parse_day},
    load=LoadMode.REPLACE,
    partition_by="season",
)

# Full refreshes use TABLES. Incremental loads use KEYED_TABLES, which keep one row per non-null key.
TABLES = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)
KEYED_TABLES = tuple(spec.keyed() for spec in TABLES)
SOURCES = tuple(spec.source for spec in TABLES)

SESSION_TYPES = {"RACE": RESULTS, "SPRINT": SPRINTS}

# Session specs projected to the columns needed for finishing positions and points.
RACE_SCORES = RESULTS.narrowed("points", "final_position")
SPRINT_SCORES = SPRINTS.narrowed("points", "final_position")

REGION_LOOKUP_TABLE = "ref_nationality_region"
FACT_TABLE = "fact_session_results"

# Silver columns for the race key, the key of a car's entry in a session, and that entry's outcome.
RACE_KEY = ("season", "round")
ENTRY_KEY = ("season", "round", "constructor_id", "driver_id")
OUTCOME_COLUMNS = (
    "grid_position",
    "completed_laps",
    "car_number",
    "points",
    "final_position",
    "final_position_text",
    "status",
)
