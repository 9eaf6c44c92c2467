"""Builders for small test archives. All names and records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
UTC = pa.timestamp("us", "UTC")
_SESSION_SCHEMA = {
    "date": pa.date32(),
    "raceName": TEXT,
    "round": LONG,
    "season": INT,
    "url": TEXT,
    "constructorId": TEXT,
    "driverId": TEXT,
    "grid": INT,
    "laps": INT,
    "number": INT,
    "points": pa.float32(),
    "position": INT,
    "positionText": TEXT,
    "status": TEXT,
    "batch_id": TEXT,
    "file_name": TEXT,
}
SCHEMAS = {
    "raw_circuits": {
        "circuitId": TEXT,
        "url": TEXT,
        "circuitName": TEXT,
        "lat": pa.float64(),
        "long": pa.float64(),
        "locality": TEXT,
        "country": TEXT,
        "batch_id": TEXT,
    },
    "raw_races": {
        "season": INT,
        "round": LONG,
        "url": TEXT,
        "raceName": TEXT,
        "date": pa.date32(),
        "circuitId": TEXT,
        "batch_id": TEXT,
    },
    "raw_constructors": {
        "constructorId": TEXT,
        "url": TEXT,
        "name": TEXT,
        "nationality": TEXT,
        "batch_id": TEXT,
    },
    "raw_drivers": {
        "driverId": TEXT,
        "name": pa.struct({"givenName": TEXT, "familyName": TEXT}),
        "url": TEXT,
        "dateOfBirth": TEXT,
        "nationality": TEXT,
        "batch_id": TEXT,
    },
    "raw_results": _SESSION_SCHEMA,
    "raw_sprints": {**_SESSION_SCHEMA, "date": TEXT},
    "landing_files": {
        "file_path": TEXT,
        "batch_id": TEXT,
        "dataset": TEXT,
        "modified_at": UTC,
        "content": TEXT,
    },
    "nationality_regions": {"nationality": TEXT, "region": TEXT},
    "batch_runs": {"run_id": LONG, "batch_id": TEXT, "run_at": UTC},
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "user_id": LONG,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}

# Intentionally malformed test input: each line starts like JSON but is not exactly one object.
INVALID_JSON_LINES = (
    '{"grid":1}{"grid":2}',
    '{"grid":1} garbage',
    '{"grid":1}{"grid":',
    "[]",
    '[{"grid":1},{"grid":2}]',
)


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Return all rows of an archive table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def at(day_offset: int) -> datetime:
    """Return a run timestamp ``day_offset`` days after a fixed base time."""
    return datetime(2025, 1, 1, 5, 30, 15, 250_000, timezone.utc) + timedelta(
        days=day_offset
    )


def result(driver: str | None, batch_id: str = "b1", **fields: object) -> dict:
    """Build a raw race or sprint row that includes every key column."""
    key = {"season": 2024, "round": 1, "constructorId": "team", "driverId": driver}
    return {**key, "batch_id": batch_id, "file_name": "results.json", **fields}


def make_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate tables with edge-case text and names, using low cardinality to force duplicate keys and ties."""
    rng = random.Random(seed)
    batch_ids = ["01", "1", "2025-06", "2025-08", "_a [b]{c}*", "é 100%41+x=y:z"]
    texts = [
        "",
        " ",
        " pad ",
        "O'NEIL-gp  x",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf",
        "ÉTÉ łódź",
        "𝒳 😀",
        "～",
        "#1",
        "007",
    ]
    urls = texts[:2]
    circuits = ["c1", "C1", " c1", "", "c2", "c3", "c4", "c5"]
    teams = ["hot", "hot", "hot", "t1", "T1", "", "t2"]
    drivers = ["", "～", "𝒳", "D1", "d1 ", *(f"d{i}" for i in range(14))]
    seasons = [2023, 2024, 2025]
    rounds = [-5000, -1, 0, 1, 2, 3, 4095, 4096, 4097, 9000, 2**40]
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(1999, 6, 6)]
    date_strings = ["2000-02-29", "2000-02-29", "1990-01-05"]
    date_strings += ["1999-02-29", "05/01/1990", "1990-1-5", "1990-01-05\n", "", "TBC"]
    nations = [
        "avrenian",
        "AVRENIAN",
        " avrenian",
        "north  avrenian",
        "ÉBRUNIAN-x",
        "martian",
        "",
    ]

    def make_rows(count: int, **choices: list) -> list[dict]:
        required = ("batch_id", "file_name", "event_id")
        rows = [
            {
                name: rng.choice(values)
                for name, values in choices.items()
                if name in required or rng.random() > 0.08
            }
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 8)
        for row in rng.sample(rows, count // 3):
            changed_column = rng.choice(list(choices))
            rows.append({**row, changed_column: rng.choice(choices[changed_column])})
        return rng.sample(rows, len(rows))

    session_choices = {
        "raceName": texts[:5],
        "round": rounds,
        "season": seasons,
        "url": ["u1", "u2"],
        "constructorId": [*teams, "nobody"],
        "driverId": [*drivers, "nobody"],
        "grid": [-1, 0, 1, 2, 9],
        "laps": [0, 50],
        "number": [7],
        "points": [0.0, 0.0, 0.5, 25.0, -1.0],
        "position": [1, 1, 2, 3, 4, 0],
        "positionText": ["1", "R", "D"],
        "status": ["Finished", " FINISHED ", "+1 Lap", "Engine", "engine ", *texts[:7]],
        "batch_id": batch_ids,
        "file_name": ["a.json", "_b 1+%20#.json"],
    }
    names = [
        {"givenName": given, "familyName": family}
        for given in ("Ann", "an n", "An", "", None)
        for family in ("Lé", "le", "L😀", "Lée", None)
    ]
    regions = [
        ("Avrenian", "East"),
        ("Avrenian", "East"),
        ("North Avrenian", "North"),
        ("Ébrunian-x", "West"),
    ]
    runs = [
        "1",
        "2025-08",
        "01",
        "",
        "2025-06",
        "../..",
        "it's absent",
        "1",
        *batch_ids[4:],
    ]
    return {
        "raw_circuits": make_rows(
            50,
            circuitId=circuits,
            url=urls,
            circuitName=texts,
            lat=[0.0, 0.01, 89.999, 90.0, 90.5],
            long=[179.999, -180.0, 0.1 + 0.2],
            locality=texts,
            country=texts,
            batch_id=batch_ids,
        ),
        "raw_races": make_rows(
            60,
            season=seasons,
            round=[*rounds, 77],
            url=urls,
            raceName=texts,
            date=dates,
            circuitId=[*circuits, "nowhere"],
            batch_id=batch_ids,
        ),
        "raw_constructors": make_rows(
            24,
            constructorId=teams,
            url=urls,
            name=texts,
            nationality=nations,
            batch_id=batch_ids,
        ),
        "raw_drivers": make_rows(
            80,
            driverId=drivers,
            name=names,
            url=urls,
            dateOfBirth=date_strings,
            nationality=nations,
            batch_id=batch_ids,
        ),
        "raw_results": make_rows(700, date=dates, **session_choices)
        + [result(driver, "2025-07") for driver in drivers],
        "raw_sprints": make_rows(
            400, date=date_strings, **{**session_choices, "batch_id": batch_ids[1:]}
        ),
        "landing_files": _make_edge_case_files(),
        "nationality_regions": [
            {"nationality": name, "region": region} for name, region in regions
        ],
        "batch_runs": [
            {"run_id": run, "batch_id": runs[run], "run_at": at(run * 7 % 10)}
            for run in reversed(range(len(runs)))
        ],
        "events": make_rows(
            60,
            event_id=[1, 2, 3],
            ts=[datetime(2024, 1, day, hour) for day in (1, 2, 10) for hour in (0, 23)],
            user_id=list(range(12)),
            event_type=texts,
            value=[0.5, -2.0],
            props=["{}"],
        ),
    }


def _make_edge_case_files() -> list[dict]:
    # The malformed lines and files below are intentional test input.
    header = "circuitId,url,circuitName,lat,long,locality,country"
    valid_line = '{"season":2026,"round":9007199254740993,"driverId":"a\\u00e9\\n","points":1.5,"date":"2026-03-01"}'
    lines = [
        valid_line,
        "{}",
        ' {"Season":"x","extra":[1,{"a":"]"}],"status":7,"points":3} ',
        '{"season":null,"date":null}',
        '{"season":1} x',
        '{"season":1}{"season":2}',
        '{"season":1},{"season":2}',
        '{"season":1}]',
        '{"season":1},1]',
        '[{"season":1}]',
        "null",
        "503",
        '"text"',
        "\t",
        "{'season':1}",
        '{"season":1,}',
        '{"season":01}',
        '{"points":NaN}',
        '{"status":"a\tb"}',
        '{"grid":"x","status":"cut',
        '{"grid":"7"}',
        '{"grid":""}',
        '{"laps":41.0}',
        '{"laps":1e2}',
        '{"number":2147483648}',
        '{"round":9223372036854775808}',
        '{"position":true}',
        '{"points":"1.5"}',
        '{"points":"NaN"}',
        '{"date":"2026-02-30"}',
        '{"date":"2026-3-1"}',
        '{"date":20260301}',
        '{"date":""}',
        '{"date":"2026-03-01T00:00"}',
        '{"season":{}}',
    ]
    record = {
        "date": "TBC",
        "round": 3,
        "season": 2026,
        "driverId": "é\n",
        "points": 2,
        "positionText": 4,
    }
    contents_by_dataset = {
        "results": [
            *lines,
            "\r\n".join(lines),
            f"\n  \n{valid_line}\r\n\r\n{valid_line}",
            valid_line,
            "",
            "  \n",
        ],
        "sprints": [
            json.dumps([record, record, {}], indent=2).replace("\n", "\r\n"),
            f"\n {json.dumps(record)}\n",
            "[]",
            "",
            " ",
            "null",
            "7",
            "[null]",
            "[{},1]",
            "[[{}]]",
            "[{}] []",
            "[{}]]",
            "{}\n{}\n",
            "{},{}",
            "[{},]",
            "[{}",
            '[{},{"grid":"1"}]',
            '[{"points":"NaN"}]',
            '[{"laps":2.5}]',
            "[{'grid':1}]",
            '[{}],"records":[]',
            '[""]',
            '[{"Grid":"x","status":{"a":[true]}}]',
        ],
        "drivers": [
            '{"driverId":"a","name":{"givenName":"G","familyname":"F","nick":1}}\r\n\r\n{"driverId":5,"name":null}\n{}',
            '{"name":{}}\n{"name":{}}\n',
            '{"name":{"givenName":true},"NAME":1,"name.nick":2}',
            '{}\n{"name":"flat"}',
            '{"name":"{\\"givenName\\":\\"G\\"}"}',
            '{"name":[]}',
            '{"name":""}',
            '{}\n{"driverId":"cut',
            "{} {}",
            "",
        ],
        "constructors": [
            '{"ConstructorId":"a","url":null,"name":"N","licence":"C"}\n' * 2,
            "{}\n7",
            "",
            valid_line,
        ],
        "circuits": [
            f'{header}\na,u,"X ""Old"", Y",1.5,-2e1, pad ,é\nb,,"",n/a,NaN\nc,u,n,1d, 1,l,c,surplus\n,,,,,,\n',
            f"\r\n  \r\n{header.upper()}\r\na,u,n,.5,+7.,l,c\r\n\r\na,u,n,.5,+7.,l,c",
            header,
            f"{header},more\na\n",
            header.replace("lat,long", "long,lat") + "\na,u,n,1,2,l,c",
            header.replace("url", '"url"') + "\nq",
            "",
            "\n",
        ],
        "races": [
            'int,big,huge,mixed,day,flag,none,"a,""b""",,int\n1,1,1,1,2026-03-01,TRUE,,x\n'
            '-2147483648,2147483648,9223372036854775808,true,2024-02-29,false,"", 1,2026-02-30,1e3,surplus\n'
        ],
    }
    files = [
        {
            "file_path": f"b{i % 2}/{dataset}/é {i} (1)+%41.txt",
            "batch_id": f"b{i % 2}",
            "dataset": dataset,
            "modified_at": at(i % 3),
            "content": content,
        }
        for dataset, contents in contents_by_dataset.items()
        for i, content in enumerate(contents)
    ]
    unusual_paths = (
        "top.json",
        "b0/results/_hidden.gz",
        "b0/results/.dot/deep/[x]{y}*:z.crc",
    )
    return files + [{**files[0], "file_path": path} for path in unusual_paths]
