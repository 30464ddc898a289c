"""Builders for small event logs. All players, names and malformed values are synthetic."""

import datetime as dt
import json
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlytics.schemas import MATCHES, RAW_EVENTS, RAW_MAPS, TABLES

DAY = 86400
FIRST_DAY = dt.date(2026, 4, 1)
T0 = 1775001600
MAPS = [("m1", "Meadow"), ("m2", "Harbour"), ("m3", "Quarry"), ("m4", "Summit")]


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def event(event_id, second, event_type, user, **payload) -> tuple:
    """Build a raw event timestamped ``second`` seconds after midnight on the first day."""
    return event_id, T0 + second, event_type, user, json.dumps(payload)


def registration(
    event_id, second, user, username, country="USA", system="iOS"
) -> tuple:
    payload = {"username": username, "country": country, "device_os": system}
    return event(event_id, second, "registration", user, **payload)


def ping(event_id, second, user, system="iOS", state="in_progress") -> tuple:
    return event(event_id, second, "session_ping", user, state=state, device_os=system)


def start(event_id, second, user, opponent, map_id="m1") -> tuple:
    return event(
        event_id, second, "match_start", user, opponent_id=opponent, map_id=map_id
    )


def finish(event_id, second, user, opponent, outcome=1, map_id="m1") -> tuple:
    payload = {"opponent_id": opponent, "map_id": map_id, "outcome": outcome}
    return event(event_id, second, "match_finish", user, **payload)


def match(player, opponent, outcome=1.0, second=0, duration=100, map_id="m1") -> tuple:
    """Build a row of the match table, with ``outcome`` given from ``player``'s perspective."""
    if opponent < player:
        player, opponent, outcome = (
            opponent,
            player,
            None if outcome is None else 1 - outcome,
        )
    end_second = second + duration
    timestamps = (T0 + second, T0 + end_second)
    return (
        player,
        opponent,
        map_id,
        *timestamps,
        outcome,
        day(end_second // DAY),
        duration,
    )


def as_line(raw_event: tuple) -> str:
    """Serialize a raw event as a JSON line. Its payload must be valid JSON."""
    envelope = dict(zip(("id", "timestamp", "event_type", "user_id"), raw_event))
    return json.dumps({**envelope, "event_data": json.loads(raw_event[-1])})


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType = RAW_EVENTS
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_maps_df(spark: SparkSession, rows: Iterable[tuple] = tuple(MAPS)) -> DataFrame:
    return make_df(spark, rows, RAW_MAPS)


def make_matches_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, MATCHES)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_parquet(
    path: Path, rows: Iterable[tuple], schema: StructType = RAW_EVENTS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, TABLES[name])
    return str(data_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def generate_dense_events(seed: int, size: int = 3000) -> list[tuple]:
    """Generate events with few distinct players, ids and timestamps to force rare collisions.

    Two of the player ids sort differently by code point than by UTF-16 code unit.
    """
    rng = random.Random(seed)
    players = ["house"] * 5 + ["9", "10", "", "ana", "Ana", "～", "\U0001f600"]
    base_seconds = [
        -T0 - 90,
        *(offset * DAY - 150 for offset in (-16, -15, -8, 0, 1, 2, 5, 6, 11)),
    ]
    systems = ["iOS"] * 12 + ["Android", "Android", "ios", None]
    map_ids = ["m1", "m2", "m3", "m4"] * 3 + ["m5", "M1", "", None]
    outcomes = [0, 1, 0.5, 1.0] * 3 + [True, False, "1", 0.1, 7, None]
    invalid_payloads = [
        "null",
        "[]",
        "0",
        '""',
        "{}",
        '{"state": "ended"',
        json.dumps('{"country": "X"}'),
    ]

    def generate_id() -> int | None:
        return None if rng.random() < 0.01 else rng.randrange(3 * size)

    events = []
    while len(events) < size:
        user = rng.choice(players)
        opponent = rng.choice(players)
        second = (
            rng.choice(base_seconds)
            + rng.randrange(6) * 60
            + rng.choice([0, 0, 0, 1, 5, 6, -2])
        )
        type_selector = rng.random()
        if type_selector < 0.02:
            username = rng.choice(["kit", "lou", " ", 7])
            country = rng.choice(["SRB", "USA", "", None])
            rows = [
                registration(
                    generate_id(), second, user, username, country, rng.choice(systems)
                )
            ]
        elif type_selector < 0.35:
            state = rng.choice(
                ["started", "in_progress", "in_progress", "ended", "paused"]
            )
            second += rng.choice([0, 0, 0, 420, 1200, 3600])
            rows = [ping(generate_id(), second, user, rng.choice(systems), state)]
        else:
            map_id = rng.choice(map_ids)
            outcome = rng.choice(outcomes)
            rows = []
            for _ in range(rng.choice([1, 2, 2, 2, 3, 5])):
                event_args = (generate_id(), second, user, opponent)
                rows.append(
                    start(*event_args, map_id)
                    if type_selector < 0.75
                    else finish(*event_args, outcome, map_id)
                )
                user, opponent = opponent, user
                outcome = 1 - outcome if outcome in (0, 1) else outcome
                if rng.random() < 0.3:
                    map_id = rng.choice([map_id, rng.choice(map_ids)])
                    outcome = rng.choice(outcomes)
        if rng.random() < 0.06:
            column_index = rng.randrange(1, 5)
            invalid_value = rng.choice(invalid_payloads) if column_index == 4 else None
            rows[0] = (
                *rows[0][:column_index],
                invalid_value,
                *rows[0][column_index + 1 :],
            )
        events += rows * rng.choice([1] * 15 + [2])
    rng.shuffle(events)
    return events


def write_dense_tables(data_dir: Path, seed: int) -> str:
    """Write all input tables using ``generate_dense_events``, with dirty map and request data."""
    events = generate_dense_events(seed)
    event_lines = [as_line(row) for row in events[:400] if row[-1].endswith("}")]
    event_lines += [
        "",
        " \t",
        '{"id": 1.5}',
        '{"id": "7", "timestamp": 1e3}',
        '{"id": 1}{"id": 2}',
    ]
    map_lines = [
        '{"id": "m5", "name": "Delta"}',
        " ",
        '{"id": "m1"}',
        '{"id": "m2", "name": "Port"}',
    ]
    return write_tables(
        data_dir,
        raw_events=events[:-120],
        event_batches=[(1 + i % 2, *row) for i, row in enumerate(events[-140:])],
        raw_maps=[*MAPS[:3], MAPS[0], ("m4", None), ("m3", "Harbour"), (None, "Abyss")],
        event_lines=[
            (f"part {i % 3}.jsonl", 1 + i // 3, text)
            for i, text in enumerate(event_lines)
        ],
        map_lines=list(enumerate(map_lines, 1)),
        report_requests=[
            (1, "user_stats", None, None, None, None, None),
            (2, "user_stats", " SRB ,\tUSA,,USA", "iOS, Android,iOS", None, None, None),
            (3, "user_stats", "usa", " , ", None, None, None),
            (4, "user_stats", ",", "Android", None, None, None),
            (5, "map_stats", None, None, "Harbour", "2026-04", "tomorrow"),
            (6, "map_stats", None, None, "Meadow", "", "2026-04-01"),
            (7, "map_stats", None, None, "Meadow", "2026-04-09", "2026-04-01"),
            (8, "map_stats", None, None, "Abyss", None, None),
            (9, "map_stats", None, None, None, None, None),
        ],
    )
