"""Small input tables covering edge cases. All values, including the malformed payloads, are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from demandgrid.settings import FeatureSettings
from tests.support import HOUR, hour_range

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_INTEGER = pa.int64()
_DOUBLE = pa.float64()
_NODES_TYPE = pa.list_(
    pa.struct(
        {
            "tree_no": pa.int32(),
            "node_no": pa.int32(),
            "feature": _TEXT,
            "threshold": _DOUBLE,
            "leaf": _DOUBLE,
        }
    )
)

SCHEMAS = {
    "zones": {"zone_id": _INTEGER, "zone_name": _TEXT},
    "trips": {
        "source_file": _TEXT,
        "tpep_pickup_datetime": _TIME,
        "tpep_dropoff_datetime": _TIME,
        "passenger_count": _INTEGER,
        "trip_distance": _DOUBLE,
        "pulocationid": _INTEGER,
        "payment_type": _INTEGER,
        "fare_amount": _DOUBLE,
        "total_amount": _DOUBLE,
    },
    "zone_counts": {"zone_id": _INTEGER, "pickup_hour": _TIME, "trip_count": _INTEGER},
    "count_messages": {"msg_offset": _INTEGER, "received_at": _TIME, "payload": _TEXT},
    "forecast_requests": {"request_id": _INTEGER, "received_at": _TIME, "body": _TEXT},
    "training_runs": {
        "run_id": _TEXT,
        "model_name": _TEXT,
        "run_name": _TEXT,
        "start_time": _TIME,
        "tags": pa.map_(_TEXT, _TEXT),
        "params": pa.map_(_TEXT, _TEXT),
        "metrics": pa.map_(_TEXT, _DOUBLE),
    },
    "model_versions": {
        "model_name": _TEXT,
        "model_version": _INTEGER,
        "run_id": _TEXT,
        "registered_at": _TIME,
    },
    "served_models": {
        "model_version": _INTEGER,
        "registered_at": _TIME,
        "base_score": _DOUBLE,
        "nodes": _NODES_TYPE,
    },
}

# Two IDs that collide when cast to double.
FAR, FARTHER = 2**62, 2**62 + 1
ZONES = [-5, 0, 7, 12, 99, FAR, FARTHER]
UNKNOWN_ZONE = 404
JULY_START = datetime(2025, 7, 1)

_BASE_DEMAND_BY_ZONE = {
    -5: 4,
    0: 0,
    7: 60,
    12: 15,
    FAR: 30,
    FARTHER: 9,
    UNKNOWN_ZONE: 3,
}
_OUTLIER_HOUR = datetime(2025, 7, 9, 8)


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all eight input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rough_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    runs = list(_generate_runs(rng))
    return {
        "zones": [
            (zone, rng.choice([None, "Harbour", "Überseeviertel"])) for zone in ZONES
        ],
        "trips": list(_trips(rng)),
        "zone_counts": list(_generate_zone_counts(rng)),
        "count_messages": _generate_messages(rng),
        "forecast_requests": list(_generate_requests(rng)),
        "training_runs": runs,
        "model_versions": list(_versions(rng, runs)),
        "served_models": [
            (2, datetime(2025, 7, 3, 6), 9.5, make_random_trees(rng, 4)),
            (10, datetime(2025, 7, 28), -1.25, make_random_trees(rng, 6)),
            (
                9,
                datetime(2025, 8, 10),
                0.0,
                [*make_random_trees(rng, 2), *_make_biased_stumps(55)],
            ),
        ],
    }


def make_learnable_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables, adjusted to be suitable for model evaluation.

    Trip volume is stable and messages end before the extreme count. Requests are deduplicated by body; otherwise the
    hour after `_OUTLIER_HOUR`, whose count is overwritten by a flood of false updates, would dominate the error.
    The spring history adds a low-demand zone and a surge matching July's, since trees cannot extrapolate to unseen levels.
    """
    rng, tables = Random(11), rough_tables()
    tables["zone_counts"] += [
        (
            zone,
            hour,
            simulate_demand(
                rng, _BASE_DEMAND_BY_ZONE[zone] * (1.8 if hour.month == 4 else 1), hour
            ),
        )
        for hour in hour_range(datetime(2025, 3, 15), 24 * 56)
        for zone in (7, FAR, -5)
    ]
    tables["forecast_requests"] = list(
        {request[2]: request for request in tables["forecast_requests"]}.values()
    )
    tables["count_messages"] = [
        message
        for message in tables["count_messages"]
        if message[1] < datetime(2025, 8, 20)
    ]
    tables["trips"] = [trip for trip in tables["trips"] if "1969" in trip[0]] + [
        (
            f"trips_{hour:%Y-%m}.parquet",
            hour + HOUR / 2,
            None,
            None,
            1.0,
            zone,
            1,
            9.0,
            None,
        )
        for hour in hour_range(datetime(2025, 5, 10), 24 * 54)
        for zone in (7, FAR, UNKNOWN_ZONE)
        for _ in range(simulate_demand(rng, _BASE_DEMAND_BY_ZONE[zone] / 6, hour))
    ]
    return tables


def make_message_payload(zone: object, hour: object, count: object) -> str:
    serialized_hour = hour.isoformat() if isinstance(hour, datetime) else hour
    return json.dumps(
        {"zone_id": zone, "pickup_hour": serialized_hour, "trip_count": count}
    )


def make_request_body(zone: object, pickup_time: object) -> str:
    return json.dumps(
        {
            "zone_id": zone,
            "pickup_hour": (
                pickup_time.isoformat()
                if isinstance(pickup_time, datetime)
                else pickup_time
            ),
        }
    )


def simulate_demand(rng: Random, base_demand: float, hour: datetime) -> int:
    """Sample a trip count with daily seasonality, lower weekend demand and Gaussian noise."""
    mean = (
        base_demand
        * (1 + 0.7 * math.sin(hour.hour * math.pi / 12))
        * (0.6 if hour.weekday() >= 5 else 1)
    )
    return max(0, round(rng.gauss(mean, math.sqrt(mean))))


def make_random_trees(rng: Random, num_trees: int) -> list[dict]:
    features = [name for name in FeatureSettings().model_columns if name != "zone_id"]

    def generate_subtree(tree_no: int, node_no: int) -> Iterator[dict]:
        if node_no >= 63 or rng.random() < 0.15:
            yield {
                "tree_no": tree_no,
                "node_no": node_no,
                "leaf": rng.randint(-40, 60) / 8,
            }
            return
        feature = rng.choice(features)
        threshold = (
            1
            if feature.startswith("is_")
            else rng.randint(0, 12) + (0.3001 if "rolling" in feature else 0)
        )
        yield {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": feature,
            "threshold": float(threshold),
        }
        yield from generate_subtree(tree_no, 2 * node_no + 1)
        yield from generate_subtree(tree_no, 2 * node_no + 2)

    nodes = [
        node
        for tree_index in range(num_trees)
        for node in generate_subtree(3 * tree_index - 2, 0)
    ]
    rng.shuffle(nodes)
    return nodes


def _make_biased_stumps(num_trees: int) -> list[dict]:
    return [
        {"tree_no": 100 + tree_index, "node_no": 0, "leaf": -0.5}
        for tree_index in range(num_trees)
    ]


def _trips(rng: Random) -> Iterator[tuple]:
    def sample_amount() -> float | None:
        edge_case_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e12]
        return (
            rng.choice(edge_case_values)
            if rng.random() < 0.1
            else round(rng.expovariate(0.1) + 0.01, 2)
        )

    start_by_file = {
        "trips_2025-03.parquet": datetime(2025, 3, 8),
        "trips_2025-06.parquet": datetime(2025, 6, 28),
        "Trips_2025-06.parquet": datetime(2025, 6, 29, 12),
        "trips_2025-11.parquet": datetime(2025, 10, 31, 12),
        "trips_2025-13.parquet": datetime(2025, 3, 20),
        "_späte Fahrten/{a=1}*_2025-04.parquet": datetime(2025, 3, 30),
        "": datetime(2025, 11, 1),
        "trips_1969-12.parquet": datetime(1969, 12, 30),
    }
    edge_case_pickups = [
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
        None,
    ]
    for source_file, start in start_by_file.items():
        for _ in range(250):
            pickup = start + timedelta(microseconds=rng.randrange(3 * 86_400 * 10**6))
            dropoff = rng.choice([None, pickup - HOUR, pickup + HOUR / 4])
            pickup = rng.choice(edge_case_pickups) if rng.random() < 0.04 else pickup
            zone = rng.choice([7, 7, 7, 7, -5, 0, FAR, FARTHER, UNKNOWN_ZONE, None])
            trip = (
                source_file,
                pickup,
                dropoff,
                rng.choice([None, 0, 1, 2]),
                sample_amount(),
                zone,
                1,
                sample_amount(),
                sample_amount(),
            )
            yield from [trip] * rng.choice([1, 1, 1, 3])


def _generate_zone_counts(rng: Random) -> Iterator[tuple]:
    start_by_zone = {
        7: datetime(2025, 5, 10),
        FAR: datetime(2025, 5, 12),
        0: datetime(2025, 5, 20),
    }
    start_by_zone |= {
        FARTHER: datetime(2025, 5, 24, 9),
        12: datetime(2025, 6, 10),
        -5: datetime(2025, 6, 29),
    }
    for zone, start in start_by_zone.items():
        hours = hour_range(start, (JULY_START - start) // HOUR)
        if zone == 7:
            hours += hour_range(datetime(2025, 3, 8, 20), 12)
        yield from (
            (zone, hour, simulate_demand(rng, _BASE_DEMAND_BY_ZONE[zone], hour))
            for hour in hours
            if rng.random() > 0.02
        )


def _generate_messages(rng: Random) -> list[tuple]:
    messages = []

    def add_message(received_at: datetime, payload: str | None) -> None:
        messages.append(
            (received_at + timedelta(microseconds=rng.choice([0, 0, 250_000])), payload)
        )

    hours = hour_range(JULY_START - 3 * HOUR, 24 * 56) + hour_range(
        datetime(2025, 11, 1, 22), 8
    )
    for hour in hours + hour_range(datetime(2025, 12, 28, 20), 24 * 8):
        surge_factor = 1.8 if datetime(2025, 7, 7) <= hour < datetime(2025, 8, 4) else 1
        for zone in (7, FAR, 12, 0, UNKNOWN_ZONE):
            if rng.random() < (0.8 if zone in (0, UNKNOWN_ZONE) else 0.03):
                continue
            count, draw = (
                simulate_demand(rng, _BASE_DEMAND_BY_ZONE[zone] * surge_factor, hour),
                rng.random(),
            )
            add_message(
                hour + HOUR * (rng.randint(2, 290) if draw < 0.03 else 1),
                make_message_payload(zone, hour, count),
            )
            if draw > 0.94:
                add_message(
                    hour + HOUR * rng.randint(-2, 250),
                    make_message_payload(
                        zone, hour, count + rng.choice([0, 0, 5, -40])
                    ),
                )
    for _ in range(len(messages) // 2):
        add_message(
            _OUTLIER_HOUR + HOUR * rng.uniform(1, 260),
            make_message_payload(7, _OUTLIER_HOUR, rng.randint(100, 102)),
        )
    add_message(
        datetime(2026, 1, 9),
        make_message_payload(12, datetime(2025, 8, 21, 5), 5 * 10**9),
    )

    malformed_payloads = [
        None,
        "",
        "heartbeat",
        "[7]",
        "7",
        make_message_payload(7, JULY_START, 1)[:-3],
        make_message_payload(7, JULY_START, 1) + " {}",
    ]
    malformed_payloads += [
        make_message_payload(zone, JULY_START, 1)
        for zone in ("7", 7.0, None, 2**63, [7])
    ]
    malformed_payloads += [
        make_message_payload(7, timestamp, 1)
        for timestamp in (
            "2025-02-30T01:00:00",
            "2025-07-01T24:00:00",
            "2025-07-01 01:00:00",
        )
    ]
    malformed_payloads += [
        make_message_payload(7, JULY_START, count)
        for count in ("1", 1.5, True, -(2**63) - 1)
    ]
    noncanonical_payload = json.dumps(
        {
            "trip_count": 3,
            "é": {"zone_id": 1},
            "pickup_hour": "2025-07-02T03:00:00",
            "zone_id": -5,
        }
    )
    for payload in [
        *malformed_payloads,
        noncanonical_payload,
        f"\n {noncanonical_payload}\t",
    ]:
        add_message(JULY_START + HOUR * rng.randint(0, 900), payload)

    # Offsets have gaps, start below zero and are only approximately ordered by arrival time.
    ordered_messages = sorted(
        messages, key=lambda message: message[0] + HOUR * rng.uniform(-1, 1)
    )
    return [
        (3 * index - 500, received_at, payload)
        for index, (received_at, payload) in enumerate(ordered_messages)
    ]


def _generate_requests(rng: Random) -> Iterator[tuple]:
    edge_case_zones = [
        "7",
        "007",
        "-5",
        " 7",
        "７",
        7.0,
        None,
        2**64,
        UNKNOWN_ZONE,
        True,
    ]
    edge_case_times = [
        "2025-03-09T02:30:00",
        "2025-11-02 01:59:59.999Z",
        "2025-07-09T09:00:00.5+05:30",
    ]
    edge_case_times += [
        "9999-12-31T23:59:59",
        "1900-01-01T00:00:01",
        "2025-02-29T00:00:00",
    ]
    edge_case_times += ["2025-07-09T09:00", "2025-07-09T23:59:60", "", None, 5]
    malformed_bodies = [None, "", "null", '{"zone_id": 7', "[7]"]
    for index in range(900):
        received_at = JULY_START + timedelta(
            minutes=30 * rng.randint(-20, 2900),
            microseconds=rng.choice([0, 0, 0, 500_000]),
        )
        zone = rng.choice(ZONES)
        pickup_time = received_at.replace(microsecond=0) + HOUR * rng.choice(
            [-200, -3, 0, 0, 1, 1, 30]
        )
        draw = rng.random()
        if draw < 0.35:
            received_at = _OUTLIER_HOUR + HOUR * rng.randint(-10, 470)
            zone = 7
            pickup_time = _OUTLIER_HOUR + (HOUR if draw > 0.01 else 0 * HOUR)
        elif draw < 0.45:
            zone = rng.choice(edge_case_zones)
        elif draw < 0.55:
            pickup_time = rng.choice(edge_case_times)
        yield 5_000 - 7 * index, received_at, (
            rng.choice(malformed_bodies)
            if draw > 0.97
            else make_request_body(zone, pickup_time)
        )


def _generate_runs(rng: Random) -> Iterator[tuple]:
    yield "naive_baselines", "old", "replaced", JULY_START, {"model": "old"}, {
        "rows": "1"
    }, {"val_rmse": 1.0}
    for index in range(400):
        model_name = rng.choice(
            ["main", "main", "main", "Main", "main ", "nördlich", ""]
        )
        val_rmse = rng.choice([None, math.nan, math.inf, 0.0, -2.0, -1.95, 9.5, 10.0])
        val_rmse = val_rmse if rng.random() < 0.2 else rng.uniform(8, 12) * 0.99**index
        tags = rng.choice(
            [None, {}, {"Trigger": "x", "note": " lang\n" * 50}, {"trigger": None}]
        )
        tags = tags if rng.random() < 0.15 else {"trigger": "drift"}
        metrics = {
            "val_rmse": val_rmse,
            "promoted": rng.choice([0.0, 0.0, 1.0, 0.5, math.nan, None]),
        }
        metrics |= {
            f"baseline_lag{lag}_rmse": rng.choice([14.0, 20.5, math.nan, -math.inf])
            for lag in (1, 168)
        }
        metrics = rng.choice([None, {}]) if rng.random() < 0.06 else metrics
        run_id = f"{rng.choice('aZéｚ😀')}{index}"
        start_time = JULY_START + HOUR * (index // 4)
        yield run_id, model_name, rng.choice(
            [None, "", " ", "retrain"]
        ), start_time, tags, {"depth": None}, metrics


def _versions(rng: Random, runs: list[tuple]) -> Iterator[tuple]:
    yield "never_run", 4, None, JULY_START
    for index, (run_id, model_name, _, start_time, *_) in enumerate(
        rng.sample(runs, 60)
    ):
        if model_name != "nördlich":
            run_id = rng.choice(
                [run_id, run_id, run_id, run_id, None, "deleted", runs[1][0]]
            )
            yield model_name, 2 * index + 1, run_id, start_time + HOUR * rng.randint(
                0, 2
            )
