"""Test message and request validation against a strict JSON parser. All malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime
from random import Random

from demandgrid import schemas
from demandgrid.operators import messages, requests
from tests.made_up import make_request_body, make_message_payload
from tests.support import make_df, collect_sorted

NOW = datetime(2025, 7, 1)
ZONES = [0, 7, -5, 2**63 - 1]

NUMBER_CASES = [
    "7",
    "0",
    "-0",
    "-5",
    "07",
    "+7",
    "7.0",
    "7e0",
    "7.",
    '"7"',
    '"007"',
    '"-5"',
    '" 7"',
    '"\\u0037"',
    '"７"',
]
NUMBER_CASES += [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "1" + "0" * 45,
    "1e999",
]
NUMBER_CASES += [
    "null",
    "true",
    "NaN",
    "Infinity",
    "[7]",
    '{"a": 1}',
    '{"a": 1, "a": 2}',
    '""',
    "'7'",
    '"7\\n"',
]

TIMESTAMP_CASES = [
    "2025-08-04T09:00:00",
    "2025-03-09T02:00:00",
    "2024-02-29T23:00:00",
    "2025-02-29T00:00:00",
]
TIMESTAMP_CASES += [
    "2025-08-04T24:00:00",
    "2025-08-04T09:30:15",
    "2025-08-04T09:00:60",
    "2025-08-04 09:00:00",
    "2025-08-04",
]
TIMESTAMP_CASES += [
    "2025-8-4T09:00:00",
    "2025-08-04t09:00:00",
    "2025-08-04T09:00:00Z",
    "2025-08-04T09:00:00.000",
    "now",
    "",
]
TIMESTAMP_CASES += [
    "2025-08-04T09:59:59.9999999999-11:30",
    "2025-08-04T09:00:00.",
    "2025-08-04T09:00:00+0100",
]
TIMESTAMP_CASES += [
    "0001-01-01T00:00:00",
    "0000-01-01T00:00:00",
    "1582-10-10T05:00:00",
    "9999-12-31T23:00:00",
]
TIMESTAMP_CASES += [
    "2025-08-04T09:00:00\\n",
    " 2025-08-04T09:00:00",
    "2025\\u002d08-04T09:00:00",
    "２025-08-04T09:00:00",
]


def generate_json_cases() -> list[str | None]:
    def build_payload(
        zone="7", time='"2025-08-04T09:00:00"', count="12", extra=""
    ) -> str:
        return f'{{"zone_id": {zone}, "pickup_hour": {time}, "trip_count": {count}{extra}}}'

    valid_payload = build_payload()
    cases = [build_payload(zone=number) for number in NUMBER_CASES] + [
        build_payload(count=number) for number in NUMBER_CASES
    ]
    cases += [build_payload(time=f'"{time}"') for time in TIMESTAMP_CASES] + [
        build_payload(time=number) for number in NUMBER_CASES
    ]
    cases += [re.sub(r', "trip_count": 12', "", case) for case in cases]
    extras = [
        ', "zone_id": 0',
        ', "zone_id": null',
        ', "Zone_ID": 3',
        ', "n": {"zone_id": 1, "zone_id": 2}',
        ",",
    ]
    extras += [
        ', "zone\\u005fid": 0',
        ', "note": "a\tb"',
        ', "note": "\\x"',
        ', "n": NaN',
        ', "n": 01',
        " /* c */",
    ]
    cases += [
        build_payload(extra=extra) for extra in [*extras, f', "note": "{"ñ" * 60_000}"']
    ]
    cases += [
        valid_payload + suffix
        for suffix in (
            "",
            " \r\n\t",
            "x",
            "}",
            "{}",
            ",{}",
            "]",
            '}, {"document": 1',
            "\x00",
            "\f",
        )
    ]
    cases += [
        valid_payload + ', "a": 1',
        valid_payload + "],[",
        f"[{valid_payload}]",
        "\ufeff" + valid_payload,
        json.dumps(valid_payload),
    ]
    cases += [
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        "7",
        valid_payload.replace('"', "'"),
        valid_payload.replace(" ", ""),
    ]

    rng = Random(3)
    for _ in range(3000):
        chars = list(rng.choice([valid_payload, make_request_body(7, NOW)]))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]":,.-+ \\0179eT', ""]
            )
        cases.append("".join(chars))
    return cases


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def parse_int64(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def parse_timestamp(value: object, pattern: str) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(value[:19])
            if re.fullmatch(pattern, value, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


def build_expected_result(checks: dict[str, object], *values: object) -> tuple:
    error_code = next((name for name, value in checks.items() if value is None), None)
    return (error_code, None, None, None) if error_code else ("ok", *values)


def decoded(text: str | None) -> tuple:
    document = parse_json_object(text)
    fields = document or {}
    zone = parse_int64(fields.get("zone_id"))
    count = parse_int64(fields.get("trip_count"))
    hour = parse_timestamp(
        fields.get("pickup_hour"), r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):00:00"
    )
    return build_expected_result(
        {"bad_json": document, "bad_zone": zone, "bad_time": hour, "bad_count": count},
        zone,
        hour,
        count,
    )


def validated(text: str | None) -> tuple:
    document = parse_json_object(text)
    zone = (document or {}).get("zone_id")
    zone = (
        int(zone)
        if isinstance(zone, str) and re.fullmatch("[0-9]+", zone)
        else parse_int64(zone)
    )
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    time = parse_timestamp((document or {}).get("pickup_hour"), pattern)
    checks = {
        "bad_json": document,
        "bad_zone": zone if zone in ZONES else None,
        "bad_time": time,
    }
    return build_expected_result(
        checks, zone, time, time and time.replace(minute=0, second=0)
    )


def find_mismatches(cases: list, rows: list[tuple], reference_parser) -> list[tuple]:
    return [
        (text, row[1:], reference_parser(text))
        for text, row in zip(cases, rows, strict=True)
        if row[1:] != reference_parser(text)
    ]


def test_message_decoding_matches_strict_parser(spark):
    cases = generate_json_cases()
    messages_df = make_df(
        spark,
        [(offset, NOW, text) for offset, text in enumerate(cases)],
        schemas.MESSAGES,
    )
    rows = collect_sorted(messages.decode(messages_df).drop("received_at", "payload"))
    assert find_mismatches(cases, rows, decoded) == []
    assert {row[1] for row in rows} == {
        "ok",
        "bad_json",
        "bad_zone",
        "bad_time",
        "bad_count",
    }


def test_request_validation_matches_strict_parser(spark):
    cases = generate_json_cases()
    requests_df = make_df(
        spark,
        [(request_id, NOW, text) for request_id, text in enumerate(cases)],
        schemas.REQUESTS,
    )
    zones_df = make_df(spark, [(zone,) for zone in ZONES], "zone_id bigint")
    assert (
        find_mismatches(
            cases,
            collect_sorted(
                requests.validate_requests(requests_df, zones_df).drop("received_at")
            ),
            validated,
        )
        == []
    )


def test_message_encoding_round_trips(spark):
    dst_gap_hour = datetime(2025, 3, 9, 2)
    demand_rows = [
        (-(2**63), datetime(987, 6, 5, 4), 0),
        (9, dst_gap_hour, 12),
        (10, dst_gap_hour, 2**63 - 1),
    ]
    messages_df = messages.encode(
        make_df(spark, demand_rows[::-1], schemas.DEMAND), datetime.now()
    )
    expected_messages = [
        (offset, make_message_payload(*row).replace(" ", ""))
        for offset, row in enumerate(demand_rows, start=1)
    ]
    assert collect_sorted(messages_df, "msg_offset", "payload") == expected_messages
    assert (
        collect_sorted(
            messages.good_messages(messages_df), *schemas.ZONE_HOUR_KEY, "trip_count"
        )
        == demand_rows
    )
