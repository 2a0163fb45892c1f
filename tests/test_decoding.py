"""Test strict decoding of JSON messages. The malformed payloads are synthetic test data."""

import json
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline.functions.json import ALLOW_DUPLICATE_KEYS_CONF, to_json_payload
from kerbline.quality.feed import profile_schema_drift
from kerbline.radar.readings import TELEMETRY_FORMAT
from kerbline.radar.repair import replay_repaired_messages
from kerbline.session import scoped_settings
from kerbline.sources.literals import create_literal_df
from kerbline.sources.messages import (
    ENVELOPE_SCHEMA,
    MessageFormat,
    decode,
    get_valid_records,
)
from tests.support.building import append_table_file, message
from tests.support.comparing import collect_rows, collect_sorted_values

VALID_PAYLOAD = b'{"vehicle_id": "v", "speed": 1, "location": [1, 2.5]}'

DECODING_CASES = [
    (VALID_PAYLOAD, None),
    (b" \n" + VALID_PAYLOAD + b"\t", None),
    (
        b'{"x": {"speed": "a"}, "location": [1e0, -0], "speed": 1E2, "vehicle_id": "000000"}',
        None,
    ),
    (VALID_PAYLOAD.replace(b'"v"', b'"123"'), None),
    (VALID_PAYLOAD.replace(b'"speed"', b'"speed": "a", "speed"'), None),
    (None, "empty"),
    (b"", "empty"),
    (VALID_PAYLOAD.replace(b'"v"', b'"\xff"'), "bad_utf8"),
    (VALID_PAYLOAD.replace(b'"v"', b'"\xed\xa0\x80"'), "bad_utf8"),
    (b" ", "bad_json"),
    (b"null", "bad_json"),
    (b'""', "bad_json"),
    (VALID_PAYLOAD[:-1], "bad_json"),
    (VALID_PAYLOAD + b"}", "bad_json"),
    (VALID_PAYLOAD + b"]}", "bad_json"),
    (VALID_PAYLOAD + b'],"closed":true}', "bad_json"),
    (VALID_PAYLOAD + b'],"x":[1', "bad_json"),
    (VALID_PAYLOAD + b',{"_seal":""}]}', "bad_json"),
    (VALID_PAYLOAD + b'],"body":[{},' + VALID_PAYLOAD, "bad_json"),
    (VALID_PAYLOAD.replace(b"}", b', "x": {"a": 1, "a": 2}}'), None),
    (VALID_PAYLOAD.replace(b": 1,", b': {"a": 1, "a": 2},'), "bad_speed"),
    (VALID_PAYLOAD + b" x", "bad_json"),
    (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "bad_json"),
    (b"[" + VALID_PAYLOAD + b"]", "bad_json"),
    (VALID_PAYLOAD.replace(b'"', b"'"), "bad_json"),
    (VALID_PAYLOAD.replace(b": 1,", b": NaN,"), "bad_json"),
    (VALID_PAYLOAD.replace(b"}", b', "x": Infinity}'), "bad_json"),
    (VALID_PAYLOAD.replace(b"}", b', "x": "\\q"}'), "bad_json"),
    (VALID_PAYLOAD.replace(b"2.5]", b"2.5,]"), "bad_json"),
    (b"{}", "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b'"v"', b'""'), "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b'"v"', b"123"), "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b'"v"', b"1e999"), "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b'"v"', b"true"), "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b'"v"', b'["v"]'), "bad_vehicle_id"),
    (VALID_PAYLOAD.replace(b"speed", b"Speed"), "bad_speed"),
    (VALID_PAYLOAD.replace(b": 1,", b': "1",'), "bad_speed"),
    (VALID_PAYLOAD.replace(b": 1,", b": true,"), "bad_speed"),
    (VALID_PAYLOAD.replace(b": 1,", b": 1e999,"), "bad_speed"),
    (VALID_PAYLOAD.replace(b"2.5", b"null"), "bad_location"),
    (VALID_PAYLOAD.replace(b"2.5", b'"2.5"'), "bad_location"),
    (VALID_PAYLOAD.replace(b"2.5", b"2, 3"), "bad_location"),
    (VALID_PAYLOAD.replace(b"[1, 2.5]", b'"[1, 2.5]"'), "bad_location"),
]


def decode_payloads(spark, payloads, message_format):
    messages = [message(i, 0, payload) for i, payload in enumerate(payloads)]
    return decode(create_literal_df(spark, messages, ENVELOPE_SCHEMA), message_format)


def test_reports_first_matching_rejection_reason(spark):
    result = decode_payloads(
        spark, [payload for payload, _ in DECODING_CASES], TELEMETRY_FORMAT
    )
    assert [
        (row["payload"], row["reason"]) for row in collect_rows(result)
    ] == DECODING_CASES


def test_schema_drift_lists_fields_despite_nested_duplicate_keys(spark):
    messages = [message(1, 0, b'{"speed": 1, "x": {"a": 1, "a": 2}}', radar_id="R1")]
    with scoped_settings(spark, dict.fromkeys(ALLOW_DUPLICATE_KEYS_CONF, "false")):
        drift = profile_schema_drift(
            create_literal_df(spark, messages, TELEMETRY_FORMAT.envelope)
        )
        assert collect_sorted_values(drift, "field_name", "json_type") == [
            ("speed", "number"),
            ("x", "object"),
        ]


def test_replay_repairs_only_quoting_and_key_case_and_is_idempotent(spark, tmp_path):
    uppercase_key_payload = VALID_PAYLOAD.replace(b"speed", b"SPEED")
    repairable = [
        VALID_PAYLOAD.replace(b'"', b"'"),
        b" " + uppercase_key_payload,
        uppercase_key_payload.replace(b'"', b"'"),
    ]
    extra_fields = [b'"Speed": 2', b'"speed": null', b"'x': 1"]
    unrepairable = [
        None,
        VALID_PAYLOAD[:-1],
        *(
            uppercase_key_payload.replace(b"}", b", %s}" % field)
            for field in extra_fields
        ),
    ]
    messages = [
        message(n, 0, payload, radar_id="R1")
        for n, payload in enumerate(repairable + unrepairable)
    ]
    quarantine_path = append_table_file(tmp_path, "telemetry_messages", messages)
    replay_path = str(tmp_path / "replay")
    for _ in range(2):
        replay_repaired_messages(spark, quarantine_path, replay_path)
    replayed = get_valid_records(
        decode(spark.read.parquet(replay_path), TELEMETRY_FORMAT), strict=True
    )
    assert collect_sorted_values(replayed, "message_id", "radar_id", "speed") == [
        (n, "R1", 1) for n in range(3)
    ]


def parse_with_python(payload: bytes) -> dict | str:
    """Parse a payload with Python's JSON parser and return the reading or the rejection reason."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_finite_number(value) -> bool:
        return type(value) is float and math.isfinite(value)

    try:
        parsed = json.loads(
            payload.decode(), parse_constant=reject_constant, parse_int=float
        )
        vehicle_id, speed, location = (
            parsed.get(field.name) for field in TELEMETRY_FORMAT.fields
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except (ValueError, AttributeError):
        return "bad_json"
    if not (isinstance(vehicle_id, str) and vehicle_id):
        return "bad_vehicle_id"
    if not is_finite_number(speed):
        return "bad_speed"
    if not (
        isinstance(location, list)
        and len(location) == 2
        and all(map(is_finite_number, location))
    ):
        return "bad_location"
    return {"vehicle_id": vehicle_id, "speed": speed, "location": location}


def test_decoding_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    fragments = [bytes([byte]) for byte in b'{}[]",:\\/ \t\n\r\0.-+eE019x\xc3']
    fragments += [
        b"",
        b"",
        b"null",
        b"true",
        b"NaN",
        b"1e999",
        b'"speed": 3,',
        b'"x": {"y": [1]},',
    ]
    payloads = []
    for _ in range(30_000):
        payload = VALID_PAYLOAD.replace(
            b'"v"', rng.choice([b'"v"', b'"v"', b'"1"', b"1.5e3", b"-0"])
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(payload))
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    for row in collect_rows(decode_payloads(spark, payloads, TELEMETRY_FORMAT)):
        assert (row["reason"] or row["record"]) == parse_with_python(
            row["payload"]
        ), row["payload"]


def test_strict_mode_error_includes_message_id_and_reason(spark):
    with pytest.raises(PySparkException, match="invalid message 1: bad_json"):
        get_valid_records(
            decode_payloads(spark, [VALID_PAYLOAD, b"{"], TELEMETRY_FORMAT), strict=True
        ).collect()


def test_bigint_accepts_only_64_bit_integer_literals(spark):
    literals = [
        "7",
        "-9223372036854775808",
        "9223372036854775808",
        "7.0",
        "7e0",
        '"7"',
        "true",
    ]
    payloads = [b'{"n": %s}' % text.encode() for text in literals]
    result = get_valid_records(
        decode_payloads(spark, payloads, MessageFormat.from_ddl("n bigint"))
    )
    assert [row["n"] for row in collect_rows(result)] == [7, -(2**63)]


def test_string_arrays_accept_only_strings(spark):
    payloads = [{"tags": ["a", "1"]}, {"tags": ["a", 1]}, {"tags": "a"}]
    result = decode_payloads(
        spark, payloads, MessageFormat.from_ddl("tags array<string>")
    )
    assert [row["record"]["tags"] for row in collect_rows(result)] == [
        ["a", "1"],
        ["a", None],
        None,
    ]


def test_encode_decode_round_trip(spark):
    schema = "text string, number double, flag boolean, place array<double>"
    records = [
        {"text": text, "number": number, "flag": bool(text), "place": [number, -number]}
        for text in ("", " a ", '"\\\n\0', "😀", "12", "null", "{}")
        for number in (0.1, 1e-300, 1.7976931348623157e308, 52.43989192355971)
    ]
    df = create_literal_df(spark, records, schema)
    encoded_df = df.select(
        F.lit(1).alias("message_id"), to_json_payload("*").alias("payload")
    )
    assert [json.loads(row["payload"]) for row in collect_rows(encoded_df)] == records
    decoded_df = get_valid_records(decode(encoded_df, MessageFormat.from_ddl(schema)))
    assert collect_rows(decoded_df.drop("message_id")) == records


def test_rejects_types_unsupported_by_json(spark):
    with pytest.raises(TypeError, match="binary"):
        decode_payloads(spark, [], MessageFormat.from_ddl("t binary"))
