"""Test request validation, parsing and scoring. All payloads are synthetic, and some are deliberately malformed."""

import json

import pytest

from tests.support import INF, timestamp_at, column
from wearline.errors import SettingError
from wearline.operators.model import MESSAGES
from wearline.plans import scoring
from wearline.session import overridden

PAYLOADS_BY_STATUS = {
    "bad_json": [
        *[
            None,
            "",
            " ",
            "null",
            "3",
            '[{"records": [{}]}]',
            '{"records": [{}]',
            "{'records': [{}]}",
        ],
        *[
            '{"records": [{}]} x',
            '{"records": [{}]} {}',
            '{"records": [{}]}, {}',
            '{"records": [{}]}] x',
        ],
        *[
            '{"records": [{},]}',
            '{"records": [{"volt_mean_14d": NaN}]}',
            '{"records": [{}], "x": "\t"}',
        ],
    ],
    "bad_records": [
        *[
            "{}",
            '{"Records": [{}]}',
            '{"records": null}',
            '{"records": {}}',
            '{"records": "[{}]"}',
        ],
        *[
            '{"records": [{}, null]}',
            '{"records": [[]]}',
            '{"records": [{"volt_mean_14d": "x"}, 1]}',
        ],
    ],
    "bad_value": [
        f'{{"threshold": 2, "records": [{{}}, {{"volt_mean_14d": {value}}}]}}'
        for value in [
            '"high"',
            '""',
            '"NaN"',
            '"Infinity"',
            '"1,5"',
            "true",
            "[1]",
            "{}",
        ]
    ],
    "bad_threshold": [
        f'{{"threshold": {value}, "records": []}}'
        for value in ["-0.1", "1.01", '"auto"', "false", "1e999"]
    ],
    "empty_records": ['{"records": []}', '{"records": [{}], "records": [ ]}'],
    "ok": [
        ' {\n"records" :\t[{}], "threshold": null}\n',
        '{"records": 5, "threshold": 7, "records": [{"volt_mean_14d": "x", "volt_mean_14d": 1}], "threshold": "1"}',
        '{"r\\u0065cords": [{"VOLT_MEAN_14D": "x", "größe": {"volt_mean_14d": "x", "threshold": 7}}]}',
    ],
}


@pytest.fixture
def backlog(make_folder):
    return lambda payloads: make_folder(
        predict_requests=[
            (request_id, timestamp_at(0), payload)
            for request_id, payload in enumerate(payloads)
        ]
        * 2
    )


def test_validation_reports_first_failed_check(spark, backlog):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    }
    statuses = column(
        scoring.validate_requests(spark, backlog(expected)), "status", "request_id"
    )
    assert dict(zip(expected, statuses)) == expected


def test_parses_all_numeric_formats_exactly(spark, backlog):
    literals = [
        "23",
        "-1.5E2",
        '"4.25"',
        '"1e-2"',
        "0.1234567890123456789012",
        "1" + "0" * 50,
        "1e999",
        "null",
    ]
    payload = (
        '{"records": ['
        + ", ".join(f'{{"volt_mean_14d": {literal}}}' for literal in literals)
        + "]}"
    )
    values = column(
        scoring.parse_request_records(spark, backlog([payload])),
        "volt_mean_14d",
        "record_idx",
    )
    assert values == [
        23.0,
        -150.0,
        4.25,
        0.01,
        0.1234567890123456789012,
        1e50,
        INF,
        None,
    ]


def test_writes_one_response_per_valid_request_in_record_order(
    spark, backlog, tmp_path
):
    records = [{"volt_mean_14d": volt} for volt in (200, 150, 200)]
    payloads = [
        json.dumps({"records": records}),
        json.dumps({"records": records, "threshold": 0}),
        "cut off",
    ]
    scoring.score_requests(spark, backlog(payloads), tmp_path)
    lines = [
        line
        for path in tmp_path.glob("responses/part-*")
        for line in path.read_text().splitlines()
    ]
    responses = {
        response["request_id"]: response["results"]
        for response in map(json.loads, lines)
    }
    assert len(lines) == 2
    assert [result["message"] for result in responses[0]] == [
        MESSAGES[1],
        MESSAGES[0],
        MESSAGES[1],
    ]
    assert [result["pred"] for result in responses[1]] == [1, 1, 1]
    assert spark.read.parquet(f"{tmp_path}/quarantine/requests").collect() == [
        (2, timestamp_at(0), "bad_json", "cut off")
    ]


def test_validation_raises_if_session_disallows_duplicate_json_keys(spark, small_dir):
    with overridden(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    ), pytest.raises(SettingError):
        scoring.validate_requests(spark, small_dir)
