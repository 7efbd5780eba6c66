import csv
import math
from datetime import datetime

import pytest

from tests.support import INF, NAN
from wearline.functions.numeric import (
    finite,
    kolmogorov_tail,
    ratio,
    coefficient_of_variation,
    sigmoid,
)
from wearline.functions.sql import literal, quoted
from wearline.functions.temporal import (
    day_start,
    epoch_micros,
    from_epoch_micros,
    hour_start,
    window_suffix,
)
from wearline.functions.text import csv_cells, parse_cell

# This hour does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 7)


@pytest.fixture
def apply(spark):
    return lambda func, *values: list(
        spark.range(1).selectExpr(*[func(literal(v)) for v in values]).first()
    )


def test_sql_literals_round_trip(apply):
    values = [
        None,
        True,
        -(2**63),
        -0.1,
        5e-324,
        -INF,
        "",
        "it's \\ ${env:HOME} -- ü\n",
        DST_GAP_TIMESTAMP,
    ]
    assert apply(str, *values) == values


def test_quoted_identifiers_round_trip(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_numeric_functions_handle_edge_cases_without_raising(apply):
    assert apply(finite, 1.5, NAN, INF, -INF) == [1.5, None, None, None]
    assert apply(lambda value: ratio("1", value), 4, 0) == [0.25, 0.0]
    assert apply(lambda mean: coefficient_of_variation("1D", mean), -2.0, 1e-8) == [
        -0.5,
        0.0,
    ]
    assert apply(sigmoid, -1e9, 0.0, 1e9) == [0.0, 0.5, 1.0]


def test_kolmogorov_tail_matches_published_critical_values(apply):
    assert apply(kolmogorov_tail, 0.0, 0.1, 1.3581, 1.6276) == pytest.approx(
        [1, 1, 0.05, 0.01], abs=1e-5
    )
    assert apply(kolmogorov_tail, 10.0, None) == [
        pytest.approx(2 * math.exp(-200), abs=0),
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone(apply):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 31),
    ]
    assert list(map(from_epoch_micros, apply(epoch_micros, *timestamps))) == timestamps
    assert apply(hour_start, DST_GAP_TIMESTAMP) == [datetime(2024, 3, 10, 2)]
    assert apply(day_start, DST_GAP_TIMESTAMP) == [datetime(2024, 3, 10)]


def test_window_suffix():
    assert list(map(window_suffix, [24, 36, 336])) == ["1d", "36h", "14d"]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("bigint", {"+7": 7, "-007": -7}, ["", "7.0", "1e3", "7\n", "9" * 19]),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "9.9e2": 990.0},
            ["", ".", "NaN", "inf", "12,5", "1d", "0x1p3", "1e999"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2024-02-30 00:00:00",
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-01-01 00:00:00Z",
            ],
        ),
        ("string", {"x": "x"}, [""]),
    ],
)
def test_cells_are_parsed_strictly(apply, data_type, readable, unreadable):
    parsed = apply(lambda text: parse_cell(text, data_type), *readable, *unreadable)
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_csv_cells_matches_stdlib_csv_reader(apply):
    lines = [
        "a,,c,",
        '"a,b",c',
        '"say ""hi""","",x',
        '"""",",",',
        'in"side,b',
        '"' + "x," * 50_000 + '",y',
    ]
    assert apply(csv_cells, *lines) == list(csv.reader(lines))
