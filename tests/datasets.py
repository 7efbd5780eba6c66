"""Test dataset builders. All values are synthetic, including the malformed files and requests."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, timestamp_at
from wearline.schema import SENSOR_FEATURES, SENSOR_RANGES, TABLE_SCHEMAS

MODEL_TABLES = ("saved_models", "model_features")


def write_dataset(output_dir, template_dir, **tables):
    """Write row tuples to a dataset with the schemas and models of `template_dir`. Omitted tables are written empty."""
    output_dir = Path(output_dir)
    output_dir.mkdir(exist_ok=True)
    for name in [*TABLE_SCHEMAS, *MODEL_TABLES]:
        source = pq.ParquetFile(f"{template_dir}/{name}.parquet")
        rows = [
            dict(zip(source.schema_arrow.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        table = (
            source.read()
            if name in MODEL_TABLES
            else pa.Table.from_pylist(rows, source.schema_arrow)
        )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=2_000)
    return str(output_dir)


def make_reading(
    machine, hours, volt=170.0, rotate=450.0, pressure=100.0, vibration=40.0, arrived=0
):
    return (
        machine,
        None if hours is None else timestamp_at(hours),
        volt,
        rotate,
        pressure,
        vibration,
        timestamp_at(arrived),
    )


def make_event(machine, hours, code, arrived=0):
    return (
        machine,
        None if hours is None else timestamp_at(hours),
        code,
        timestamp_at(arrived),
    )


def make_dirty_tables():
    """Build skewed, dirty tables with one bursty machine and a heavily duplicated reading, record and request."""
    rng = np.random.default_rng(7)
    telemetry = _make_dirty_readings(rng)
    keys = sorted({row[:2] for row in telemetry if None not in row[:2]})

    def make_event_log(n_rows, codes):
        rows = [
            (*keys[i], codes[i % len(codes)], timestamp_at(rng.uniform(0, 1500)))
            for i in rng.integers(len(keys), size=n_rows)
        ]
        edge_case_keys = [
            (None, 5),
            (1, None),
            (None, None),
            (99, 5),
            (1, 5.5),
            (2, 100),
            (2, 100),
            (2, 100),
        ]
        return (
            rows
            + rows[:3]
            + [
                make_event(*key, codes[i % len(codes)])
                for i, key in enumerate(edge_case_keys)
            ]
        )

    return {
        "telemetry": telemetry,
        "failure_log": make_event_log(25, ["comp2", "comp1", None, "Ω"])
        + [make_event(3, 500, None), make_event(1, 0, "comp3", 1400)],
        "error_log": make_event_log(
            400,
            ["error1", "error2", "error5", "ERROR1", " error2", None, "it's \\ ${x}"],
        ),
        "maint_log": make_event_log(150, ["comp1", "comp4", "comp1 ", None]),
        "machines": [
            (1, "a", 3),
            (2, "A", None),
            (3, None, 7),
            (4, "unknown", 1),
            (8, "a ", 2),
            (50, "idle", 9),
        ],
        "scoring_records": _make_dirty_records(rng),
        "predict_requests": _make_dirty_requests(rng),
        "csv_files": _make_dirty_files(),
    }


def _make_dirty_readings(rng):
    def sample_sensor_values():
        return [
            round(rng.normal((lo + hi) / 2, (hi - lo) / 12), 2)
            for lo, hi in SENSOR_RANGES.values()
        ]

    hours_by_machine = {
        machine: [h for h in range(1200) if rng.random() < 0.9] for machine in (1, 2)
    }
    hours_by_machine[3] = [*range(100), *range(500, 900)]
    hours_by_machine[4] = [77]
    hours_by_machine[8] = np.concatenate(
        [
            rng.uniform(0, 1200, 2_000),
            rng.uniform(300, 300.01, 5_000),
            rng.uniform(636, 640, 2_500),
        ]
    )
    rows = [
        make_reading(m, h, *sample_sensor_values(), arrived=h + rng.exponential(60))
        for m, hours in hours_by_machine.items()
        for h in hours
    ]
    rows += [make_reading(-5, hour, vibration=0.0, arrived=hour) for hour in range(400)]
    rows += [make_reading(2, 100, *sample_sensor_values())] * 3_000
    rows += [
        make_reading(1, hour + 0.5, volt=volt)
        for hour, volt in enumerate([None, NAN, INF, -INF, 90.0, 270.0, 270.01])
    ]
    rows += [
        make_reading(6, hour, pressure=None, rotate=-1.0 * hour) for hour in range(30)
    ]
    return rows + [
        make_reading(None, 1),
        make_reading(1, None),
        make_reading(None, None),
        make_reading(1, 3, volt=NAN),
    ]


def _make_dirty_records(rng):
    rows = []
    for record_id in range(600):
        label = [0, 0, 1, 0, None, 1, 0, -1, 0][record_id % 9]
        offsets = [
            round(float(value), 1)
            for value in rng.normal(1 + (label == 1), 1, len(SENSOR_FEATURES))
        ]
        baselines = [178, 75, -1, 426, 46, 268, 108, 53, 35, 25, -1]
        features = [
            baseline + offset
            for baseline, offset in zip(
                baselines, offsets if record_id % 3 else [1.0] * 11
            )
        ]
        features[1], features[7] = 75.0, None
        if record_id % 7 == 0:
            features[record_id % 11] = [None, NAN, INF, -INF][record_id % 4]
        extra_features = [
            None if record_id < 180 else 1.0 * (record_id % 7),
            [0.0, -0.0][record_id % 2],
            None,
        ]
        timestamp = (
            None
            if record_id % 50 == 0
            else timestamp_at(int(rng.integers(0, 100)) * 24)
        )
        rows.append((record_id * 3 - 100, timestamp, *features, *extra_features, label))
    return rows


def _make_dirty_requests(rng):
    def make_record():
        return {
            "volt_mean_14d": round(rng.normal(179, 3), 1),
            "rotate_mean_14d": str(round(rng.normal(426, 9))),
        }

    bodies = [
        json.dumps({"records": [make_record() for _ in range(size)]}, indent=1)
        for size in (1, 2, 300)
    ]
    bodies += [
        json.dumps({"threshold": threshold, "records": [make_record(), {}]})
        for threshold in (0, 1, "0.5", None, 1.5, "x", True)
    ]
    bodies += [
        None,
        "",
        "[]",
        '{"records": [{"a": 1}',
        '{"records": []}',
        '{"records": [1]}',
        '{"records": "[{}]"}',
    ]
    bodies += [
        '{"records": [{"volt_mean_14d": "high"}]}',
        '{"records": [{"VOLT_MEAN_14D": "high", "x": {"records": 1}}]}',
    ]
    rows = [
        (request_id, timestamp_at(218) + timedelta(minutes=17 * request_id - 90), body)
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[1:2] * 10


def _make_dirty_files():
    header = "datetime,machineID,volt,rotate,pressure,vibration"
    large_csv = "\n".join(
        [
            header,
            *(
                f"{timestamp_at(minute / 60)},7,170,450,100,{minute % 120}"
                for minute in range(2_000)
            ),
        ]
    )
    edge_case_lines = [
        '﻿"vibration",note,pressure,rotate,volt,machineID,datetime',
        '40,"a, ""b""",100,4.5e2, 170. ,+8,2024-03-10T02:30:00',
        "",
        '" 41 ",,100,450,"12,5",8,2024-03-10 02:30:00,surplus',
        "40,,inf,NaN,1e999,8.0,2024-02-30 00:00:00",
        "  ",
        "40,,100,450,170d,8,2024-03-10 24:00:00",
        "40",
    ]
    return [
        (1, "telemetry", large_csv),
        (2, "telemetry", "\r\n".join(edge_case_lines)),
        (3, "telemetry", header),
        (4, "telemetry", None),
        (5, "telemetry", f"\n{header}\n"),
        (6, "Telemetry", large_csv),
        (
            7,
            "machines",
            "machineID,model,age\n8, first ,old\n8,second,2\n7,,3\n,lost,1",
        ),
        (8, "machines", "age,machineID,model\n9,7,later"),
        (9, "errors", "datetime,machineID,errorid\n2024-03-10 02:30:00,8,error1"),
        (
            10,
            "failures",
            "datetime,machineID,failure\n2024-03-10 02:30:00,8,\n2024-03-01 00:00:00,7,comp2\n",
        ),
        (
            11,
            "maint",
            'datetime,machineID,comp\n2024-03-10 02:30:00,8," comp1"\n2024-03-10 02:30:00,8,räder',
        ),
    ]
