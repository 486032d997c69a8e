"""Tests for JSON requests, exports and dumps. All payloads, valid or malformed, are synthetic."""

import json
from datetime import UTC, datetime

from talante.cluster import create_small_df
from talante.jobs import exchange
from talante.plans.upkeep.queries import export_json
from talante.sources import documents, requests
from talante.sources.prediction_log import RECORD_SCHEMA, PredictionLog
from tests import brute_force
from tests.comparing import assert_rows, collect_rows

BODIES_BY_OUTCOME = {
    "accepted": [
        '{"texto":"ok"}',
        ' {\n "texto": "  "\n}\n',
        '{"texto":"5"}',
        '{"texto":"null"}',
        '{"texto":"true story"}',
        '{"texto":"{}"}',
        '{"texto":5,"texto":"6"}',
        '{"te\\u0078to":"\\ud83d\\ude00\\n\\""}',
        '{"meta":{"a":1,"a":2,"texto":5},"texto":"x"}',
        '{"texto":{"x":{"a":1,"a":2}},"texto":"last"}',
    ],
    "empty": ['{"texto":""}', '{"texto":"a","texto":""}'],
    "not_string": [
        '{"texto":5}',
        '{"texto":-0.5e3}',
        '{"texto":1e999}',
        '{"texto":false}',
        '{"texto":["a"]}',
        '{"texto":"5","texto":5}',
        '{"texto":{"x":{"a":1,"a":2},"texto":"inner"}}',
    ],
    "missing": ["{}", '{"texto":null}', '{"Texto":"a"}', '{"a":{"texto":"a"}}'],
    "not_object": ["[1]", '[{"texto":"a"}]', "null", "5", '"texto"', "true"],
    "malformed": [
        None,
        "",
        " ",
        "{oops",
        '{"texto":"cut',
        "{'texto':'a'}",
        '{"texto":"a",}',
        '{"texto":"a"} x',
        '{"texto":"a"}]',
        '{"texto":"a"},1]',
        '{"texto":"a"},{"texto":"b"}',
        '{"texto":"a","n":NaN}',
        '{"texto":"a","n":01}',
        '{"texto":"a\nb"}',
        '{"texto":"a","b":"\\q"}',
    ],
}


def test_request_validation_returns_expected_outcomes(spark):
    expected = [
        (body, outcome, json.loads(body)["texto"] if outcome == "accepted" else None)
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    ]
    requests_df = create_small_df(spark, [row[:1] for row in expected], "body string")
    assert_rows(requests.validate(requests_df), expected)


def test_request_and_dump_parsers_handle_adversarial_input(spark):
    values = [
        "[" * 5000,
        "[" * 5000 + "]" * 5000,
        "9" * 5000,
        "1e-99999999999",
        '"\\ud83d"',
        "\0",
    ]
    keys = ["texto", "_id", "confianza", "texto_original", "timestamp"]
    lines = values + [f'{{"{key}":{value}}}' for key in keys for value in values]
    df = create_small_df(
        spark, [(line, line) for line in lines], "body string, json_line string"
    )
    assert all(row.outcome for row in requests.validate(df).collect())
    assert not any(row.prediction_id for row in documents.parse_dump(df).collect())


def test_requests_are_deduplicated_and_partitioned_by_outcome(spark, tmp_path):
    rows = [(1, '{"texto":"ok"}'), (1, '{"texto":"ok"}'), (2, "[1]")]
    requests_df = create_small_df(spark, rows, "request_id bigint, body string")
    exchange.partition_requests(requests_df, f"{tmp_path}/out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/outcome=accepted")) == [
        (1, None, "ok")
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/outcome=not_object")) == [
        (2, "[1]", None)
    ]


def test_json_export_round_trips(spark, data_dir):
    rows_by_id = {
        row["prediction_id"]: row
        for row in brute_force.table(data_dir, "prediction_log")
    }
    for prediction_id, iso_time, line in collect_rows(
        export_json(spark, str(data_dir))
    ):
        row = rows_by_id.pop(prediction_id)
        assert iso_time == (
            row["scored_at"] and row["scored_at"].replace(tzinfo=None).isoformat()
        )
        assert json.loads(line) == {
            "_id": prediction_id,
            "texto_original": row["text"],
            "sentimiento_predicho": row["predicted_label"],
            "confianza": row["confidence"],
            "timestamp": iso_time,
        }
    assert not rows_by_id


def test_dump_import_is_idempotent(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/1.json").write_text(
        '{"_id":{"$oid":"c"},"confianza":0.1}\n'
        '{"_id":{"$oid":"a"},"texto_original":"first"}\n{"_id"'
    )
    (tmp_path / "dump/2.json").write_text(
        '{"_id":{"$oid":"a"},"confianza":0.5}\n'
        '{"_id":{"$oid":"a"},"confianza":1,"timestamp":{"$date":"2026-01-01T00:00:00Z"}}\n'
        '{"_id":"b"}\n{"_id":{"$oid":"b"}} trailing\n'
    )
    log = PredictionLog(spark, tmp_path / "log")
    unchanged_row = ("b", "kept", "neutral", 0.4, None)
    log.append(
        create_small_df(
            spark, [("a", "old", "neutral", 0.3, None), unchanged_row], RECORD_SCHEMA
        )
    )
    for run in range(2):
        invalid_path = f"{tmp_path}/invalid-{run}"
        exchange.import_dump(
            documents.read_dump(spark, f"{tmp_path}/dump"), log, invalid_path
        )
        updated_row = ("a", None, None, 1.0, datetime(2026, 1, 1, tzinfo=UTC))
        assert_rows(
            log.records(), [updated_row, unchanged_row, ("c", None, None, 0.1, None)]
        )
        assert spark.read.parquet(invalid_path).count() == 3


def test_nested_duplicate_key_does_not_affect_other_fields(spark):
    nested = '{"k":{"a":1,"a":2},"confianza":0.9,"sentimiento_predicho":"inner"}'
    other_fields = (
        '"sentimiento_predicho":"neutral","timestamp":{"$date":"2026-01-05T10:30Z"}'
    )
    lines = [
        f'{{"_id":{{"$oid":"x"}},"texto_original":{nested},"confianza":0.5,{other_fields}}}',
        f'{{"_id":{{"$oid":"12"}},"texto_original":"true","confianza":{nested},{other_fields}}}',
    ]
    parsed_df = documents.parse_dump(
        create_small_df(spark, [(line,) for line in lines], "json_line string")
    )
    scored_at = datetime(2026, 1, 5, 10, 30, tzinfo=UTC)
    assert collect_rows(parsed_df.drop("json_line")) == [
        ("x", None, "neutral", 0.5, scored_at),
        ("12", "true", "neutral", None, scored_at),
    ]
