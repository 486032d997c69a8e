"""Small test tables of edge-case rows. All comments, requests and documents are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "corpus_files": {"file_id": _ID, "file_name": _TEXT, "csv_text": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
    "incoming_texts": {
        "message_id": _ID,
        "file_name": _TEXT,
        "arrived_at": _TIME,
        "text": _TEXT,
        "label": _TEXT,
    },
    "labelled_texts": {"example_id": _ID, "text": _TEXT, "label": _TEXT},
    "prediction_log": {
        "prediction_id": _TEXT,
        "text": _TEXT,
        "predicted_label": _TEXT,
        "confidence": pa.float64(),
        "scored_at": _TIME,
    },
    "scoring_requests": {"request_id": _ID, "received_at": _TIME, "body": _TEXT},
    "stop_words": {"word": _TEXT},
    "store_dump": {"line_id": _ID, "json_line": _TEXT},
    "stream_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "arrived_at": _TIME,
        "csv_text": _TEXT,
    },
}

_WORDS = {
    "positivo": "bueno rápido genial amable limpio cómodo".split(),
    "negativo": "malo lento pésimo roto sucio dañado".split(),
    "neutral": "normal martes gris estándar caja pingüino".split(),
}
_FILLER = "El la no sin MUY paquete envío niño a http://x.example/ñ 42 🙂".split()
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "el la no",
    "Todo bien",
    "todo bien ",
    'Dijo "más o menos", y ya\\',
    "dos\r\nlíneas\ny otra",
    "cafe\u0301 İyi \u212aelvin Straße 好",
    "HTTPS://a.b\u00a0fin xhttpy\u200bz http www.a.com",
    "malo lento roto " * 700,
]
_EDGE_CASE_LABELS = [None, None, "Positivo", "negativo ", "", "ñ'\"😀"]
_NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write one Parquet file per table to the folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return folder


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows of one table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with nulls, ties, text/timestamp skew and a year boundary."""
    rng = random.Random(seed)

    def make_comment() -> tuple[str | None, str | None]:
        label = rng.choices(list(_WORDS), (5, 4, 3))[0]
        words = rng.choices(_WORDS[label], k=rng.randint(1, 4)) + rng.sample(_FILLER, 3)
        text = rng.choice(_EDGE_CASE_TEXTS) if rng.random() < 0.15 else ", ".join(words)
        return text, rng.choice(_EDGE_CASE_LABELS) if rng.random() < 0.1 else label

    def make_timestamp() -> datetime:
        day_offset = rng.choice([-45, -10, -9, -4, -3, -1, 0, 0, 1, 4, 19, 20])
        millis = rng.choice(
            [0, 1, 3_600_000, 7_200_001, 86_399_999, rng.randrange(86_400_000)]
        )
        return _NEW_YEAR + timedelta(days=day_offset, milliseconds=millis)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_prediction(index: int) -> tuple:
        text, label = make_comment()
        confidence = rng.choice([0.0, 0.05, 1.0, 1.5, rng.random(), rng.random()])
        text, scored_at = (
            ("Sin comentarios", _NEW_YEAR)
            if index % 3 == 0
            else (text, make_timestamp())
        )
        return (
            f"{index * 7919 % 1000:024x}",
            text,
            label,
            maybe_null(confidence),
            maybe_null(scored_at),
        )

    def make_message(index: int) -> tuple:
        text, label = make_comment()
        label = rng.choice([label, label, label, None, None, text])
        return index - 50, f"f{index % 7}.csv", make_timestamp(), text, label

    def make_csv(header: str, column_order: tuple[int, ...], line_end: str) -> str:
        buffer = io.StringIO()
        records = [
            [(*make_comment(), "web")[i] for i in column_order] for _ in range(25)
        ]
        records += [[], ["corto"], ["", ""], ["a", "b", "c", "d"]]
        csv.writer(buffer, lineterminator=line_end).writerows(records)
        return (
            header
            + line_end
            + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
        )

    def make_json_line(index: int) -> str:
        text, label = make_comment()
        fields = {
            "_id": rng.choice(
                [{"$oid": f"{index * 37 % 60 * 20:024x}"}] * 9 + [{"$oid": 5}]
            ),
            "texto_original": rng.choice([text, text, 7]),
            "sentimiento_predicho": rng.choice([label, label, ["x"]]),
            "confianza": rng.choice([rng.random(), 1, 1e-7, "0.5", None]),
            "timestamp": rng.choice(
                [{"$date": f"{make_timestamp():%FT%T.%fZ}"}, {"$date": "ayer"}, "hoy"]
            ),
        }
        return json.dumps(fields)[: rng.choice([None] * 9 + [60])]

    csv_texts = [
        make_csv("texto,sentimiento", (0, 1), "\n"),
        make_csv("\ufeffSentimiento,Texto", (1, 0), "\r\n"),
        make_csv('"opinión, libre",canal,SENTIMIENTO', (0, 2, 1), "\r\n"),
        make_csv("etiqueta,texto", (1, 0), "\n"),
        make_csv("texto", (0,), "\n"),
        "texto,etiqueta",
        "",
    ]
    bodies = [json.dumps({"texto": make_comment()[0]}) for _ in range(40)]
    bodies += [None, "", "{oops", "[1]", "null", "{}", '{"texto":5}', '{"texto":"5"}']
    bodies += [
        '{"texto":"a",}',
        "{'texto':'a'}",
        '{"Texto":"a"}',
        '{"texto":1,"texto":"bueno"}',
    ]
    requests = [(i, make_timestamp(), body) for i, body in enumerate(bodies)]
    requests += [
        (900 + i, _NEW_YEAR + i * timedelta(minutes=5), "{}") for i in (-1, 1, 2, 5)
    ]
    messages = [make_message(i) for i in range(300)]
    pairs = [row[3:] for row in messages if row[1] == "f1.csv"]
    for name, records in {
        "again": pairs[::-1],
        "swapped": [pair[::-1] for pair in pairs],
    }.items():
        arrived_at = _NEW_YEAR - timedelta(days=len(name))
        messages += [
            (i, name, arrived_at, *pair)
            for i, pair in enumerate(records, len(messages))
        ]
    predictions = [make_prediction(i) for i in range(894)]
    predictions += [
        (
            f"replay-{seconds}-{i}",
            *row[1:4],
            _NEW_YEAR + timedelta(days=2, seconds=seconds),
        )
        for seconds in (0, 40)
        for i, row in enumerate(predictions[:3])
    ]
    return {
        "corpus_files": [(i, f"c{i}.csv", text) for i, text in enumerate(csv_texts)],
        "documents": [(i, *make_comment()) for i in range(60)],
        "incoming_texts": messages,
        "labelled_texts": [(i - 20, *make_comment()) for i in range(300)],
        "prediction_log": predictions,
        "scoring_requests": requests + requests[::4],
        "stop_words": [(word,) for word in "el El LA no sin muy a d'o".split()],
        "store_dump": [(i, make_json_line(i)) for i in range(120)],
        "stream_files": [
            (i, f"s{i}.csv", make_timestamp(), text) for i, text in enumerate(csv_texts)
        ],
    }
