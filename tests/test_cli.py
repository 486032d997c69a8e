"""End-to-end CLI tests covering the prediction log lifecycle, from training to export."""

import json

import pytest

from talante.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *args, **paths):
        options = [
            arg for name, path in paths.items() for arg in (f"--{name}", str(path))
        ]
        main([command, *options, *args])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_from_training_to_export(spark, run, odd_dir, tmp_path):
    corpus, inbox, model, log = (
        tmp_path / name for name in ("c.csv", "inbox", "model", "log")
    )
    corpus.write_text(
        "texto,etiqueta\nmuy bueno,positivo\ngenial,positivo\nmuy malo,negativo\n"
    )
    inbox.mkdir()
    (inbox / "1.csv").write_text("texto,sentimiento\nbueno,\nmalo malo malo,\n")

    def get_stats():
        return json.loads(run("stats", log=log)[0])

    assert get_stats() == {"total": 0, "distribution": {}, "avg_confidence": 0.0}
    checkpoint = tmp_path / "checkpoint"
    run(
        "stream",
        "--once",
        corpus=corpus,
        model=model,
        input=inbox,
        checkpoint=checkpoint,
        log=log,
    )
    responses = [
        json.loads(line)
        for line in run("predict", "¡Genial!", "", model=model, log=log)
    ]
    assert [
        (response["status"], response["predicted_label"]) for response in responses
    ] == [
        (200, "positivo"),
        (400, None),
    ]
    assert get_stats()["distribution"] == {"negativo": 1, "positivo": 2}
    (latest_line,) = run("latest", "--limit", "1", log=log)
    assert json.loads(latest_line)["texto_original"] == "¡Genial!"

    stdout = "".join(run("monitor", log=log, output=tmp_path / "monitors")).replace(
        " ", ""
    )
    assert "|positivo|2|" in stdout and "|negativo|1|" in stdout
    assert len(run("compact", log=log)) == 2
    run("list", "--label", "positivo", log=log, output=tmp_path / "list")
    assert spark.read.parquet(f"{tmp_path}/list").count() == 2
    (dashboard_dir,) = run("dashboard", log=log, output=tmp_path / "dashboard")
    assert spark.read.parquet(f"{dashboard_dir}/kpi").first().predictions == 3

    corpus.write_text("texto,etiqueta\ntodo,igual\n")
    assert json.loads(run("train", corpus=corpus, model=model)[0])["model_version"] == 2
    run("rescore", model=model, log=log)
    run("export", log=log, output=tmp_path / "export")
    exported_rows = spark.read.json(f"{tmp_path}/export").collect()
    assert [row.sentimiento_predicho for row in exported_rows] == ["igual"] * 3

    for _ in range(2):
        run(
            "backfill",
            "--name",
            "old",
            texts=odd_dir / "documents.parquet",
            model=model,
            log=log,
        )
    (tmp_path / "dump.json").write_text('{"_id":{"$oid":"1"}}')
    run("import", dump=tmp_path / "dump.json", log=log, output=tmp_path / "invalid")
    assert get_stats()["total"] == 3 + 60 + 1

    requests_path = odd_dir / "scoring_requests.parquet"
    run(
        "answer",
        requests=requests_path,
        model=model,
        log=log,
        output=tmp_path / "answers",
    )
    accepted_count = (
        spark.read.parquet(f"{tmp_path}/answers").filter("status = 200").count()
    )
    assert get_stats()["total"] == 64 + accepted_count


def test_runs_built_in_query(run, odd_dir):
    assert "|  900|" in run("query", "count_predictions", data=odd_dir)
