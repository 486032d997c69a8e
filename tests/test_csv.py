"""Tests for CSV parsing from tables, directories and streams, checked against Python's csv."""

import csv
import gzip
import io
import logging
import random
import re

import pytest

from talante.cluster import get_parallelism, create_small_df
from talante.jobs.training import fit_on_corpus, train_and_review
from talante.operators import counts
from talante.sources import corpus as corpus_module
from talante.sources import csv_folder
from talante.sources.corpus import ColumnNames, CsvCorpus, read_examples, select_columns
from tests.comparing import assert_rows, get_physical_plan, collect_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def generate_edge_case_files(count=60):
    """Generate synthetic CSV contents with varied quoting, line endings and field counts."""
    rng = random.Random(3)
    fragments = [
        "a",
        "ñ",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "🙂",
        "\N{LINE SEPARATOR}",
    ]

    def generate_field():
        value = "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        quoted = rng.random() < 0.3 or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if quoted else value

    def generate_file():
        line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
        lines = [""] * rng.choice([0, 0, 2]) + [rng.choice(["a,b", '"x\ny",b,c'])]
        lines += [
            ",".join(generate_field() for _ in range(rng.randint(0, 4)))
            for _ in range(15)
        ]
        body = "".join(line + rng.choice(line_endings) for line in lines)
        return rng.choice(["", BOM]) + body + rng.choice(["", "last,one"])

    long_field = 'a,b\n"' + 'x"",\n' * 20_000 + '",y'
    many_fields = "a,b\n" + "x," * 50_000
    return [generate_file() for _ in range(count)] + [
        "",
        "a,b",
        long_field,
        many_fields,
    ]


def expected_pairs(text):
    records = [
        r for r in csv.reader(io.StringIO(text.removeprefix(BOM), newline="")) if r
    ]
    return [
        tuple(value or None for value in (record + [""])[:2]) for record in records[1:]
    ]


def in_table(spark, tmp_path, files, names=ColumnNames()):
    files_df = create_small_df(
        spark, list(enumerate(files)), "file_id bigint, csv_text string"
    )
    return CsvCorpus.from_table(files_df, names)


def in_folder(spark, tmp_path, files, names=ColumnNames()):
    return CsvCorpus.from_folder(spark, write_files(tmp_path / "corpus", files), names)


def in_bulky_files(spark, tmp_path, files):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_module, "_PART_BYTES", 20 if len(files) < 10 else 250)
        return in_folder(spark, tmp_path, files)


def write_files(folder, files):
    folder.mkdir()
    for i, text in enumerate(files):
        (folder / f"{i:03d}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("open_corpus", [in_table, in_folder, in_bulky_files])
def test_corpus_records_match_python_csv(spark, tmp_path, open_corpus):
    files = generate_edge_case_files()
    records_df = open_corpus(spark, tmp_path, files).records.select("text", "label")
    assert_rows(records_df, [pair for text in files for pair in expected_pairs(text)])


def test_distinguishes_line_endings_from_quoted_carriage_returns_in_large_file(
    spark, tmp_path
):
    rng = random.Random(4)
    endings = ["\r\n", ",b\r\n", ',"b\r"\r\n', ',"b\r"\n', ",\r\n\r\n", ',"\r",\n']
    text = "".join(
        "ñ" * rng.randint(1, 900) + rng.choice(endings) for _ in range(20_000)
    )
    fields_df = csv_folder.read_fields(
        spark.read, write_files(tmp_path / "inbox", [text]), 2
    )
    assert [tuple(row.fields) for row in fields_df.collect()] == expected_pairs(text)


@pytest.mark.parametrize("open_corpus", [in_table, in_folder, in_bulky_files])
def test_resolves_columns_by_name_with_positional_fallback(
    spark, tmp_path, open_corpus, caplog
):
    headers = {
        "id,SENTIMIENTO,Texto": ("Texto", "SENTIMIENTO", True, 1, 1),
        "texto,etiqueta": ("texto", "etiqueta", True, 1, 1),
        f'{BOM}"a, b",tag,sentimiento': ("a, b", "sentimiento", True, 1, 1),
        '"'
        + "long\n" * 50
        + '",sentimiento,texto': ("texto", "sentimiento", True, 1, 1),
        "tag,texto": ("texto", "texto", False, 1, 0),
        "texto": ("texto", None, False, 1, 0),
    }
    corpus = open_corpus(
        spark, tmp_path, [f"{header}\r\n1,2,3\r\n" for header in headers]
    )
    assert_rows(corpus.report().drop(corpus.key), headers.values())
    expected_examples = [("3", "2"), ("1", "2"), ("1", "3"), ("3", "2")]
    assert_rows(corpus.examples().drop(corpus.key), expected_examples)
    with caplog.at_level(logging.WARNING):
        corpus.report_skipped_files(f"{tmp_path}/skipped")
    assert "Skipped 2 files" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/skipped").count() == 2


def test_supports_custom_column_names(spark, tmp_path):
    corpus = in_folder(
        spark, tmp_path, ["mood,id,Body\nhappy,1,hi"], ColumnNames("BODY", "mood")
    )
    assert collect_rows(corpus.examples().drop("file")) == [("hi", "happy")]


def test_selects_text_and_label_columns_from_table(spark):
    def get_selected_positions(*names):
        df = spark.range(1).selectExpr(
            *[f"{i} AS {name}" for i, name in enumerate(names)]
        )
        return tuple(select_columns(df).first())

    assert get_selected_positions("text", "SENTIMIENTO", "Texto") == ("2", "1")
    assert get_selected_positions("id", "text", "label") == ("1", "2")
    assert get_selected_positions("body", "tag", "extra") == ("0", "1")
    for names in (["texto"], ["tag", "texto"]):
        with pytest.raises(ValueError, match="no separate"):
            get_selected_positions(*names)


def test_reads_complete_rows_from_parquet_corpus(spark, odd_dir):
    path = f"{odd_dir}/labelled_texts.parquet"
    expected_df = spark.read.parquet(path).dropna().drop("example_id")
    assert_rows(read_examples(spark, path), collect_rows(expected_df))


def test_large_file_is_shuffled_once_by_file_and_part(spark, tmp_path):
    records_df = in_bulky_files(spark, tmp_path, ["a,b\n" + "x,y\n" * 200]).records
    shuffles = re.findall(
        r"Input .*fields#.*\nArguments: hashpartitioning\((.*)",
        get_physical_plan(records_df),
    )
    assert len(shuffles) == 1 and re.match(r"file#\d+, part#", shuffles[0])
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_training_on_many_small_files_limits_tasks_and_avoids_repartition(
    spark, tmp_path, caplog
):
    # Synthetic files: one empty, one invalid, and many with duplicate and incomplete records.
    num_valid = 100 * get_parallelism(spark)
    texts = [
        "",
        "texto\nsolo",
        *['a,b\nrico,pos\nrico,pos\nmalo,neg\n,pos\n"",neg\nfeo,'] * num_valid,
    ]
    (tmp_path / "corpus").mkdir()
    for i, text in enumerate(texts):
        write_files(tmp_path / f"corpus/{i}", [text])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        review_df = train_and_review(spark, f"{tmp_path}/corpus", f"{tmp_path}/model")
        actual = collect_rows(review_df.select("label", "examples", "agreed"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(actual, [("pos", 2, 2), ("neg", 1, 1)] * num_valid)
    assert "Skipped 1 files" in caplog.text

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None, [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    )
    assert max(stage.numTasks for stage in stages) <= 3 * get_parallelism(spark)
    assert "REPARTITION" not in get_physical_plan(review_df)


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    folder = write_files(tmp_path / "corpus", ["a,b\nplain,1"])
    (tmp_path / "corpus/more.csv.gz").write_bytes(
        gzip.compress(b"sentimiento,texto\n2,packed")
    )
    assert_rows(
        read_examples(spark, folder).drop("file"), [("plain", "1"), ("packed", "2")]
    )


def test_label_cardinality_error_lists_offending_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counts, "MAX_CELLS", 10 * 2048)
    swapped_csv = "a,b\n" + "".join(f"pos,comment {i}\n" for i in range(12))
    folder = write_files(tmp_path / "corpus", ["a,b\nx,pos", "a,b\ny,pos", swapped_csv])
    with pytest.raises(ValueError, match=r"of their own: \{'\S+/002.csv': 12\}"):
        fit_on_corpus(spark, folder)
