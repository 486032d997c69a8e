"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from talante.session import create_builder
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        create_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # With hundreds of tiny jobs, compilation and file listing would otherwise dominate runtime.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=1g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Write a small dataset of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> Path:
    """Write a minimal single-label training dataset, leaving all other tables empty."""
    return write_tables(
        tmp_path_factory.mktemp("bare"),
        labelled_texts=[(1, "bueno", "positivo"), (2, "", "positivo")],
        corpus_files=[(1, "one.csv", "texto,sentimiento\nbueno,positivo")],
        documents=[(1, "bueno", "es")],
    )


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root, odd_dir) -> Path:
    """Parametrize a test over the standard and edge-case datasets."""
    return odd_dir if request.param == "odd" else data_root / request.param
