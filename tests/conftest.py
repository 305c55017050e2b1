"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from factorpanel.session import build_session
from factorpanel.sources.tables import SCHEMAS
from tests import awkward_data
from tests.helpers import make_arrow_table, large_data_paths


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "Europe/Stockholm",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the supplied sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with many ties, gaps, duplicates and invalid values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over both datasets, using the large-data code paths for the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(spark):
    """Factory that builds a DataFrame with an input table's schema."""

    def make_dataframe(name: str, rows) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])

    return make_dataframe
