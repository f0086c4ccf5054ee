"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

import os

import pytest

from skyledger.catalogue import discover_jobs
from skyledger.session import build_local_session
from skyledger.sources.warehouse import Warehouse
from tests.builders import write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the sample dataset under TEST_DATA_DIR to test on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # A half-hour UTC offset and a DST transition within the sample data expose any session time zone dependency.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--dataset')}"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Run a catalogue job on a temporary dataset. List arguments supply table rows; the rest are job options."""

    def run(name, **kwargs):
        rows_by_table = {
            table: kwargs.pop(table)
            for table in list(kwargs)
            if isinstance(kwargs[table], list)
        }
        return discover_jobs()[name](
            spark,
            write_dataset(tmp_path_factory.mktemp(name), **rows_by_table),
            **kwargs,
        )

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
