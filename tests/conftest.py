"""Fixtures for the shared Spark session, the sample tables and small handwritten datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import ConcurrentJobRunner, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def export(tmp_path_factory):
    """Write tables given as lists of tuples to a new directory; omitted tables are empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def folder(request):
    """Parametrize over the sample, edge-case and empty dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, folder, tmp_path_factory):
    """Run the jobs in the test module's JOBS_UNDER_TEST against `folder`."""
    jobs = request.module.JOBS_UNDER_TEST
    return ConcurrentJobRunner(spark, jobs, folder, tmp_path_factory.mktemp("outputs"))
