import os
from pathlib import Path

import pytest

from scanward import schemas
from scanward.session import build_session
from tests.support.awkward import write_edge_case_folder

pytest.register_assert_rewrite("tests.support.compare")

# Make small inputs use the same query plans as large ones, and use an unusual time zone to expose any dependence on it.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tests", "local[4,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


class DataFolders(dict):
    """Maps dataset names to directories. TEST_DATA_DIR is only required by tests that use sample data."""

    def __missing__(self, name: str) -> str:
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"tiny": "sf0.001", "sample": "sf0.01"}[name],
            )
        )


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_folder(edge_case_dir)
    return DataFolders(awkward=str(edge_case_dir))


@pytest.fixture(params=["awkward", "sample"], scope="session")
def data_dir(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame with a known table's schema from dicts. Omitted columns are null."""

    def make_df(table: str, *rows: dict):
        columns = schemas.column_names(schemas.TABLE_SCHEMAS[table])
        return spark.createDataFrame(
            [tuple(map(row.get, columns)) for row in rows], schemas.TABLE_SCHEMAS[table]
        )

    return make_df


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
