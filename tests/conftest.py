import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from newsloom.session import build_session
from newsloom.sources.registry import SchemaRegistry
from newsloom.sources.store import Store
from tests.support import awkward
from tests.support.frames import configured, table
from tests.support.plain_avro import SCHEMA_VERSIONS

EDGE_CASE_DATASET = "awkward"

# Forces small datasets onto the execution paths of large ones. Results must not depend on these settings.
ADVERSE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"the folders of TEST_DATA_DIR to check whole queries on; '{EDGE_CASE_DATASET}' is built by the tests",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="the seed from which the awkward tables are built",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(
    pytestconfig: pytest.Config,
    tmp_path_factory: pytest.TempPathFactory,
    spark: SparkSession,
) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp(EDGE_CASE_DATASET),
        pytestconfig.getoption("--awkward-seed"),
    )


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield a directory containing all input tables."""
    if request.param == EDGE_CASE_DATASET:
        with configured(spark, ADVERSE_SPARK_CONF):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def unhelpful(spark: SparkSession) -> Iterator[None]:
    with configured(spark, ADVERSE_SPARK_CONF):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def registry(spark: SparkSession) -> SchemaRegistry:
    return SchemaRegistry.load(table(spark, "schema_versions", SCHEMA_VERSIONS))
