import os

import pytest

from termtide.session import build_session
from termtide.sources.tables import SCHEMAS
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "termtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def supplied_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in samples.make_edge_case_tables().items():
        samples.write_table(tables_dir, table_name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        samples.write_table(tables_dir, table_name, [])
    return str(tables_dir)


@pytest.fixture(scope="session", params=["supplied", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the supplied, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
