import os
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.batches import STAR_ROWS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import settings, write_tables
from tripstar.operators import lookup
from tripstar.session import build_session
from tripstar.sources.tables import STAR_TABLES, writable_warehouse
from tripstar.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("scratch")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
            "spark.checkpoint.dir": str(scratch),
            "spark.sql.shuffle.partitions": "8",
            # A zone with daylight saving, so that any dependence on it shows.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def spark_at_scale(spark):
    """A session that plans as if no table were small and every repeated key were hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch.multiple(
        lookup, _SAMPLE_FRACTION=1.0, _MIN_SAMPLED_ROWS=2, _MIN_ROWS_PER_SLICE=0
    ):
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    """Three sets of input tables: typical ones, deliberately odd ones, and empty ones."""
    made = tmp_path_factory.mktemp("tables")
    return {
        "typical": str(data_dir / "sf0.01"),
        "odd": write_tables(made / "odd", EDGE_CASE_TABLES),
        "empty": write_tables(made / "empty", dict.fromkeys(EDGE_CASE_TABLES, [])),
    }


@pytest.fixture(params=["typical", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def plain_star(tmp_path) -> str:
    """A plain folder with the tables that the hand-written uploads give."""
    return write_tables(tmp_path / "plain", dict(zip(STAR_TABLES, STAR_ROWS)))


@pytest.fixture
def stocked(spark, plain_star, root) -> Warehouse:
    """A warehouse that starts from those tables."""
    return writable_warehouse(spark, plain_star, root)


@pytest.fixture
def no_broadcasts(spark):
    """Plan joins the way they are planned when no table is small."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
