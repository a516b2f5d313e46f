from __future__ import annotations

import pytest

from outlay.session import build_session
from outlay.sources.store import Store
from tests import ledgers
from tests.support import LARGE_SCALE_CONFIG, configured


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tiny tables the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "results"))


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark):
    """Run a test with both the small-table and large-table query plans."""
    with configured(spark, LARGE_SCALE_CONFIG if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return ledgers.write_input_folder(
        tmp_path_factory.mktemp("awkward"), **ledgers.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return ledgers.write_input_folder(tmp_path_factory.mktemp("empty"))
