from __future__ import annotations

import pytest

from candor.plans.inputs import Inputs
from candor.session import build_session
from candor.storage import Folder
from tests.datasets import EDGE_CASE_TABLES, require_env_folder, write_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
    }
    session = build_session("candor-tests", local_cores=3, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(require_env_folder("TEST_DATA_DIR") / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset large enough to exceed the vocabulary size limit and train meaningful classifiers."""
    return str(require_env_folder("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with all tables empty, except for one saved model required for scoring."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {"saved_models": EDGE_CASE_TABLES["saved_models"][:1]},
    )


@pytest.fixture(scope="session")
def lexicon(spark, awkward_dir):
    return Inputs(spark, awkward_dir).lexicon


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "work area"))
