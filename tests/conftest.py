import os
from pathlib import Path

import pytest

from gridmill.schemas import INPUT_SCHEMAS
from gridmill.session import build_session
from tests.builders.awkward import write_edge_case_corpus
from tests.builders.tables import write_corpus
from tests.expected.corpus import Corpus


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("gridmill-tests", "local[4]", spark_conf)


@pytest.fixture(scope="session")
def sample():
    """A corpus of realistic reports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """A synthetic corpus of edge cases."""
    return Corpus(write_edge_case_corpus(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A corpus whose tables have no rows."""
    return Corpus(write_corpus(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def corpus(sample, awkward, tmp_path_factory):
    """The union of the realistic reports and the edge cases."""
    tables = {name: sample.table(name) + awkward.table(name) for name in INPUT_SCHEMAS}
    return Corpus(write_corpus(tmp_path_factory.mktemp("corpus"), **tables))
