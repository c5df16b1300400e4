import pytest

from tests.llm.inputs import read_rows


@pytest.fixture(scope="session")
def documents(spark, sample):
    """Return the sample corpus as ``(doc_id, text, source)`` tuples."""
    return read_rows(sample.folder, "documents")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
