import pytest


@pytest.fixture
def table(spark):
    """A DataFrame from rows that the test makes up."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
