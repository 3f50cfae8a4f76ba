import tempfile

import pytest

from chatterlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chatterlens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatterlens-tests-"))
    yield session
    session.stop()
