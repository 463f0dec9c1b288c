import itertools
import os
from functools import partial
from unittest import mock

import pytest

from matchlake.session import build_session
from matchlake.sources.tables import Table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, to simulate joins on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def given(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory. Omitted tables are empty."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("given"), **tables
    )


def _run_with_commit_failure(job, table: str, nth: int = 1, *, committed: bool) -> None:
    """Run a job and inject a failure at its nth commit to `table`: after the commit if `committed`, else before."""
    original_commit = Table._commit
    commit_counter = itertools.count(1)

    def failing_commit(self, *args):
        should_fail = self.path.endswith(f"/{table}") and next(commit_counter) == nth
        if committed or not should_fail:
            original_commit(self, *args)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Table, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        job()


@pytest.fixture
def stop_before_commit():
    return partial(_run_with_commit_failure, committed=False)


@pytest.fixture
def stop_after_commit():
    return partial(_run_with_commit_failure, committed=True)
