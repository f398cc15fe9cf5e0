import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stationcast.plans.trial import ScratchWorkspace
from stationcast.session import build_session
from stationcast.sources.versions import VersionStore
from tests.awkward_data import write_edge_case_tables
from tests.compare import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect any result."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def trial(spark) -> ScratchWorkspace:
    return ScratchWorkspace(spark)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written."""
    plans, original_write = [], DataFrame.write.fget

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a crash between writing files and committing them.

    The first `survive` commits to `location` succeed, and later ones fail.
    """

    @contextmanager
    def simulate_crash(location: str, survive: int = 0):
        original_publish = VersionStore.publish
        attempted_versions = []

        def publish_or_fail(store, version, manifest):
            if store.location == location:
                attempted_versions.append(version)
                if len(attempted_versions) > survive:
                    raise OSError("simulated crash")
            original_publish(store, version, manifest)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(VersionStore, "publish", publish_or_fail)
            yield

    return simulate_crash
