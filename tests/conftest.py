"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberline.session import build_session
from emberline.sources.folders import Folder
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler; its overhead outweighs the benefit on small inputs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        # Use a non-UTC time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a copy of the smallest sample dataset with edge-case rows added to every table."""
    folder = tmp_path_factory.mktemp("data")
    write_with_edge_cases(samples / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at_commit(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager]:
    """Return a context manager that injects and expects a failure between data write and commit."""
    original_publish = Folder.publish_text

    @contextmanager
    def inject_commit_failure(table_path: str) -> Iterator[None]:
        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(table_path) and folder.count("data"):
                raise OSError("simulated stop")
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
