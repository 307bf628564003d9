"""Shared fixtures: a single Spark session and the sample, edge-case and empty datasets."""

import os
from contextlib import ExitStack
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallymill.session import build_session, temporary_settings
from tests.awkward import generate_edge_case_tables

pytest.register_assert_rewrite("tests.support")


class MaterializedStep(NamedTuple):
    folder: str
    rows: DataFrame
    plan: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST to expose code that assumes UTC."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated sample tables, which have a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def _write_tables(
    output_dir: Path, sample_dir: str, tables: dict[str, list[dict]]
) -> str:
    for name, records in tables.items():
        schema = pq.ParquetDataset(
            f"{sample_dir}/{name}.parquet"
        ).schema.remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory of small edge-case tables."""
    return _write_tables(
        tmp_path_factory.mktemp("awkward"), sample_dir, generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    """Return a directory of empty tables with the same schemas as the edge-case tables."""
    tables = {name: [] for name in generate_edge_case_tables()}
    return _write_tables(tmp_path_factory.mktemp("empty"), sample_dir, tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark SQL setting for the current test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def like_a_cluster(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stored_steps(monkeypatch) -> list[MaterializedStep]:
    """Record each DataFrame written to Parquet, since the final query plan omits these steps."""
    steps = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        steps.append(MaterializedStep(path.rpartition("/")[2], writer._df, plan))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return steps
