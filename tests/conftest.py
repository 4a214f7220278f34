import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA = Path(os.environ["TEST_DATA_DIR"])
TABLES = ["order_docs", "customer_docs", "product_docs", "raw_docs", "run_log_lines", "source_collections", "export_files"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="docplane-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("docplane-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return str(DATA / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(DATA / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="docplane-case-")
