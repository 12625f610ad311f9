import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from dewline import tuning
from dewline.sources.store import Store
from tests import odd_fleet, samples

# Test inputs are too small to benefit from the optimizing JIT compiler.
SHORT_LIVED_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to catch time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_LIVED_JVM)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """Create a session that forces small inputs through the large-table and hot-key code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(tuning.GROUP_ROWS, "4")
    session.conf.set(tuning.SLICE_SECONDS, "1200")
    return session


@pytest.fixture(scope="session")
def sample_fleet():
    """Return a function that maps a scale factor to its sample extract directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale="sf0.001": os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_fleet")
    odd_fleet.write(folder)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with device A registered at a site and device B registered without one."""
    test_store = Store(spark, str(tmp_path / "store"))
    test_store.devices.put(samples.devices(spark))
    return test_store


@pytest.fixture(scope="session")
def side_by_side(request):
    """Return a helper that calls ``run_case(name)`` concurrently for a test's selected cases.

    Small queries are dominated by single-threaded planning. The helper returns a future per name.
    """

    def run_cases(test_func, run_case):
        cases = [item for item in request.session.items if item.function is test_func]
        names = [case.callspec.params["name"] for case in cases]
        with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
            return {name: pool.submit(run_case, name) for name in names}

    return run_cases
