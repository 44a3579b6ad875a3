import pytest
from pyspark.sql import SparkSession

from rollcall.operators.skew import HOT_KEY_THRESHOLD_SETTING
from rollcall.session import JOB_SETTINGS, session_settings
from rollcall.sources.folders import Folder
from rollcall.sources.stores import FolderStore
from tests.awkward import make_edge_case_tables
from tests.builders import write_data
from tests.rig import StreamingHarness

# Disable the optimizing JIT compiler: its overhead outweighs the gains for hundreds of tiny jobs.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a half-hour UTC offset and DST to catch time zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=JOB_SETTINGS)
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", TEST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def store(folder):
    return FolderStore(folder / "store")


@pytest.fixture
def rig(folder):
    return StreamingHarness(folder)


@pytest.fixture
def easily_hot(spark):
    """Treat keys with more than three rows as hot keys so that small tables exercise salting."""
    with session_settings(spark, {HOT_KEY_THRESHOLD_SETTING: "3"}):
        yield
