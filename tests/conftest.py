import pytest

from headroom.operators.joins import BROADCAST_SETTING
from headroom.plans.warehouse import Warehouse
from headroom.runtime import CHECKPOINT_SETTING, get_local_session
from headroom.sources import filesystem
from headroom.sources.tables import Table
from tests.odd_data import write_odd_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # The suite runs thousands of tiny queries, none long enough to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        # This time zone skips an hour for DST on 10 March 2024, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return write_odd_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next write to the named table fail after writing its data files but before committing."""
    original_record = Table.record
    tables_to_fail = set()

    def record_or_fail(table, commit):
        name = table.path.rsplit("/", 1)[-1]
        if name in tables_to_fail and commit.written:
            tables_to_fail.remove(name)
            raise InterruptedError(f"stopped while writing {name}")
        original_record(table, commit)

    monkeypatch.setattr(Table, "record", record_or_fail)
    return tables_to_fail.add


@pytest.fixture
def start_new_run():
    """Simulate a process restart by clearing the registry of files this process created."""
    return filesystem._claimed_names.clear


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, configure):
    if request.param == "salted":
        configure(BROADCAST_SETTING, "0")
    return request.param
