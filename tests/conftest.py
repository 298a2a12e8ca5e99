import pytest

from armazem.operators.salting import SAMPLE_SETTING
from armazem.operators.slicing import SLICE_ROWS_SETTING
from armazem.schemas import TABLE_SCHEMAS
from armazem.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.extreme_data import generate_extreme_tables
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("armazem-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small data: disable broadcast joins and trigger key salting and slicing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            SAMPLE_SETTING: "0.5",
            SLICE_ROWS_SETTING: "4",
        }
    )


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write each edge-case table as two files so that duplicates and ties span partitions."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = generate_edge_case_tables(seed=7)
    write_tables(data_dir, **{name: rows[::2] for name, rows in tables.items()})
    return write_tables(data_dir, **{name: rows[1::2] for name, rows in tables.items()})


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("no-rows"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_tables(seed=3)
    )
