"""Shared pytest fixtures for Spark sessions, books and stores."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lossdev import Book, Settings, Store, build_session
from lossdev.operators.skew import TASK_ROWS_CONF_KEY
from lossdev.settings import DEFAULTS
from tests.builders import write_tables
from tests.odd_book import make_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans: auto-broadcast off and a skew threshold of 20 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_CONF_KEY, "20")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def odd_book(spark: SparkSession, odd_folder: str) -> Book:
    return Book.open(spark, odd_folder)


@pytest.fixture(scope="session")
def make_book(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Book]:
    """Return a factory that builds a Book from rows keyed by table name. Omitted tables are empty."""

    def build_book(settings: Settings = DEFAULTS, **tables: list[dict]) -> Book:
        return Book.open(
            spark, write_tables(tmp_path_factory.mktemp("book"), tables), settings
        )

    return build_book


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
