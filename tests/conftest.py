import os
import sys

import pytest
from pyspark.sql import SparkSession

from tests.support import LOOKUP_TABLES, table
from tickpress.operators.market_news import NewsRules
from tickpress.operators.mentions import CompanyMatcher
from tickpress.operators.sentiment import Lexicon

IS_LINUX = sys.platform == "linux"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession, deliberately not in UTC because results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickpress-tests")
        .config("spark.driver.memory", "6g")
        # Without its native library, Hadoop spawns a process per local file; vfork reduces that overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-Djdk.lang.Process.launchMechanism=VFORK" if IS_LINUX else "",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        # Some tests aggregate stage metrics. Above this limit, Spark evicts skipped stages immediately.
        .config("spark.ui.retainedStages", "1000000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rules(spark) -> NewsRules:
    """Reads articles by the small dictionaries of `tests.support`."""
    patterns, aliases, lexicon = (
        table(spark, name, rows) for name, rows in LOOKUP_TABLES.items()
    )
    return NewsRules(CompanyMatcher(patterns), Lexicon(lexicon).score_words, aliases)
