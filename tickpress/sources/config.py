"""Readers for manually maintained configuration files: company dictionaries, ticker list and feed list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import files, schemas
from tickpress.sources.tables import read_table


def read_dictionary(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read `company_patterns`, `company_aliases`, `sentiment_lexicon` or `load_marks`.

    `location` is a table, or a YAML or JSON file that maps the table's first column to its second.
    """
    columns = schemas.TABLES[table_name]
    if not location.endswith((".yaml", ".yml", ".json")):
        return read_table(spark, location, columns)
    entries = _read_yaml(spark, location, dict)
    raw_df = spark.createDataFrame(
        list(entries.items()), schemas.to_ddl(dict.fromkeys(columns, "string"))
    )
    return raw_df.select(
        *(F.col(column).cast(data_type) for column, data_type in columns.items())
    )


def read_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML list of the tickers to load into a `company` column."""
    return spark.createDataFrame(
        [(ticker,) for ticker in _read_yaml(spark, path, list)], "company string"
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed list (a text file of `url channel_code` lines) as `line_no` and `line_text` columns."""
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n"))
    )
    return lines_df.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("line_text"),
    )


def _read_yaml(spark: SparkSession, path: str, expected_type: type):
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading YAML needs PyYAML; install it or pass a table instead."
        ) from error
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # BaseLoader parses every scalar as a string, so tickers such as NO or 0700 are not coerced to booleans or numbers.
    content = yaml.load(files.read_text(spark, path), Loader=yaml.BaseLoader)
    if not isinstance(content, expected_type):
        raise ValueError(
            f"{path} must hold a YAML {'mapping' if expected_type is dict else 'list'}"
        )
    return content
