"""Test data builders and assertion helpers."""

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable
from typing import NoReturn

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickpress import schemas

# Fictional companies. Two tickers share an alias, one ticker has no pattern, and one pattern has no ticker.
LOOKUP_TABLES = {
    "company_patterns": [
        ("ALPHA", "Alpha"),
        ("BETA", "Beta|Bee ?Corp"),
        ("GAMMA", "Gamma"),
    ],
    "company_aliases": [("A", "ALPHA"), ("B", "BETA"), ("B2", "BETA"), ("D", "DELTA")],
    "sentiment_lexicon": [("good", 0.5), ("bad", -0.5), ("great", 1.0), ("flat", 0.0)],
}

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> dt.datetime:
    """Parse an ISO timestamp. The date defaults to 2024-01-09 if only a time is given."""
    return dt.datetime.fromisoformat(text if "-" in text else f"2024-01-09 {text}")


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(day_number)


def tick(
    time: str | None, price: float | None = 1.0, company: str | None = "A", **other
) -> dict:
    tick_time = time and at(time)
    measures = {
        **dict.fromkeys(schemas.PRICES, price),
        "volume": 1,
        "dividends": 0.0,
        "stock_splits": 0.0,
    }
    return {
        "company": company,
        "trade_date": tick_time and tick_time.date(),
        "tick_time": tick_time,
        **measures,
        **other,
    }


def item(description: str | None, link: str | None = "link", **other) -> dict:
    defaults = {
        "title": "title",
        "pub_date": None,
        "channel_code": "wire",
        "feed_day": day(9),
        "fetched_at": at("12:00"),
    }
    return {"link": link, "description": description, **defaults, **other}


def make_quote(
    polled_at: str, bar_time: str, close: float | None = 1.0, company: str = "A"
) -> dict:
    """Build a provider quote row. A time-only `bar_time` is interpreted as local time at UTC-05:00."""
    zoned_time = (
        bar_time if len(bar_time) > len("00:00:00") else f"{at(bar_time)}-05:00"
    )
    return {
        "company": company,
        "polled_at": at(polled_at),
        "bar_time": zoned_time,
        "close_price": close,
    }


def payload(time: str, company: str | None = "A", **fields) -> bytes:
    return json.dumps(
        {"company_name": company, "time": str(at(time)), **fields}
    ).encode()


def make_csv_line(time: str, price: float | str = 1) -> str:
    return f"{at(time)},{price},{price},{price},{price},1,0,0"


def make_landing_file(
    path: str, *lines: str, header: str = ",".join(schemas.CSV_HEADER.values())
) -> dict:
    return {"file_path": path, "file_text": "\n".join([header, *lines]) + "\n"}


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or dicts. Omitted columns are null."""
    columns = schemas.TABLES[table_name]
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with the named table's schema. Accepts the same rows as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.to_ddl(schemas.TABLES[table_name])
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema. Uses Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a mapping from input to result."""
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def fail(*args, **kwargs) -> NoReturn:
    """Raise an error. Patch this over a job step to simulate a failure."""
    raise RuntimeError("breakdown")


def count_processed_values(
    spark: SparkSession, monkeypatch, module, function_name: str
) -> Accumulator:
    """Patch a column function in `module` and return an accumulator that counts the values it processes."""
    counter = spark.sparkContext.accumulator(0)
    original_fn = getattr(module, function_name)

    @F.udf("string")
    def counting_udf(text):
        counter.add(1)
        return text

    monkeypatch.setattr(
        module, function_name, lambda text: original_fn(counting_udf(text))
    )
    return counter


def write_dataset(data_dir, **tables: Iterable[dict | tuple]) -> str:
    """Write every known table to `data_dir` as Parquet. Tables not passed in are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted so that floating-point error does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = (row.values() for row in result.to_pylist())

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            (i, round(value, 7))
            for i, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        if len(found) != len(wanted) or not all(map(_values_match, found, wanted)):
            assert found == wanted, f"{found} instead of {wanted}"
    assert len(actual) == len(expected)


def get_data_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of each data file under `directory`, keyed by relative path."""
    paths = [*directory.rglob("part-*"), *directory.rglob("*.csv")]
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
