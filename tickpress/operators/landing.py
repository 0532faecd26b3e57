"""Ingestion of the loaders' CSV files into typed ticks, tick messages, a file ledger and the merged history.

Each input row is one file, with `file_path`, `file_text` and, if it can differ from the folder name, `company`.
Every file has its own header, so columns are resolved by name. Spark's CSV reader would resolve them by
position and cannot report line numbers for rejected lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.numbers import decimal_number, whole_number
from tickpress.functions.times import clock_time
from tickpress.operators.shaping import with_pushdown_barrier

TICK_KEY = ["company", "tick_time"]
LINE_KEY = ["file_path", "line_no"]

_ACCEPTED_PATH_PATTERN = r"^(?:history|online)/[^/]+/[^/]+\.csv\z"
_PARSERS = {"double": decimal_number, "bigint": whole_number}


def filter_online_files(landing_files: DataFrame) -> DataFrame:
    """Keep the online loader's files, whose ticks are new to the streaming jobs."""
    return landing_files.filter(F.col("file_path").startswith("online/"))


def parse_landing_lines(landing_files: DataFrame) -> DataFrame:
    """Split accepted files into data lines, with the raw text of each known column in `cells`.

    `problem` is null for a valid line, otherwise `wrong_cell_count` or `unreadable_time`.
    """
    accepted_files = landing_files.filter(
        F.col("file_path").rlike(_ACCEPTED_PATH_PATTERN)
    )
    normalized_files = accepted_files.withColumn(
        "file_text", F.replace("file_text", F.lit("\r\n"), F.lit("\n"))
    )
    header = F.split(F.substring_index("file_text", "\n", 1), ",")
    column_positions = (
        F.array_position(header, name).cast("int").alias(column)
        for column, name in schemas.CSV_HEADER.items()
    )
    folder_name = F.split_part("file_path", F.lit("/"), F.lit(2)).alias("company")
    company = F.col("company") if "company" in landing_files.columns else folder_name
    with_metadata = with_pushdown_barrier(
        normalized_files,
        "file",
        F.struct(company, F.array_size(header).alias("width"), *column_positions),
    )
    lines = with_metadata.select(
        "file_path",
        "file",
        F.posexplode(F.split("file_text", "\n")).alias("place", "line"),
    )
    lines = lines.filter((F.col("place") > 0) & (F.col("line") != ""))
    lines = with_pushdown_barrier(lines, "values", F.split("line", ","))

    def get_cell(column: str) -> Column:
        return F.get("values", F.col("file")[column] - 1)

    has_wrong_cell_count = F.array_size("values") != F.col("file.width")
    return with_pushdown_barrier(
        lines, "tick_time", clock_time(get_cell("tick_time"))
    ).select(
        "file_path",
        (F.col("place") + 1).alias("line_no"),
        "file.company",
        "line",
        "tick_time",
        F.struct(
            *(get_cell(column).alias(column) for column in schemas.CSV_HEADER)
        ).alias("cells"),
        F.when(has_wrong_cell_count, "wrong_cell_count")
        .when(F.isnull("tick_time"), "unreadable_time")
        .alias("problem"),
    )


def parse_landed_ticks(lines: DataFrame) -> DataFrame:
    """Convert valid lines to typed ticks, keeping the source file and line number."""
    return lines.filter(F.isnull("problem")).select(
        "file_path",
        "line_no",
        "company",
        F.col("tick_time").cast("date").alias("trade_date"),
        "tick_time",
        *(
            _PARSERS[data_type](F.col("cells")[column]).alias(column)
            for column, data_type in schemas.MEASURES.items()
        ),
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number and rejection reason."""
    return lines.filter(F.isnotnull("problem")).select(
        "file_path", "line_no", "line", "problem"
    )


def build_tick_payloads(lines: DataFrame) -> DataFrame:
    """Serialize valid lines as JSON tick messages. Values are encoded as strings and empty ones are omitted."""
    values = {
        column: F.nullif(F.col("cells")[column], F.lit(""))
        for column in schemas.CSV_HEADER
    }
    values["company_name"] = F.col("company")
    message = F.struct(
        *(
            values[column].alias(field)
            for field, column in schemas.MESSAGE_FIELDS.items()
        )
    )
    return lines.filter(F.isnull("problem")).select(
        "file_path",
        "line_no",
        F.col("company").alias("company_name"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("payload"),
    )


def build_file_ledger(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one row per file with its load status, valid and rejected line counts, and tick time range."""
    is_valid = F.isnull("problem")
    file_stats = lines.groupBy("file_path").agg(
        F.count_if(is_valid).alias("good_lines"),
        F.count_if(~is_valid).alias("bad_lines"),
        F.min(F.when(is_valid, F.col("tick_time"))).alias("first_time"),
        F.max(F.when(is_valid, F.col("tick_time"))).alias("last_time"),
    )
    status = (
        F.when(~F.col("file_path").rlike(_ACCEPTED_PATH_PATTERN), "ignored")
        .when(F.col("good_lines") + F.col("bad_lines") == 0, "empty")
        .when(F.col("bad_lines") == 0, "loaded")
        .when(F.col("good_lines") == 0, "rejected")
        .otherwise("partial")
    )
    ledger = (
        landing_files.select("file_path")
        .join(file_stats, "file_path", "left")
        .fillna(0)
    )
    return ledger.select(
        "file_path",
        status.alias("status"),
        "good_lines",
        "bad_lines",
        "first_time",
        "last_time",
    )


def deduplicate_landed_ticks(landed_ticks: DataFrame) -> DataFrame:
    """Deduplicate by company and tick time, keeping the last line of the latest file so corrections take precedence."""
    recency = F.struct(F.substring_index("file_path", "/", -1), "file_path", "line_no")
    grouped_ticks = landed_ticks.groupBy("company", "trade_date", "tick_time")
    return grouped_ticks.agg(
        F.max_by(F.struct(*schemas.MEASURES, *LINE_KEY), recency).alias("line")
    ).select("company", "trade_date", "tick_time", "line.*")


def select_history_columns(ticks: DataFrame) -> DataFrame:
    """Select the history schema: tick columns plus source file and line number, null for ticks not from a file."""
    if "file_path" not in ticks.columns:
        ticks = ticks.withColumns(
            {
                "file_path": F.lit(None).cast("string"),
                "line_no": F.lit(None).cast("int"),
            }
        )
    return ticks.select(*schemas.TICKS, *LINE_KEY)


def upsert_ticks(
    history: DataFrame, updates: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Upsert `updates` into the history, replacing all existing rows with the same company and tick time.

    `replacing` is an optional DataFrame with the same keys as `updates` that is cheaper to read for the anti join.
    """
    unchanged = history.join(
        updates if replacing is None else replacing, TICK_KEY, "left_anti"
    )
    return select_history_columns(unchanged).unionByName(
        select_history_columns(updates)
    )


def add_merge_outcomes(history: DataFrame, original: DataFrame) -> DataFrame:
    """Label each tick in a merged history with its `outcome` relative to `original`: `kept`, `updated` or `inserted`."""
    has_source_file = F.isnotnull("file_path")
    existing_keys = original.select(
        *TICK_KEY, F.lit("updated").alias("outcome")
    ).distinct()
    upserted = (
        history.filter(has_source_file)
        .join(existing_keys, TICK_KEY, "left")
        .fillna({"outcome": "inserted"})
    )
    unchanged = history.filter(~has_source_file).withColumn("outcome", F.lit("kept"))
    return unchanged.unionByName(upserted).select(*schemas.TICKS, "outcome")
