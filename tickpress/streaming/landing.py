"""Streaming jobs that write polled ticks to the landing folder as CSV files, and that consume those files."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickpress.operators.landing import (
    parse_landing_lines,
    filter_online_files,
    build_tick_payloads,
)
from tickpress.operators.quotes import TICK_CLOCK_SHIFT, ensure_tick_time
from tickpress.operators.shaping import repartition_if_small
from tickpress.plans import loaders
from tickpress.plans.landing import ingest
from tickpress.session import cached
from tickpress.sinks.tables import FolderTable
from tickpress.sources.messages import MessageSink
from tickpress.streaming.running import Run


def start_online_loader(
    polls_df: DataFrame,
    tickers_df: DataFrame | None,
    state_path: str,
    landing_path: str,
    run: Run,
    clock_shift: dt.timedelta | None = TICK_CLOCK_SHIFT,
    log: str | None = None,
) -> StreamingQuery:
    """Write each poll's new ticks to `landing_path` and advance the watermarks in `state_path`.

    Polls must arrive complete and in order. Each `company` in `tickers_df` gets an initial watermark, so one
    that is never polled is reported as never loaded. The checkpoint tracks which polls were read, and the
    watermarks make replays idempotent. If `log` is set, each completed micro-batch's ticks are appended to
    that table along with their source poll, which the CSV files do not record.
    """
    if tickers_df is not None:
        loaders.add_initial_watermarks(tickers_df, state_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(ensure_tick_time(batch_df, clock_shift)) as quotes_df:
            loaded_df = loaders.load_increment(
                quotes_df, state_path, landing_path, clock_shift
            )
        if log:
            FolderTable(batch_df.sparkSession, log).append(loaded_df)

    return run.start_batches(polls_df, process_batch)


def start_tick_publisher(
    landing_files_df: DataFrame, sink: MessageSink, run: Run
) -> StreamingQuery:
    """Publish the valid lines of each new online file to `sink`. Landing ingestion reports the invalid ones."""
    messages_df = build_tick_payloads(
        parse_landing_lines(filter_online_files(landing_files_df))
    )
    return run.start(landing_files_df.sparkSession, sink.write_stream(messages_df))


def start_landing_ingestion(
    landing_files_df: DataFrame, history_path: str, quarantine_path: str, run: Run
) -> StreamingQuery:
    """Append each new file's ticks to `history_path` and its invalid lines to `quarantine_path`, exactly once.

    The checkpoint tracks which files this stream has read. The history table's ledger filters out files already
    loaded by an earlier attempt at the micro-batch, another stream or a batch job.
    """
    return run.start_batches(
        landing_files_df,
        lambda batch_df, _: ingest(
            repartition_if_small(batch_df), history_path, quarantine_path
        ),
    )
