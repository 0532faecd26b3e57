"""Schemas of the input tables.

Timestamps are timezone-naive, so results do not depend on the session or system time zone. Tick
timestamps use the *tick clock*: exchange local time plus six hours.
"""

PRICES = ("open_price", "high_price", "low_price", "close_price")
MEASURES = {
    **dict.fromkeys(PRICES, "double"),
    "volume": "bigint",
    "dividends": "double",
    "stock_splits": "double",
}

TICK_PRICES = {
    "company": "string",
    "trade_date": "date",
    "tick_time": "timestamp_ntz",
    **dict.fromkeys(PRICES, "double"),
}
TICKS = {**TICK_PRICES, **MEASURES}

# Deduplication key: feed items that match on all of these columns are the same article.
ARTICLES = {
    "title": "string",
    "link": "string",
    "description": "string",
    "pub_date": "string",
    "channel_code": "string",
    "feed_day": "date",
}

TABLES = {
    "tick_history": TICKS,
    "tick_messages": {
        "msg_offset": "bigint",
        "broker_time": "timestamp_ntz",
        "payload": "binary",
    },
    "tick_files": {"file_path": "string", "file_text": "string"},
    "quote_polls": {
        "company": "string",
        "polled_at": "timestamp_ntz",
        "bar_time": "string",
        **MEASURES,
    },
    "load_marks": {"company": "string", "last_time": "string"},
    "rss_items": {**ARTICLES, "fetched_at": "timestamp_ntz"},
    "blog_items": {**ARTICLES, "fetched_at": "timestamp_ntz"},
    "tone_labels": {"link": "string", "tone": "int"},
    "company_aliases": {"ticker": "string", "company_alias": "string"},
    "company_patterns": {"company_alias": "string", "name_pattern": "string"},
    "feed_lines": {"line_no": "bigint", "line_text": "string"},
    "sentiment_lexicon": {"word": "string", "polarity": "double"},
    "word_intensities": {"word": "string", "factor": "double"},
    "emoticon_polarities": {"emoticon": "string", "polarity": "double"},
}

# Maps each tick column to its header in landing CSV files.
CSV_HEADER = {
    "tick_time": "Time",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}

# Maps JSON tick message fields, in wire order, to tick columns.
MESSAGE_FIELDS = {
    "volume": "volume",
    "high": "high_price",
    "low": "low_price",
    "dividends": "dividends",
    "stock_splits": "stock_splits",
    "company_name": "company_name",
    "time": "tick_time",
    "close": "close_price",
    "open": "open_price",
}

# Column names used by price providers and feed collectors; readers accept them as aliases of the canonical names.
COLUMN_ALIASES = {
    **CSV_HEADER,
    "trade_date": "Date",
    "pub_date": "pubDate",
    "feed_day": "day",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
