"""Declared schemas and column types of the stored tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)
"""Per-row money and price columns."""
TOTAL = T.DecimalType(18, 4)
"""Rollup sums."""
GRAND = T.DecimalType(28, 4)
"""Sums of rollup sums (market stats, pivot totals)."""
PCT = T.DecimalType(8, 4)
"""Share of volume in percent."""

MEASURES = ("netval", "bval", "sval", "bavg", "savg")
FACT_KEY = ("broker_code", "symbol", "trade_date")

TRADE_FACTS = T.StructType(
    [
        T.StructField("broker_code", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *[T.StructField(m, MONEY) for m in MEASURES],
        T.StructField("crawl_timestamp", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LEGACY_TRADES = T.StructType(
    [
        T.StructField("broker_code", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *[T.StructField(m, MONEY) for m in MEASURES],
        T.StructField("crawl_timestamp", T.TimestampNTZType()),
    ]
)

# The landing envelope of one broker crawl: everything is text except the ids
# and the landing clock, and the body is the raw JSON response.
BROKER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("broker_code", T.StringType()),
        T.StructField("broker_name", T.StringType()),
        T.StructField("crawl_date", T.StringType()),
        T.StructField("crawl_timestamp", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("successful_brokers", T.LongType()),
        T.StructField("failed_brokers", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

SYMBOL_MASTER = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

BROKER_ROSTER = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

MARKET_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("name", T.StringType()),
    ]
)

PIVOT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("period", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("broker_codes", T.StringType()),
        T.StructField("symbols", T.StringType()),
    ]
)

TABLES = {
    "trade_facts": TRADE_FACTS,
    "legacy_trades": LEGACY_TRADES,
    "broker_payloads": BROKER_PAYLOADS,
    "run_events": RUN_EVENTS,
    "symbol_master": SYMBOL_MASTER,
    "broker_roster": BROKER_ROSTER,
    "market_holidays": MARKET_HOLIDAYS,
    "pivot_requests": PIVOT_REQUESTS,
}
