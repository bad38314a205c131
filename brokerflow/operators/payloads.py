"""From landed broker responses to validated fact rows.

Each landed payload carries one broker's crawl for one date; its body is the
raw JSON response.  Bodies are parsed once into Spark's VARIANT type, which
keeps JSON null apart from a missing key and numbers apart from text, so the
whole parse is built-in column expressions: no Python runs per row.

Body shape: ``response`` holds one object per side (buy side first, then
sell side), each with ``children`` that mix plain strings and objects; the
first object child of type ``DataTable`` holds ``props.data``, the list of
items with ``symbol`` and the five measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.functions.text import clean_symbol
from brokerflow.schemas import MEASURES, MONEY

SIDES = ("broker-akum-stalker", "broker-dist-stalker")
"""Response keys of the buy (accumulation) and sell (distribution) tables."""

ENVELOPE = ("payload_id", "broker_code", "broker_name", "crawl_date", "crawl_timestamp")

# A measure given as text must read as a number: optional sign, digits with
# an optional point and exponent, or NaN / Inf / Infinity, in any case, with
# optional outer white space.
NUMBER_TEXT = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"
NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _first_table(v: Column, side: str) -> Column:
    """The first object child of type DataTable on one side, or null."""
    children = F.try_variant_get(v, f'$.response["{side}"].children', "array<variant>")
    tables = F.filter(
        children, lambda c: _is_object(c) & (F.try_variant_get(c, "$.type", "string") == F.lit("DataTable"))
    )
    return F.get(tables, 0)


def _table_items(table: Column) -> Column:
    """Object items of a DataTable's props.data (non-objects skipped)."""
    items = F.try_variant_get(table, "$.props.data", "array<variant>")
    return F.filter(items, _is_object)


def _empty_items() -> Column:
    return F.expr("cast(array() as array<variant>)")


def parsed_bodies(payloads: DataFrame, *kept: str) -> DataFrame:
    """Envelope, the columns ``kept`` and the parsed body ``v`` (null when not valid JSON).

    The parser stops after the first value and passes over what follows.  So a
    body is parsed as the first item of a list that ends with the body's
    checksum: only where exactly these two items come out is it one JSON value.
    A repeated key is valid JSON and its last value counts; Spark's parser
    refuses it unless the session says otherwise.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    check = F.crc32(F.col("body").cast("binary"))
    listed = F.concat(F.lit("["), "body", F.lit(","), check.cast("string"), F.lit("]"))
    items = payloads.select(*ENVELOPE, *kept, check.alias("check"), F.try_parse_json(listed).alias("items"))
    item = lambda i, kind="variant": F.try_variant_get("items", f"$[{i}]", kind)
    whole = (item(1, "bigint") == F.col("check")) & item(2).isNull()
    return items.select(*ENVELOPE, *kept, F.when(whole, item(0)).alias("v"))


def body_status(payloads: DataFrame) -> DataFrame:
    """Per payload: whether the body is usable and its item counts."""
    v = F.col("v")
    buy = _first_table(v, SIDES[0])
    sell = _first_table(v, SIDES[1])
    has_response = _is_object(v) & _is_object(F.try_variant_get(v, "$.response", "variant"))
    status = (
        F.when(v.isNull(), "malformed")
        .when(~F.coalesce(has_response, F.lit(False)), "no_response")
        .when(buy.isNull() & sell.isNull(), "no_table")
        .otherwise("ok")
    )
    staged = parsed_bodies(payloads).select(
        "payload_id",
        "broker_code",
        "crawl_date",
        status.alias("body_status"),
        F.coalesce(F.size(_table_items(buy)), F.lit(0)).cast("bigint").alias("buy_items"),
        F.coalesce(F.size(_table_items(sell)), F.lit(0)).cast("bigint").alias("sell_items"),
    )
    ok = F.col("body_status") == "ok"
    return staged.select(
        "payload_id",
        "broker_code",
        "crawl_date",
        "body_status",
        F.when(ok, F.col("buy_items")).otherwise(F.lit(0).cast("bigint")).alias("buy_items"),
        F.when(ok, F.col("sell_items")).otherwise(F.lit(0).cast("bigint")).alias("sell_items"),
    )


def _measure(x: Column) -> tuple[Column, Column]:
    """(value, readable) of one measure variant; a missing key reads as 0."""
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    is_num = kind.rlike(NUMERIC_KINDS)
    is_text = (kind == "STRING") & text.rlike(NUMBER_TEXT)
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    from_text = F.when(F.lower(stripped).rlike(r"^[+-]?nan$"), F.lit(float("nan"))).otherwise(
        stripped.try_cast("double")
    )
    value = (
        F.when(x.isNull(), F.lit(0.0))
        .when(is_num, F.try_variant_get(x, "$", "double"))
        .when(is_text, from_text)
    )
    readable = x.isNull() | is_num | is_text
    return value, readable


def parse_trade_rows(payloads: DataFrame, *kept: str) -> DataFrame:
    """One row per listed item of every usable body, with the payload's columns ``kept`` at the end.

    ``position`` numbers the object items from 0 across the buy side then
    the sell side, counting items dropped for an unreadable measure.
    Repeated payloads and repeated items all stay.
    """
    v = F.col("v")
    buy = F.coalesce(_table_items(_first_table(v, SIDES[0])), _empty_items())
    sell = F.coalesce(_table_items(_first_table(v, SIDES[1])), _empty_items())
    # a body without an object response has no tables, so no items: no
    # separate filter, which would parse the body a second time
    items = parsed_bodies(payloads, *kept).select(*ENVELOPE, *kept, F.posexplode(F.concat(buy, sell)).alias("position", "item"))
    it = F.col("item")
    sym = F.try_variant_get(it, "$.symbol", "variant")
    symbol = (
        F.when(sym.isNull(), F.lit(""))
        .when(F.is_variant_null(sym), F.lit(None).cast("string"))
        .otherwise(clean_symbol(F.try_variant_get(sym, "$", "string")))
    )
    cols, readable = [], F.lit(True)
    for m in MEASURES:
        value, ok = _measure(F.try_variant_get(it, f"$.{m}", "variant"))
        cols.append(value.alias(m))
        readable = readable & ok
    return items.where(readable).select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        "broker_code",
        "broker_name",
        "crawl_date",
        "crawl_timestamp",
        symbol.alias("symbol"),
        *cols,
        *kept,
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def reject_reason(rows: DataFrame) -> Column:
    """The first loader rule a parsed row fails, or null when valid."""
    code, sym = F.col("broker_code"), F.col("symbol")
    bad_value = F.lit(False)
    for m in MEASURES:
        # NaN, infinite, or more than 11 integer digits after rounding
        bad_value = bad_value | F.col(m).try_cast(MONEY).isNull()
    return (
        F.when(_blank("broker_code") | _blank("symbol") | _blank("crawl_date"), "missing_field")
        .when(~code.rlike(r"^\p{L}{2,4}\z"), "bad_broker_code")
        .when(
            ~F.length(sym).between(1, 10) | ~(sym.rlike(r"^[\p{L}\p{N}]+\z") | sym.contains("-")),
            "bad_symbol",
        )
        .when((F.col("bval") < 0) | (F.col("sval") < 0), "negative_value")
        .when(bad_value, "bad_value")
    )


def validate_trades(parsed: DataFrame) -> DataFrame:
    """Parsed rows with ``reject_reason`` (null when the row is valid)."""
    return parsed.withColumn("reject_reason", reject_reason(parsed))


def conform_trades(validated: DataFrame) -> DataFrame:
    """Valid rows in the fact layout, one row per key within the batch.

    For a repeated key the row with the greatest crawl time, then payload
    id, then position wins.  The choice is an aggregate (``max_by``), so it
    combines map-side and a hot key never gathers in one task unreduced.
    """
    valid = validated.where(F.col("reject_reason").isNull())
    rows = valid.select(
        "broker_code",
        "symbol",
        F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd").alias("trade_date"),
        *[F.col(m).cast(MONEY).alias(m) for m in MEASURES],
        F.col("crawl_timestamp").try_cast("timestamp_ntz").alias("crawl_timestamp"),
        "payload_id",
        "position",
    )
    pick = F.max_by(
        F.struct(*MEASURES, "crawl_timestamp"), F.struct("crawl_timestamp", "payload_id", "position")
    )
    return rows.groupBy("broker_code", "symbol", "trade_date").agg(pick.alias("_w")).select(
        "broker_code", "symbol", "trade_date", *[F.col(f"_w.{m}").alias(m) for m in MEASURES],
        F.col("_w.crawl_timestamp").alias("crawl_timestamp"),
    )


def rejected_rows_report(validated: DataFrame) -> DataFrame:
    """Rejected rows and their payloads per crawl date and reason."""
    return (
        validated.where(F.col("reject_reason").isNotNull())
        .groupBy("crawl_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("payload_id").alias("payloads"))
    )


def distinct_symbols(parsed: DataFrame) -> DataFrame:
    """Symbols seen per crawl date that feed the symbol dimension."""
    return (
        parsed.where(F.length("symbol").between(1, 10))
        .select("crawl_date", "symbol")
        .distinct()
    )
