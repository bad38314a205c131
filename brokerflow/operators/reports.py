"""Result shaping: dashboard JSON documents and display text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.functions.text import cell_class, cell_text, percent_text, plain_number, signed_number

FIRST_PAGE = 20


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _day(c: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def result_documents(summary: DataFrame, drilldown: DataFrame) -> DataFrame:
    """One JSON document per roster broker and period.

    The document holds the broker's summary (camelCase keys, decimals as
    numbers, null measures as 0, ISO dates or null) and its first drill-down
    page in position order.  Trades are gathered per (broker, period) and the
    page is capped at 20 rows, so no document grows with the data.
    """
    trade = F.struct(
        F.col("position"),
        F.col("symbol"),
        *[_num(m).alias(m) for m in ("netval", "bval", "sval", "bavg", "savg")],
    )
    pages = (
        drilldown.where(F.col("position") <= FIRST_PAGE)
        .groupBy("broker_code", "period")
        .agg(F.sort_array(F.collect_list(trade)).alias("_t"))
    )
    trades = F.transform(
        F.coalesce(F.col("_t"), F.array()),
        lambda t: F.struct(
            t["symbol"].alias("symbol"),
            *[t[m].alias(m) for m in ("netval", "bval", "sval", "bavg", "savg")],
        ),
    )
    doc = F.struct(
        F.col("broker_code").alias("brokerCode"),
        F.col("broker_name").alias("brokerName"),
        F.col("period").alias("period"),
        _day("period_start").alias("periodStart"),
        _day("period_end").alias("periodEnd"),
        _num("total_netval").alias("totalNetval"),
        _num("total_bval").alias("totalBval"),
        _num("total_sval").alias("totalSval"),
        _num("weighted_bavg").alias("weightedBavg"),
        _num("weighted_savg").alias("weightedSavg"),
        F.coalesce(F.col("trade_count"), F.lit(0)).cast("bigint").alias("tradeCount"),
        trades.alias("trades"),
    )
    return summary.join(pages, ["broker_code", "period"], "left").select(
        "broker_code", "period", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc")
    )


def report_columns(pairs_with_share: DataFrame) -> DataFrame:
    """Display text of pair rollup rows."""
    net = F.col("netval_sum")
    return pairs_with_share.select(
        "period",
        "broker_code",
        "symbol",
        signed_number(net).alias("net_text"),
        plain_number(F.col("bval_sum")).alias("bval_text"),
        plain_number(F.col("weighted_bavg")).alias("bavg_text"),
        percent_text(F.col("pct_of_symbol_volume")).alias("pct_text"),
        cell_text(net).alias("cell_text"),
        cell_class(net).alias("cell_class"),
    )
