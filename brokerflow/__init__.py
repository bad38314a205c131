"""brokerflow: broker trading-flow analytics as Spark DataFrame jobs.

Raw daily broker reports (nested JSON) become a validated fact table of what
each broker bought and sold per ticker and day.  On top of that table the
package computes rollups over the last N trade dates, volume-weighted prices,
share of volume, market totals, leaderboards, drill-downs and pivots, plus
trading-calendar lookups, data-quality gates and restartable loads.

Layout:
  functions/  column expressions (parsing, weighted prices, display text)
  sources/    table readers, the partitioned table store, JSON export
  operators/  DataFrame -> DataFrame building blocks
  plans/      multi-step jobs (refresh, daily run, migration) and the
              per-query entry points in ``plans.jobs``
  streaming/  Structured Streaming loads and monitors
"""

__version__ = "0.1.0"
