"""tillbook: weekly sales analytics for a chain of shops, on Spark DataFrames.

From stock movements, the stock catalog and daily Z-reports it computes, for
every outlet at once and as of any date, reported against expected revenue,
the average receipt against its long-run baseline, customer counts, the leading
products by revenue and by weight, and each weekday's takings against the week
before and its normal range. Results are DataFrames; the weekly job publishes
one ready-to-send message per outlet to an outbox table.
"""

from tillbook.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
