"""shelfshare: sales and market-share reporting on Spark.

The library turns a manufacturer's delivered sales lines, a marketplace's
daily category snapshots and a few small rule tables into monthly and
year-to-date share reports, and publishes them in one repeatable refresh.
Everything is expressed with DataFrame operations so that Catalyst plans the
scans, shuffles and joins.
"""

from shelfshare.config import PUBLISHED, ReportConfig

__all__ = ["PUBLISHED", "ReportConfig"]
