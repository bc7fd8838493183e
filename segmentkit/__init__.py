"""segmentkit: recency, frequency and monetary segmentation of business accounts on Spark.

The library turns marketplace source tables (listings, agreements, payments, notifications,
calls and user logins) into per-listing feature extracts, scores every eligible listing by
quartile of recency, frequency and monetary value, names the scores, and publishes dated
snapshots. Every step is a lazy DataFrame plan so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the joins; nothing is collected to the driver.

Subpackages:

* ``sources``   - declared schemas, table readers, CSV and JDBC sources and sinks, history tables
* ``functions`` - Column builders: dates, scores and labels
* ``operators`` - reusable relational operators: keyed lookups, event counts, quantiles, profiling
* ``plans``     - the jobs: extracts, scoring, labelling, publishing, reports, profiling, models
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from segmentkit.config import RunConfig

__all__ = ["RunConfig"]
