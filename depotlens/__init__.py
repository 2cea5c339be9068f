"""depotlens: delivery-sales reporting and sensor time-series analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions built from
built-in Spark expressions:

* ``sources``   - declared schemas, table loaders, CSV readers and writers,
  report publishing (bundles, HTML digests), JDBC reads.
* ``functions`` - scalar column expressions (size codes, names, calendar
  parts, exact half-even ratios, null-propagating sums, gauge bands).
* ``operators`` - relational building blocks (market-vehicle rules, the
  standard measure set, running totals, shares, pivots, totals rows,
  paging, long form).
* ``plans``     - the analyses: the sales fact and its reports, the sales
  dashboard datasets, and the temperature-logger analysis, plus the jobs
  that run and publish them.
* ``streaming`` - incremental versions of the daily totals and daily
  sensor means on Structured Streaming.
"""

__version__ = "0.1.0"
