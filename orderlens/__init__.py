"""orderlens: Spark analytics for a loyalty restaurant and a delivery kitchen.

The library reads raw purchase, loyalty, order, courier and recipe tables,
cleans their text fields, and answers reporting questions about them as plain
DataFrame-to-DataFrame functions built from Spark's own expressions.

Layout:

* ``orderlens.sources``   - declared schemas, strict table reading, catalog writes
* ``orderlens.functions`` - column expressions shared by the reports (sentinel
  nulls, unit suffixes, id lists, exact rounding, time fields)
* ``orderlens.operators`` - the reports themselves, one function per report
* ``orderlens.plans``     - jobs that run many reports and write them as tables
* ``orderlens.streaming`` - incremental cleaning and continuously updated counts
"""

__version__ = "0.1.0"
