"""meterline: a Spark-native pipeline for metered taxi trip records.

It ingests raw trip feeds and landed CSV files, conforms and de-duplicates
them, builds a star schema (zone and vendor dimensions around a trip fact that
can be loaded incrementally), produces fare and revenue reports, checks data
quality and freshness, and maintains running device-activity totals.

Everything is expressed with DataFrames so that Catalyst plans the work and
the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
