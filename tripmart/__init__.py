"""tripmart: DataFrame operators and pipelines for taxi-trip feeds on Apache Spark.

The library loads monthly trip files, conforms their differing schemas, derives keys, removes
duplicates, maintains partitioned tables incrementally, checks data quality and builds a star
schema with monthly revenue and daily trip reports.  Everything is expressed with Spark's
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
