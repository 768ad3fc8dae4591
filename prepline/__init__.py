"""prepline: tabular data preparation and data-quality jobs on Apache Spark.

The library ingests sets of uploaded files whose headers disagree, maps their
columns to a target template, standardises and compiles them into one table,
profiles and checks every column, applies cleaning steps with an audit trail,
computes the aggregates behind common charts and exports the result with its
metadata.  Everything is a DataFrame transformation, so Catalyst plans each
job and Spark runs it across the cluster.

Layout:
  prepline.functions  column expressions (missing tokens, numbers, dates, text,
                      header similarity)
  prepline.sources    table schemas, upload classification and staging
  prepline.operators  DataFrame -> DataFrame operators (profiling, quality
                      checks, header matching, compile, cleaning, charts)
  prepline.plans      end-to-end jobs taking (spark, data_dir)
  prepline.streaming  Structured Streaming variants of the main checks
"""

__version__ = "0.1.0"
