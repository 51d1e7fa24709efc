"""Spark-native analytics over meteorite-landing catalog exports.

The package turns raw CSV export lines into typed landing records and answers
questions about them (counts, means, shares, peaks, data quality, the merged
current catalog) as ordinary Spark DataFrames. Every result is a declarative
plan that Catalyst optimises; text reports are an optional last step.

Layout:
    functions/  column expressions (CSV field splitting, number parsing, text)
    sources/    readers for line tables, CSV folders and saved reports
    operators/  reusable DataFrame operators (filters, top-k, shares, quantiles)
    plans/      the questions and audits, DataFrame in, DataFrame out
    sinks/      report rendering and writers
    streaming/  Structured Streaming versions of the ingest and running counts
    jobs        one callable per job, taking (spark, table_dir)
"""

__version__ = "0.1.0"
