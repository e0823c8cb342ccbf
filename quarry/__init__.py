"""quarry: cleaning, profiling and reporting operators for tabular data on Spark.

The package is organised by what a piece of code works on:

* ``quarry.functions``  column expressions (percentages, digit text, address parts)
* ``quarry.operators``  DataFrame -> DataFrame operators (duplicates, gap filling,
  running totals, quantiles, outliers, profiles, correlations)
* ``quarry.sources``    reading tables and CSV files, versioned writes, staging tables, views
* ``quarry.plans``      the reports and cleaning pipelines built from the operators
* ``quarry.streaming``  the same reports kept current while input files arrive

Every operator is a plain function over DataFrames, written with built-in Spark
expressions so that Catalyst can prune, push down and code-generate it.
"""

__version__ = "0.1.0"
