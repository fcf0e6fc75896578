"""tallyspark: portfolio analytics as Spark DataFrame jobs.

The library consolidates vendor price and dividend snapshots into master
tables, turns a brokerage trade ledger into running positions, values those
positions at closing prices and publishes reports by account, by asset
category and as allocation percentages, plus dividend income, performance,
risk and data-quality jobs.

Layout:

* ``sources``   readers with declared schemas (Parquet tables, CSV snapshots,
  spreadsheet workbooks)
* ``functions`` column expressions shared by many jobs (ticker rules,
  rounding, date parsing)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``sinks``     writers: versioned table publishing, wide CSV reports
* ``plans``     named jobs taking ``(spark, data_dir)`` that read the tables,
  run the operators and write what the job publishes
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
