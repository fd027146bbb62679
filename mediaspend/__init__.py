"""Weekly media-spend tables for marketing-mix modelling, built on Spark.

The package turns raw advertising feeds (daily delivery exports, campaign
bookings, weekly media plans and a search-interest index) into the weekly
spend tables a marketing-mix model needs:

* ``functions``  - Column helpers: week keys, text-to-number parsing, sums.
* ``operators``  - DataFrame steps: classification, allocation, flights,
  reshaping and data-quality reports.
* ``sources``    - readers and writers: tables, CSV exports, raw export
  lines and spreadsheet workbooks.
* ``plans``      - the jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  - continuously maintained and incrementally merged tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
