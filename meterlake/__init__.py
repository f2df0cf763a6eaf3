"""meterlake: electricity meter-reading analytics on Spark.

The package is organised by role:

* ``sources``   - readers and writers (Parquet tables, CSV, JDBC, partitioned and versioned stores)
* ``functions`` - ``Column`` builders (cleaning masks, calendar parts, load bands, exact rounding)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, reports, windows, checks)
* ``plans``     - composed jobs that read the tables of a folder and return a result ``DataFrame``
* ``streaming`` - Structured Streaming jobs over the message topics
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
