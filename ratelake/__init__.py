"""ratelake: a Spark-native lake for macro-economic and interest-rate time series.

The library turns raw fetch logs of market series, yield curves and vintaged
economic indicators into typed, partitioned Parquet tables, answers
point-in-time questions about what was known on a date, and offers the
exploration, data-quality and curve analytics that sit on top.

Every operator is a ``DataFrame -> DataFrame`` function that handles all
series at once; nothing loops over series on the driver.
"""

__version__ = "0.1.0"
