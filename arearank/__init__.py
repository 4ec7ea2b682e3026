"""arearank: rank a city's residential areas by price, crime and school trends on Spark.

The package is organised as:

* ``sources``   - declared schemas, table readers and file sinks
* ``functions`` - ``Column -> Column`` helpers (money, names, ratings, ratios)
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the sale intake and price summary
"""

__version__ = "0.1.0"
