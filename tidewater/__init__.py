"""tidewater: keyed event analytics for water-level sensor data on Spark.

Every operator is a plain function from DataFrame to DataFrame, built on the
DataFrame, Spark SQL and Structured Streaming APIs.  Key, order, time and value
columns are parameters; the defaults follow the readings schema
``seq bigint, sensor_id string, ts bigint, vc int, pt timestamp``.
"""

__version__ = "0.1.0"
