"""Row-level SQL expression helpers.

Most take Spark SQL expressions as strings and return one, for use in ``selectExpr``, ``where`` or a view
definition. All expressions run in the JVM. Values from users or data are passed into a query plan through
``pyspark.sql.functions.lit``, or through ``quoted`` or ``nested_literal`` in :mod:`watchfloor.functions.sql`.
"""
