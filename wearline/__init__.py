"""Equipment telemetry and failure risk on Spark.

``functions`` contains scalar SQL expressions, ``operators`` the DataFrame transformations,
``sources`` the readers and writers, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.3.0"
