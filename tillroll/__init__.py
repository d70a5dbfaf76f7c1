"""Point-of-sale analytics for a multi-format retail chain, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs and ``streaming`` the jobs that consume the POS feed.
"""

__version__ = "0.2.0"
