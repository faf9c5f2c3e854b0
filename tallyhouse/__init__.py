"""Sales, purchasing and catalogue analytics for a wholesaler, built on Spark.

``functions`` contains column expressions, ``operators`` domain-independent DataFrame transformations,
and ``sources`` the readers and writers. ``plans`` and ``streaming`` compose them into named
reports and jobs, each callable as ``job(spark, data_dir, ...)``.
"""

from tallyhouse.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
