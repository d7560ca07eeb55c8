"""riskloom: card-payment fraud analytics on Spark.

Joins, profiles, cleans and features wide payment tables, trains and
evaluates class-weighted classifiers, and scores new payments in batch or
as a stream from one saved pipeline. Every operator is a DataFrame-to-
DataFrame function; jobs in ``riskloom.plans`` take ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
