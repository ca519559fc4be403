"""Merchant payments analytics on Spark.

Sales, order management and target reports for every merchant of a payments platform in
one Spark job, from the platform's warehouse views and merchant profiles.
"""

__version__ = "0.1.0"
