"""Weather-station analytics on Spark.

Loads temperature, precipitation and station tables, reports yearly and
monthly climate statistics, checks data quality, loads raw delivered text
files, keeps curated tables current from streams, and forecasts temperature
by Gaussian kernel regression.  Every analysis is a lazy DataFrame function
built from Spark's own expressions.
"""

__all__ = ["session", "schemas"]
