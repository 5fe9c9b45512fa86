"""basketry: purchase analytics on Spark DataFrames.

Top categories, top products per category and top spending countries over a
purchase log, with IPv4 geolocation by a scalable range join, raw log
ingestion, report publishing and streaming variants.
"""

__version__ = "0.1.0"
