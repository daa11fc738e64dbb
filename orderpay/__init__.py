"""orderpay: order and payment analytics on Spark DataFrames.

Reads monthly order CSV and payment JSON exports (or their typed Parquet
tables), finds orders whose payment was declined although the fraud check judged
it legitimate, and derives reconciliation, quality and monitoring reports. Every
step is a DataFrame-to-DataFrame function built on Spark's own operators.
"""

__version__ = "0.1.0"
