"""staylens: hospital-stay analytics on Spark.

Loads encounter sources under declared contracts, checks and profiles them,
builds a star schema with length-of-stay and 30-day readmission measures,
computes metrics and report pages, parses raw stay deliveries, and audits
tables of generated SQL text. Every operator is a DataFrame transformation
built from Spark built-ins, so the same code runs locally and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
