"""Clustering and profiling of business listings on Spark.

Raw listing JSON and census population lines are parsed, joined on postal
code and turned into (rating, popularity) points; k-means runs as one fit
or as a sweep of many configurations fitted together, and every cluster is
profiled by size, means and its most frequent categories, cities and states.
"""

__version__ = "0.1.0"
