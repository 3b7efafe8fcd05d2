"""Exploratory and statistical analysis of large tables with PySpark.

``functions`` provides column expressions, ``operators`` provides generic DataFrame transformations,
``sources`` reads and writes data, ``plans`` composes them into studies and ``streaming``
incrementally updates some study results as data arrives.
"""

__version__ = "0.2.0"
