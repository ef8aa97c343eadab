"""Freight and lane analytics on PySpark.

``functions`` holds column expressions, ``operators`` and ``models`` hold DataFrame transformations,
``sources`` reads and writes tables, ``loading`` and ``streaming`` keep stored tables up to date, and ``plans``
combines them into queries and jobs that take a session and the location of the source tables.
"""

__version__ = "0.1.0"
