"""fleetgap: which registered airline aircraft never show up in the ADS-B feed.

A PySpark library of plain functions from DataFrames to DataFrames, plus jobs
that read stored tables and write their results. See the README.
"""

__version__ = "0.1.0"
