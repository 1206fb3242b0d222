"""ledgerlens: accounts-payable analytics on Spark.

Loads vendor, invoice and approval data into a validated star schema and
reports on it. Every job is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans, prunes and distributes it.

Layout:

- ``schema``     declared table shapes, allowed values and length limits
- ``sources``    readers for the raw source tables and the feed folder
- ``functions``  column helpers (strict parsing, calendar periods, rounding)
- ``operators``  reusable building blocks (governance checks, windows, ranks,
                 latest-version selection, graph components, models)
- ``plans``      the reports, checks and load jobs composed from the above
- ``streaming``  Structured Streaming versions of the feed and log jobs
"""

__version__ = "0.5.0"
