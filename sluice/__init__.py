"""sluice: CSV intake on Spark.

Landing files are rows of a DataFrame; naming, validation, conversion,
ledger and status messages are projections, joins and aggregates over
them. Start with :mod:`sluice.jobs` (one function per query) or
:mod:`sluice.session` for a configured session.
"""

__version__ = "0.1.0"
