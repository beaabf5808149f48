"""ticketlens: help-desk KPI analytics on Spark.

Raw ticket and agent sync rows are typed and cleaned (``operators.staging``),
merged into one current row per ticket and agent (``operators.current``),
turned into dimensions, a week calendar and KPI marts (``operators.dims``,
``operators.marts``) and read through rate, share and ranking reports
(``operators.reports``). Data checks, source profiling, full and incremental
refreshes and streaming maintenance sit on top of the same DataFrame functions.
"""

__version__ = "0.1.0"
