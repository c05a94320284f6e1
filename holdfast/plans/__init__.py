"""Jobs over the source tables.

Each public job takes ``(spark, tables_dir)`` plus keyword settings and
returns a DataFrame.  Jobs that write (exports, the ledger, reports) say so
and take their output locations as arguments.
"""
