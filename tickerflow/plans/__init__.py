"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame; the stage tables it
depends on are built lazily by :class:`tickerflow.plans.context.Chain`, so a job only reads the
tables and columns it needs.
"""
