"""Ready-to-run jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only wires sources, operators and sinks together. If its result can be expressed in SQL, an
adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two.
"""
