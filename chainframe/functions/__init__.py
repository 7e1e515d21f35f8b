"""Scalar expressions for amounts, times, scripts and text.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where``, lambda bodies and the SQL functions exposed to ad-hoc queries.
All expressions are evaluated in the JVM.
"""
