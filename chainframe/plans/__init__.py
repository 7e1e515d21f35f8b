"""Batch jobs, organized as one package per domain.

Each package's modules define functions over DataFrames, a ``Ledger`` or a ``Store``.
``queries.py`` runs them against a data directory, and ``sql.py`` computes the same results in
plain DuckDB SQL as an independent check.
"""
