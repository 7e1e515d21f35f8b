"""Ingest node responses into the four ledger tables: validate, flatten, assign ids and append."""
