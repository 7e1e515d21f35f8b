"""Audits for what Parquet cannot enforce: referential integrity, completeness, fees and hashes."""
