"""Ledger models: fee prediction, owner classification, address clustering and anomaly detection."""
