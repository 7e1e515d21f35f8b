"""Generic distributed operators with no ledger-specific logic.

Every operator returns complete, exact results even under heavy key skew.
"""
