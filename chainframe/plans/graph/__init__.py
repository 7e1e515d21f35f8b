"""Multi-hop graph analyses over blocks, transactions and addresses."""
