"""Ad-hoc SQL over the ledger, written by a user or generated from a question by an LLM."""
