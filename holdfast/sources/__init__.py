"""Readers and writers: source tables, the assignment ledger, exports and reports."""
