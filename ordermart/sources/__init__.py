"""Readers and writers: the given tables, raw CSV drops, the warehouse store and exports."""
