"""Batch jobs over the raw tables: insurance feeds, the mixed customer/state file, retail."""
