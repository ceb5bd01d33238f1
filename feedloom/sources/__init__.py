"""Readers and writers: input tables, raw XML, snapshots and the run history."""
