"""Readers and writers: stored tables, landed CSV, and the keyed event topic."""
