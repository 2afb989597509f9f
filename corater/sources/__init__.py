"""Readers and writers: typed tables, text stages, stored tables and scratch space."""
