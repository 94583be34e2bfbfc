"""Whole jobs: read a folder of tables, run operators, write snapshots where data changes."""
