"""Readers of the input tables and loaders that stage CSV text: deliveries
held in a table (exact record splitting, quarantine, load manifest) and
files in a folder (Spark's CSV reader)."""
