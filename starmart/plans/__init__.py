"""Whole jobs that build, validate and publish the layers and run the
quality and analysis scripts."""
