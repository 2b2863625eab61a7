"""Readers and writers: input tables, CSV exports, stage outputs and the partitioned lake."""
