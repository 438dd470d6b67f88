"""Readers that turn stored archive data into DataFrames."""
