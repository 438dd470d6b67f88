"""seastack: ocean-archive data work as Spark DataFrame jobs.

The package cuts boxes out of gridded model cubes, filters and pivots point
observations into per-platform profiles, flattens, ranks and searches dataset
catalogues, and plans incremental file synchronisation. Every operator is a
function from DataFrames to DataFrames, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
