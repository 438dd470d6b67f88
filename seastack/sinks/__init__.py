"""Writers for grid, observation and file-list outputs."""
