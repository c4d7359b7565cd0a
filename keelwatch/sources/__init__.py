"""I/O for input tables, CSV directories, the live feed, persisted results and scratch storage."""
