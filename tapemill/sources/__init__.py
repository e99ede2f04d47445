"""I/O for input tables, landing zones, scratch storage and the warehouse."""
