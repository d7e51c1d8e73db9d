"""I/O for input tables, output tables, message logs and remote services."""
