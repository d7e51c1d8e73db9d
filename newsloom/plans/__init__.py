"""End-to-end jobs. Each takes DataFrames as input, writes to a store and can be rerun after an interruption."""
