"""Sketch- and signature-based algorithms for queries that are too expensive to compute directly."""
