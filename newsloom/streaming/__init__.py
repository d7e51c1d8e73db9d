"""Streaming jobs that update tables incrementally.

Feed data can arrive days late and every job must include all late rows, so none of them uses a watermark.
"""
