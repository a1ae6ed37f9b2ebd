"""Runnable jobs: each reads a folder of extracts and returns (and, where stated, stores) a result."""
