"""Warehouse refresh steps: `land`, followed by a `run` of `extract`, `load`, `transform` and `publish`.

Each step reads the previous step's output and is idempotent, so an interrupted run can safely be rerun.
"""
