"""Batch jobs for the lakehouse pipeline. Each is safe to rerun after an interruption."""
