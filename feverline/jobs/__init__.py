"""Batch jobs that write tables and exports. All are safe to rerun after an interruption at any point."""
