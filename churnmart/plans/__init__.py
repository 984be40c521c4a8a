"""Batch jobs that maintain a warehouse in a `TableStore`. Each is safe to rerun if interrupted."""
