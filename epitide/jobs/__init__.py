"""Batch jobs that publish tables, reports and documents. A rerun overwrites earlier outputs."""
