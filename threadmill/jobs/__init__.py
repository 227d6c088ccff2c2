"""Batch ETL jobs. Sources, targets and dates are all passed as arguments."""
