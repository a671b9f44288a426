"""Batch jobs that keep the stored datasets up to date.

Each job takes landed inputs and a store directory. Jobs are idempotent: rerunning one on the same inputs, even after
an interruption at any point, neither loses nor duplicates rows.
"""
