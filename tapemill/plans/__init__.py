"""Batch jobs that read landing zone files and keep the warehouse tables up to date.

Each step is idempotent: it commits independently and skips data that is already stored, so a job
interrupted at any point can be resumed by rerunning it.
"""
