"""Ingestion health reports built from the ingestion log and health probes.

Log rows with the same ``(request_id, pos)`` are duplicates, and every report counts them once.
"""
