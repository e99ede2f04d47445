"""Transform ingest requests and fetch attempts into one result per call.

A *call* is one symbol of one request, keyed by ``(request_id, pos)``. It has up to four attempts.
"""
