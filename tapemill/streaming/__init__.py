"""Structured Streaming jobs that read files from landing zones.

Most of these results must include arbitrarily late rows, which a watermark would drop. The jobs
therefore keep their state in warehouse tables and merge each batch into the affected periods.
Every merge is idempotent and independent of arrival order.

Each ``start_*`` function processes the available files once, or repeatedly if ``every`` is given.
"""
