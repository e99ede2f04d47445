"""Fault injection helpers that crash a job at each successive commit."""

from collections.abc import Callable
from contextlib import AbstractContextManager, suppress
from itertools import count
from unittest.mock import patch

from tapemill.sources.files import FileSystem
from tapemill.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to stop a job after it writes a change but before it commits."""


def crash_after_first_commit() -> AbstractContextManager:
    """Return a context manager in which every commit after the first raises ``SimulatedCrash``."""
    original_create_text = FileSystem.create_text
    commit_counter = count()

    def commit_once(fs: FileSystem, path: str, text: str) -> None:
        if next(commit_counter):
            raise SimulatedCrash(path)
        original_create_text(fs, path, text)

    return patch.object(FileSystem, "create_text", commit_once)


def run_with_crashes(job: Callable[[Warehouse], object], warehouse: Warehouse) -> int:
    """Restart a job until it completes, allowing one commit per run. Return the crash count."""
    for crash_count in range(20):
        with suppress(SimulatedCrash), crash_after_first_commit():
            job(Warehouse(warehouse.spark, warehouse.root, warehouse.prefix))
            return crash_count
    raise AssertionError("restarts make no progress")
