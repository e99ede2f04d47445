"""Test that task code is pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tapemill.learning import anomalies, volatility
from tapemill.operators import correlation

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["tapemill"] = None
pickle.load(sys.stdin.buffer)
"""


def test_task_code_unpickles_without_package():
    task_functions = [
        anomalies._score,
        volatility._fit_batches,
        correlation._correlate_tile,
    ]
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    subprocess.run(
        command, input=cloudpickle.dumps(task_functions), check=True, timeout=120
    )
