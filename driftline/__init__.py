"""Drift and anomaly detection on keyed price series, for Spark tables and streams."""

import sys

from pyspark import cloudpickle

from driftline.settings import BARS, TICKS, DetectorSettings, Series

__all__ = ["BARS", "TICKS", "DetectorSettings", "Series"]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
