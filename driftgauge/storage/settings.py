"""Temporary session config overrides, scoped to one step of a job."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting and restore it when the last thread using the override exits.

    The override is visible to all concurrent work in the session, so it must not affect query results.
    """
    session_key = spark, key
    with _lock:
        if not _ref_counts[session_key]:
            _original_values[session_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[session_key] -= 1
            if not _ref_counts[session_key]:
                del _ref_counts[session_key]
                if (original_value := _original_values.pop(session_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
