"""SparkSession setup for the CLI and temporary config overrides. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# This logger prints a harmless stack trace for every glob path.
_NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Memory, shuffle partitions and ``spark.checkpoint.dir`` are cluster-specific: pass them to
    ``spark-submit`` or in ``settings``.
    """
    builder = SparkSession.builder.appName("keelwatch").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(_NOISY_LOGGER, log4j.Level.ERROR)
    return spark


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
