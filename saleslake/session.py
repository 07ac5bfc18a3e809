"""Spark session configuration. The library also supports externally created sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that the query plans rely on, applied for the duration of every write by the library.
EXECUTION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One truck can account for a third of sales, so optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which text rule codegen can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Downstream steps read only the written table, so shuffle file cleanup need not wait for GC.
TABLE_WRITE_SETTINGS = {
    **EXECUTION_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

DEFAULT_SETTINGS = {
    **EXECUTION_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and cluster sizing come from `spark-submit`."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings and restore the previous values on exit.

    The settings are session-wide, so concurrent jobs should use separate sessions.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
