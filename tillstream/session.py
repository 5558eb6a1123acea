"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BASE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Enlarge the codegen cache so that multi-output jobs do not recompile generated code for every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``BASE_SETTINGS`` and ``settings``; other config comes from ``spark-submit``."""
    options = {**BASE_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overrides(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    with _override_settings(spark, settings, previous_settings):
        yield


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with _override_settings(spark, missing_settings, dict.fromkeys(missing_settings)):
        yield


@contextmanager
def _override_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    afterwards: Mapping[str, str | None],
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in afterwards.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
