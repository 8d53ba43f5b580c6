"""SparkSession factory with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from maltmatch.workspace import SKEW_JOIN_CONF

# Jobs run many similar plans, so enlarge the codegen cache and disable call-site capture.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the caller or the cluster configuration.
DEFAULT_SETTINGS = {
    **SKEW_JOIN_CONF,
    # Streaming state never expires, so store it in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``conf_overrides`` take precedence over the module defaults."""
    startup_conf = {**STARTUP_SETTINGS, **(conf_overrides or {})}
    spark = (
        SparkSession.builder.appName("maltmatch").config(map=startup_conf).getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
