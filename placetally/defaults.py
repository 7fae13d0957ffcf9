"""Default settings shared by the jobs."""

from pyspark.sql import SparkSession

WINDOW_MINUTES = 5
LATENESS_MINUTES = 1
# How far a post's event time may be ahead of its arrival time before a guarded count quarantines it.
MAX_AHEAD_MINUTES = 1

# Idle timeouts: the counting job stops after this many window durations without input; a lookup after 30 seconds.
IDLE_WINDOWS = 5
IDLE_MINUTES = IDLE_WINDOWS * WINDOW_MINUTES
LOOKUP_IDLE_SECONDS = 30

# The record key of every published count.
RESULT_KEY = "country_count"

DEFAULT_COUNTRY = "Velmora"
DEFAULT_COUNTRY_SETTING = "spark.placetally.defaultCountry"


def get_default_country(spark: SparkSession) -> str:
    """Return the country to use when a lookup does not specify one."""
    return spark.conf.get(DEFAULT_COUNTRY_SETTING, DEFAULT_COUNTRY)
