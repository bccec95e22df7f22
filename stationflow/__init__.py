"""Daily weather-station analytics on Spark DataFrames.

Raw station readings are parsed into typed observations, rolled up into eight
stored aggregate tables, and answered as scoped reports by station-id prefix and
year range. A data-quality profile, cleaning steps, incremental merges and
streaming jobs sit beside them. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans each job as a
whole and nothing is collected to the driver.
"""

from stationflow.schema import Scope

__all__ = ["Scope"]
