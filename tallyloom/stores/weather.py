"""Persistent store of the latest readings for each station and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyloom.functions.numeric import to_fahrenheit
from tallyloom.operators.readings import STATION_DAY
from tallyloom.sources.scratch import materialize
from tallyloom.stores.versioned import VersionedTable


class DailyWeatherStore:
    """A persistent table with one row per station and day, supporting late and corrected readings.

    Each value is stored with its source line number, so batches can arrive in any order.
    """

    TYPES = {"min_f": "TMIN", "max_f": "TMAX", "rain_mm": "PRCP"}
    SCHEMA = ", ".join(
        ["station_id string, obs_date date, readings bigint"]
        + [f"{name} double, {name}_line bigint" for name in TYPES]
    )

    def __init__(self, spark: SparkSession, path: str):
        # Sort files by date first, because a batch covers a few days across all stations.
        self._table = VersionedTable(
            spark, path, self.SCHEMA, STATION_DAY, STATION_DAY[::-1]
        )

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches merged so far, oldest first."""
        return self._table.deliveries()

    def read(self) -> DataFrame:
        """Return the current values per station and day, with the count of `replaced` readings."""
        current_count_expr = " + ".join(
            f"int({name}_line IS NOT NULL)" for name in self.TYPES
        )
        return self._table.read().selectExpr(
            *STATION_DAY, *self.TYPES, f"readings - ({current_count_expr}) AS replaced"
        )

    def merge(self, weather: DataFrame, batch_id: str) -> None:
        """Upsert weather readings by station and day. Idempotent per batch ID."""
        if batch_id in self.deliveries():
            return
        incoming_df = materialize(self._combine(self._as_days(weather)))
        existing_df = self._table.read(only=incoming_df.select(*STATION_DAY))
        self._table.commit(
            self._combine(incoming_df.unionByName(existing_df)), batch_id
        )

    def _as_days(self, weather: DataFrame) -> DataFrame:
        tenths = col("tenths")
        columns = {"readings": lit(1)}
        for name, entry_type in self.TYPES.items():
            matches_type = col("entry_type") == entry_type
            value = tenths / 10 if entry_type == "PRCP" else to_fahrenheit(tenths)
            columns[name] = when(matches_type, value)
            columns[f"{name}_line"] = when(matches_type, col("line_no"))
        return weather.filter(col("entry_type").isin(*self.TYPES.values())).withColumns(
            columns
        )

    def _combine(self, daily_df: DataFrame) -> DataFrame:
        agg_exprs = ["sum(readings) AS readings"]
        for name in self.TYPES:
            agg_exprs += [
                f"max_by({name}, {name}_line) {name}",
                f"max({name}_line) {name}_line",
            ]
        return daily_df.groupBy(*STATION_DAY).agg(*map(expr, agg_exprs))
