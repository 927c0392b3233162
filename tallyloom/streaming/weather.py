"""Streaming alerts on weather readings."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, raise_error

from tallyloom.functions.numeric import to_fahrenheit
from tallyloom.operators.readings import reported_minimums
from tallyloom.sources import weather
from tallyloom.sources.scratch import checkpoint
from tallyloom.stores.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob


class RecordLows(StreamJob):
    """Emit an alert whenever a station reports a new record low in the incoming weather CSV files.

    The sixth field of each line is its line_no, which orders readings within a micro-batch. Files
    should arrive in that order too, because alerts are never retracted.
    """

    @cached_property
    def _alerts(self) -> VersionedTable:
        schema = "line_no bigint, station_id string, obs_date date, min_f double, previous_f double"
        return self.table("alerts", schema)

    @cached_property
    def _records(self) -> VersionedTable:
        return self.table(
            "records", "station_id string, record_f double", ["station_id"]
        )

    def source(self) -> DataFrame:
        schema = f"{weather.FILE_SCHEMA}, line_no bigint"
        raw_df = self.reader().csv(self.inbox, schema, **weather.FILE_OPTIONS)
        line_no = coalesce("line_no", raise_error("a weather line lacks its line_no"))
        return reported_minimums(weather.typed_readings(raw_df)).withColumn(
            "line_no", line_no
        )

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        # Only a value's first reading can set a record, so the window sees one row per temperature.
        first_readings_df = checkpoint(
            batch_df.groupBy(
                "station_id", to_fahrenheit(col("tenths")).alias("min_f")
            ).agg(
                expr("min(line_no) AS line_no"),
                expr("min_by(obs_date, line_no) AS obs_date"),
            )
        )
        record_lows_df = self._records.read(only=first_readings_df.select("station_id"))
        window = Window.partitionBy("station_id").orderBy("line_no")
        previous_min = F.min("min_f").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        alerts_df = checkpoint(
            first_readings_df.join(record_lows_df, "station_id", "left")
            .withColumn("previous_f", least("record_f", previous_min))
            .filter("previous_f IS NULL OR min_f < previous_f")
        )
        self._alerts.commit(alerts_df.drop("record_f"), batch_name)
        self._records.commit(
            alerts_df.groupBy("station_id").agg(expr("min(min_f) record_f")), batch_name
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
