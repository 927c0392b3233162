"""Temperature reports and daily upserts for weather station data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, unix_date

from tallyloom.functions.numeric import to_fahrenheit
from tallyloom.operators.readings import STATION_DAY, reported_minimums, valid_readings
from tallyloom.sources.outputs import resolve_output_dir
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.sources.weather import read_weather
from tallyloom.stores.lines import LineLog
from tallyloom.stores.weather import DailyWeatherStore


def _degrees(tenths_expr: str, alias: str) -> Column:
    return to_fahrenheit(expr(tenths_expr)).alias(alias)


def min_temperature(spark: SparkSession, weather_path: str) -> DataFrame:
    """Report each station's minimum temperature in degrees Fahrenheit, from weather files."""
    return (
        reported_minimums(read_weather(spark, weather_path))
        .groupBy("station_id")
        .agg(F.round(to_fahrenheit(F.min("tenths")), 2).alias("min_f"))
        .withColumn("report_line", format_string("%s\t%.2fF", "station_id", "min_f"))
    )


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's lows, highs and frost days by month, after applying corrections."""
    readings = valid_readings(
        read_table(spark, data_dir, "weather"), "TMIN", "TMAX"
    ).selectExpr(
        *STATION_DAY,
        "trunc(obs_date, 'month') AS month_start",
        "if(entry_type = 'TMIN', tenths, NULL) AS low",
        "if(entry_type = 'TMAX', tenths, NULL) AS high",
    )
    # Pack (temperature, day) into one numeric sort key so Spark can still use hash aggregation.
    temperature_day_key = "bigint(low) * 32 + day(obs_date)"
    return readings.groupBy("station_id", "month_start").agg(
        _degrees("min(low)", "lowest_f"),
        expr(f"min_by(obs_date, {temperature_day_key}) AS coldest_date"),
        _degrees("avg(low)", "mean_low_f"),
        _degrees("max(high)", "highest_f"),
        _degrees("avg(high)", "mean_high_f"),
        expr("int(count_if(low < 0)) AS frost_days"),
    )


def coldest_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coldest station for each day, including ties."""
    readings = valid_readings(read_table(spark, data_dir, "weather"), "TMIN")
    station_lows = checkpoint(readings.drop("entry_type"))
    daily_minimums = station_lows.groupBy("obs_date").agg(
        expr("min(tenths) AS tenths"), expr("count(*) AS reporting")
    )
    coldest = station_lows.join(materialize(daily_minimums), ["obs_date", "tenths"])
    return coldest.select(
        "obs_date", "station_id", _degrees("tenths", "min_f"), "reporting"
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days with a minimum temperature below freezing."""
    frost_days = valid_readings(read_table(spark, data_dir, "weather"), "TMIN").filter(
        "tenths < 0"
    )
    # Gaps and islands: rows are already unique per station and day, so the date minus the row
    # number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        frost_days.withColumn("run", unix_date("obs_date") - row_number)
        .groupBy("station_id", "run")
        .agg(
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
            expr("int(count(*)) AS n_days"),
            _degrees("min(tenths)", "min_f"),
        )
        .drop("run")
    )


def weather_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert new rows from the weather table into `daily_weather`, in up to `deliveries` batches.

    Each batch is a range of line numbers. Lines are tracked in `merged_lines` and applied only
    once, so later runs on the same output directory may supply either the full table with appended
    lines or just the new lines, in any order.
    """
    if deliveries < 1:
        raise ValueError("deliveries must be at least 1")
    output_dir = resolve_output_dir(spark, output_dir)
    daily_store = DailyWeatherStore(spark, f"{output_dir}/daily_weather")
    line_log = LineLog(spark, f"{output_dir}/merged_lines", SCHEMAS["weather"])
    weather = read_table(spark, data_dir, "weather")
    min_line_no, max_line_no = weather.selectExpr(
        "min(line_no)", "max(line_no)"
    ).first()
    if min_line_no is not None:
        batch_size = (max_line_no - min_line_no) // deliveries + 1
        for start in range(min_line_no, max_line_no + 1, batch_size):
            stop = min(start + batch_size - 1, max_line_no)
            line_log.admit(
                weather.filter(col("line_no").between(start, stop)), f"to {stop}"
            )
    for batch_df, batch_id in line_log.pending(daily_store.deliveries()):
        daily_store.merge(batch_df, batch_id)
    return daily_store.read()
