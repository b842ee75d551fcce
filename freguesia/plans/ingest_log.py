"""Parse the JSON Lines ingest log and detect drift between runs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.functions.text import strip
from freguesia.runtime import checkpoint
from freguesia.sources.deliveries import parse_delivery_paths
from freguesia.sources.hadoop import HadoopPath

RECORD_SCHEMA = """
    dataset string, source_file string, bronze_path string, ingest_ts string, encoding string,
    sha256 string, route string,
    profile struct<
        n_rows: bigint, n_cols: int, columns: array<string>,
        nulls_pct_by_col: map<string, decimal(36,30)>
    >
"""

# A run triggers an alert if its row count falls below or rises above these multiples of the previous run's,
# or if a column's null rate increases by more than NULL_SHARE_RISE.
ROWS_DROPPED_BELOW = Decimal("0.8")
ROWS_JUMPED_ABOVE = Decimal("1.5")
NULL_SHARE_RISE = Decimal("0.1")
RUN_INTERVAL_DAYS = 7

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UP_TO_BARE_NAN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"N]++)*+)NaN'
_UTC_INSTANT = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?Z\z"
)


def read_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a log file or directory into ``line_id`` and ``line_text`` columns."""
    if not HadoopPath(spark, log_dir).exists():
        raise FileNotFoundError(f"Nothing has been logged in {log_dir} yet.")
    lines = spark.read.text(log_dir)
    lines_with_id = lines.select(F.monotonically_increasing_id(), "value").toDF(
        "line_id", "line_text"
    )
    return checkpoint(lines_with_id)


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object.

    Spark's JSON parser stops after the first value, so a sentinel is appended to detect trailing content.
    """
    sentinel = F.md5(text)
    json_array = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    values = F.from_json(json_array, "array<string>", _STRICT_JSON)
    return text.rlike(r"^\s*\{") & (F.get(values, 1) == sentinel)


def _is_string_field(text: Column, field: str) -> Column:
    value = F.from_json(text, f"{field} variant", _STRICT_JSON)[field]
    return F.schema_of_variant(value) == "STRING"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row. Malformed lines keep only their id and ``broken_text``.

    Unquoted NaN, which some writers emit for the null rates of a file with no rows, is parsed as null.
    """
    json = F.col("json")
    raw_timestamp = F.col("record.ingest_ts")
    timestamp = F.when(
        raw_timestamp.rlike(_UTC_INSTANT), raw_timestamp.try_cast("timestamp")
    )
    is_valid = (
        timestamp.isNotNull()
        & _is_single_json_object(json)
        & _is_string_field(json, "source_file")
    )
    return (
        lines.filter(strip("line_text") != "")
        .withColumn("json", F.regexp_replace("line_text", _UP_TO_BARE_NAN, "$1null"))
        .withColumn("record", F.from_json(json, RECORD_SCHEMA, _STRICT_JSON))
        .withColumn("is_valid", F.coalesce(is_valid, F.lit(False)))
        .withColumn("record", F.when(F.col("is_valid"), F.col("record")))
        .select(
            "line_id",
            "is_valid",
            "record.dataset",
            "record.source_file",
            "record.bronze_path",
            timestamp.alias("ingest_ts"),
            F.substring(raw_timestamp, 1, 10).alias("utc_day"),
            "record.route",
            "record.encoding",
            "record.sha256",
            "record.profile.*",
            (
                _is_string_field(json, "bronze_path") & _is_string_field(json, "sha256")
            ).alias("names_a_copy"),
            F.when(~F.col("is_valid"), F.col("line_text")).alias("broken_text"),
        )
    )


def get_malformed_lines(log_records: DataFrame) -> DataFrame:
    return log_records.filter(~F.col("is_valid")).select(
        "line_id", F.col("broken_text").alias("line_text")
    )


def mark_current(log_records: DataFrame) -> DataFrame:
    """Add ``is_current`` to flag each file's latest run per UTC day, which supersedes that day's earlier runs."""
    latest_runs = (
        log_records.filter("is_valid")
        .groupBy("source_file", "utc_day")
        .agg(F.max(F.struct("ingest_ts", "line_id"))["line_id"].alias("line_id"))
        .select("line_id", F.lit(True).alias("is_current"))
    )
    return log_records.join(latest_runs, "line_id", "left").fillna(
        {"is_current": False}
    )


def drift_alerts(log_records: DataFrame) -> DataFrame:
    """Compare each current run with the previous one for the same file and return one row per alert.

    A file has at most one current run per day, which bounds the window partition size.
    """
    comparison_fields = F.struct(
        "line_id", "n_rows", "columns", "encoding", "sha256", "nulls_pct_by_col"
    )
    previous = F.col("previous")
    null_rate_deltas = F.map_zip_with(
        "nulls_pct_by_col",
        previous["nulls_pct_by_col"],
        lambda _, rate, previous_rate: rate - previous_rate,
    )
    conditions = {
        "rows_dropped": F.col("n_rows") < previous["n_rows"] * ROWS_DROPPED_BELOW,
        "rows_jumped": F.col("n_rows") > previous["n_rows"] * ROWS_JUMPED_ABOVE,
        "columns_changed": F.col("columns") != previous["columns"],
        "encoding_changed": F.col("encoding") != previous["encoding"],
        "stale": F.col("sha256") == previous["sha256"],
        "nulls_rose": F.array_max(F.map_values(null_rate_deltas)) > NULL_SHARE_RISE,
    }
    alerts = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    file_window = Window.partitionBy("source_file").orderBy("ingest_ts")
    return (
        mark_current(log_records)
        .filter("is_current")
        .withColumn("previous", F.lag(comparison_fields).over(file_window))
        .select(
            "line_id",
            F.explode(alerts).alias("alert"),
            "source_file",
            previous["line_id"].alias("previous_line_id"),
        )
    )


def missed_runs(
    log_records: DataFrame, interval_days: int = RUN_INTERVAL_DAYS
) -> DataFrame:
    """Return one row per gap in which a file was expected but not logged (runs skip undelivered files).

    ``next_run`` is null if the file is still overdue on the last day of the log.
    """
    run_days = log_records.filter("is_valid").select(
        "source_file", F.col("utc_day").cast("date").alias("last_run")
    )
    last_log_date = run_days.agg(F.max("last_run")).scalar()
    file_window = Window.partitionBy("source_file").orderBy("last_run")
    missed_between_runs = (
        F.round(F.datediff("next_run", "last_run") / interval_days) - 1
    )
    missed_since_last_run = F.floor(
        F.datediff(last_log_date, "last_run") / interval_days
    )
    return (
        run_days.distinct()
        .withColumn("next_run", F.lead("last_run").over(file_window))
        .withColumn(
            "n_missed",
            F.coalesce(missed_between_runs, missed_since_last_run).cast("int"),
        )
        .filter(F.col("n_missed") > 0)
    )


def catalog(log_records: DataFrame, landing_dir: str) -> DataFrame:
    """List the logged files in a landing directory, with changes since each source's previous delivery.

    A source is identified by dataset and file name. Records are deduplicated to the latest per source and day,
    which bounds the window partition size.
    """
    metadata = F.struct(
        "route",
        "sha256",
        "encoding",
        "n_rows",
        F.array_join("columns", "|").alias("header_names"),
    )
    copies = log_records.filter("is_valid").select(
        F.col("bronze_path").alias("path"),
        "ingest_ts",
        "line_id",
        metadata.alias("logged"),
    )
    source_window = Window.partitionBy("dataset", "file_name").orderBy("ingest_date")

    def get_previous(column: str) -> Column:
        return F.lag(column).over(source_window)

    return (
        parse_delivery_paths(
            copies, HadoopPath(log_records.sparkSession, landing_dir).uri, today=None
        )
        .groupBy("ingest_date", "dataset", "file_name")
        .agg(
            F.max_by("logged", F.struct("ingest_ts", "file_id", "line_id")).alias(
                "logged"
            )
        )
        .select("ingest_date", "dataset", "file_name", "logged.*")
        .withColumns(
            {
                "previous_date": get_previous("ingest_date"),
                "row_change": F.col("n_rows") - get_previous("n_rows"),
                "same_bytes": F.col("sha256") == get_previous("sha256"),
                "same_header": F.col("header_names") == get_previous("header_names"),
            }
        )
    )
