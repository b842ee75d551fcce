"""Transform raw customer register snapshots into the silver table, keyed by customer id."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_date, to_tier
from freguesia.operators.cleaning import clean_columns, coerce_columns, drop_empty_rows
from freguesia.operators.keys import get_ambiguous_rows, get_unambiguous_rows
from freguesia.operators.lookup import Lookup
from freguesia.plans.cities import MATCH_COLUMNS

ATTRIBUTES = ("cidade", "nivel_cliente", "data_alteracao_nivel")
SOURCE_COLUMNS = ("id_pessoa", *ATTRIBUTES)
COERCIONS = {"nivel_cliente": to_tier, "data_alteracao_nivel": to_date}


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the snapshot dates, oldest first."""
    return sorted(
        row.ingest_date for row in snapshots.select("ingest_date").distinct().collect()
    )


def get_latest_snapshot_date(snapshots: DataFrame) -> date | None:
    return snapshots.agg(F.max("ingest_date")).first()[0]


def get_snapshot(snapshots: DataFrame, ingest_date: date | None) -> DataFrame:
    """Return the snapshot for one date. Filtering on a literal enables partition pruning."""
    return snapshots.filter(F.col("ingest_date") == F.lit(ingest_date))


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    return get_snapshot(snapshots, get_latest_snapshot_date(snapshots))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean the string columns and drop rows that are empty apart from ``ingest_date``."""
    return drop_empty_rows(clean_columns(raw), ignore=["ingest_date"])


def select_clean_city(raw: DataFrame) -> DataFrame:
    """Select only the cleaned ``cidade`` of every raw row, for jobs that ignore rows without a city."""
    return clean_columns(raw.select("cidade"))


def cast_customers(raw: DataFrame) -> DataFrame:
    """Clean the snapshots and cast tiers and dates, keeping duplicate and null ids."""
    return coerce_columns(clean_customers(raw), COERCIONS)


def deduplicate_snapshot(typed_snapshot: DataFrame) -> DataFrame:
    """Return one row per id, excluding ids with conflicting rows. A subsequent join on id needs no extra shuffle."""
    return get_unambiguous_rows(
        typed_snapshot.select(*SOURCE_COLUMNS, "ingest_date"), "id_pessoa"
    )


def deduplicate_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Deduplicate each snapshot independently, as in :func:`deduplicate_snapshot`."""
    df = snapshots.select(*SOURCE_COLUMNS, "ingest_date")
    return get_unambiguous_rows(df, "id_pessoa", within=["ingest_date"])


def quarantined(snapshots: DataFrame) -> DataFrame:
    """Return the typed rows that :func:`deduplicate_snapshot` rejects, with the reason."""
    df = snapshots.select(*SOURCE_COLUMNS, "ingest_date")
    return get_ambiguous_rows(df, "id_pessoa", within=["ingest_date"])


def silver(typed_snapshot: DataFrame, city_mapping: Lookup) -> DataFrame:
    """Build the silver customer table."""
    matched = city_mapping.attach(deduplicate_snapshot(typed_snapshot), *MATCH_COLUMNS)
    return matched.withColumn(
        "city_match_score", F.col("city_match_score").cast("decimal(6,2)")
    )
