"""Validate the landed files of one dataset and day and combine them into a cleaned, typed table.

No business rules apply at this stage: duplicate rows and ids are kept, and invalid values become null.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_id, to_money, to_tier, to_timestamp
from freguesia.functions.text import clean_map_values, upper_snake
from freguesia.operators.cleaning import (
    Coercion,
    clean_columns,
    coerce_columns,
    drop_empty_rows,
)
from freguesia.operators.lookup import Lookup
from freguesia.sources.csv_files import (
    FileSet,
    explode_records,
    read_splits,
    unquoted,
    with_header,
)
from freguesia.sources.deliveries import list_deliveries_for_date
from freguesia.sources.tables import Table

logger = logging.getLogger(__name__)

HEADER_COLLISION = "header_collision"
MISSING_COLUMN = "missing_required_column"

# Up to this many rejected files are filtered out by id in the scan; above that, a lookup is used.
_MAX_LISTED_REJECTS = 1_000


class Field(NamedTuple):
    """A column's name, normalised source header and optional type coercion."""

    name: str
    header: str
    coercion: Coercion | None = None


@dataclass(frozen=True)
class Dataset:
    """The expected schema of a dataset's files. Only the ``required`` header is mandatory."""

    name: str
    required: str
    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]


CUSTOMERS = Dataset(
    "clientes",
    required="CIDADE",
    fields=(
        Field("id_pessoa", "ID_PESSOA", to_id),
        Field("cidade", "CIDADE"),
        Field("nivel_cliente", "NIVEL_CLIENTE", to_tier),
        Field("data_alteracao_nivel", "DATA_ALTERACAO_NIVEL", to_timestamp),
    ),
)
TRANSACTIONS = Dataset(
    "transacoes",
    required="PRODUTO",
    fields=(
        Field("id_pessoa", "ID_PESSOA", to_id),
        Field("data_transacao", "DATA", to_timestamp),
        Field("produto", "PRODUTO"),
        Field("valor_transacao", "VALOR_TRANSACAO", to_money),
        Field("num_loja", "NUM_LOJA"),
    ),
)


def _extract_text_columns(splits: DataFrame, dataset: Dataset) -> DataFrame:
    """Extract the known columns as strings. If a file has extra columns, ``extras`` holds all fields."""
    headers = dataset.headers
    names = F.col("names")
    is_header = F.col("is_header")
    decoded = (
        with_header(splits)
        .withColumn("names", F.transform("header", upper_snake))
        .withColumns(
            {
                "header_problem": F.when(
                    F.array_distinct(names) != names, HEADER_COLLISION
                ).when(~F.array_contains(names, dataset.required), MISSING_COLUMN),
                "extra_names": F.array_except(names, F.lit(headers)),
                "places": F.array(
                    *(F.array_position(names, h).cast("int") - 1 for h in headers)
                ),
            }
        )
    )
    problem = F.coalesce("problem", F.when(is_header, F.col("header_problem")))
    is_data = ~is_header & F.col("header_problem").isNull()
    known_columns = (
        unquoted(F.get("fields", F.col("places")[i])).alias(c)
        for i, c in enumerate(dataset.columns)
    )
    fields_by_name = F.map_from_arrays(
        F.slice(names, 1, F.array_size("fields")), "fields"
    )
    has_extras = F.array_size("extra_names") > 0
    return (
        explode_records(decoded)
        .filter(problem.isNotNull() | is_data | (is_header & has_extras))
        .select(
            "file_id",
            *known_columns,
            F.when(has_extras & problem.isNull(), fields_by_name)
            .otherwise(F.create_map())
            .alias("extras"),
            F.when(is_header, F.col("extra_names")).alias("extra_names"),
            problem.alias("problem"),
            F.when(problem.isNotNull(), F.col("path")).alias("path"),
        )
    )


def parse(splits: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse splits into typed rows without a shuffle, storing unknown columns in the ``extras`` map.

    Errors are emitted as rows with ``problem`` and the file's ``path``. A file's status is known only after
    all its splits are parsed, so the caller must filter out rejected files. A header with unknown columns
    is also emitted as a row, and only these rows have ``extra_names``.
    """
    extra_fields = F.map_filter("extras", lambda name, _: ~name.isin(dataset.headers))
    extracted = (
        _extract_text_columns(splits, dataset)
        .withColumn(
            "extras", F.transform_values(extra_fields, lambda _, field: unquoted(field))
        )
        .withColumn("extras", clean_map_values("extras"))
    )
    cleaned = clean_columns(extracted).withColumn(
        "any_extra", F.array_max(F.map_values("extras"))
    )
    non_empty = drop_empty_rows(cleaned, ignore=["file_id", "extras"]).drop("any_extra")
    return coerce_columns(
        non_empty, {f.name: f.coercion for f in dataset.fields if f.coercion}
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected file with its reason. Structural errors take priority over header errors."""
    is_header_error = F.col("problem").isin(HEADER_COLLISION, MISSING_COLUMN)
    return (
        parsed.filter(F.col("problem").isNotNull())
        .groupBy("file_id", "path")
        .agg(F.min(F.struct(is_header_error, "problem"))["problem"].alias("reason"))
    )


def flatten_extras(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten the ``extras`` map into one column per name, prefixing empty or conflicting names with '_'.

    Normalised headers never start with an underscore, so the resulting column names are unique.
    """
    reserved = {name.upper() for name in (*rows.columns, "")}
    columns = (
        F.try_element_at("extras", F.lit(n)).alias(f"_{n}" if n in reserved else n)
        for n in names
    )
    return rows.select("*", *columns).drop("extras")


class ValidatedDay:
    """The validated layer for one dataset and day. A rerun overwrites only this day's tables."""

    def __init__(
        self, spark: SparkSession, validated_dir: str, dataset: Dataset, day: date
    ):
        self.spark = spark
        self.dataset = dataset
        self.day = day
        self.folder = f"{validated_dir}/ingest_date={day}/{dataset.name}"
        self.parsed = Table(spark, f"{self.folder}/parsed")

    def csv(self, name: str) -> Table:
        """Return the day's CSV output table with the given name."""
        return Table(self.spark, f"{self.folder}/{name}", "csv")

    def parse_landed(self, landing_dir: str) -> None:
        """Parse the day's landed files once and write them to Parquet for downstream steps."""
        files = FileSet.of(
            list_deliveries_for_date(
                self.spark, landing_dir, self.day, self.dataset.name
            )
        )
        self.parsed.replace(parse(read_splits(files), self.dataset))

    @cached_property
    def _accepted(self) -> DataFrame:
        parsed = self.parsed.read()
        rejected = (
            parsed.filter(F.col("problem").isNotNull()).select("file_id").distinct()
        )
        rejected_ids = [row.file_id for row in rejected.take(_MAX_LISTED_REJECTS + 1)]
        if len(rejected_ids) <= _MAX_LISTED_REJECTS:
            accepted = parsed.filter(~F.col("file_id").isin(rejected_ids))
        else:
            counts = F.count("*").alias("n_rows"), F.count("problem").alias(
                "n_problems"
            )
            rejected_lookup = Lookup(
                parsed.groupBy("file_id").agg(*counts).filter("n_problems > 0"),
                "file_id",
            )
            accepted = rejected_lookup.attach(parsed, "n_problems").filter(
                F.col("n_problems").isNull()
            )
        return accepted.withColumn("ingest_date", F.lit(self.day))

    @cached_property
    def _extra_names(self) -> list[str]:
        headers = self._accepted.filter(F.col("extra_names").isNotNull())
        return sorted(
            name
            for (name,) in headers.select(F.explode("extra_names")).distinct().collect()
        )

    def _records(self) -> DataFrame:
        records = self._accepted.filter(F.col("extra_names").isNull())
        return records.select("file_id", *self.dataset.columns, "ingest_date", "extras")

    def rows(self) -> DataFrame:
        """Return the rows of accepted files with ``file_id``, the known columns and ``ingest_date``."""
        return self._records().drop("extras")

    def rows_with_extras(self) -> DataFrame:
        """Return :meth:`rows` plus every extra column found in the headers of accepted files."""
        return flatten_extras(self._records(), self._extra_names)
