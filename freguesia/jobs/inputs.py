"""Input tables and output locations for the jobs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.cleaning import clean_columns, coerce_columns
from freguesia.operators.lookup import Lookup
from freguesia.operators.matching import Dictionary
from freguesia.plans import cities, customers, gold, transactions
from freguesia.plans.publishing import SILVER_CUSTOMERS, SILVER_TRANSACTIONS
from freguesia.runtime import run_concurrently, new_scratch_path
from freguesia.sources.hadoop import HadoopPath
from freguesia.sources.tables import Table

LEDGER = "raw_transacoes"
REGISTER = "raw_clientes"
ARCHIVE = "raw_files"
INGEST_LOG = "ingest_log"
CITY_DICTIONARY = "canon_cidades"
RECEIPTS = "raw_recibos"
LANDED_FILES = "landed_files"
LANDING_LOG = "landing_log"
CONTACTS = "campaign_contacts"
ERASURE_REQUESTS = "erasure_requests"


class Inputs:
    """Reader for a directory of the raw tables above, each a Parquet file or directory named ``<table>.parquet``.

    If the directory contains published silver tables, as the pipeline's silver directory does, the analysis
    jobs read those. Otherwise they derive only the silver columns they need from the raw tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        if not HadoopPath(self.spark, self.path(table_name)).exists():
            raise FileNotFoundError(
                f"This job needs the table '{table_name}', which is not in {self.folder}."
            )
        return self.spark.read.parquet(self.path(table_name))

    def _published(self, table_name: str) -> DataFrame | None:
        table = Table(self.spark, f"{self.folder}/{table_name}")
        return table.read() if table.exists() else None

    @cached_property
    def ledger(self) -> DataFrame:
        """All raw transactions."""
        return self.read(LEDGER)

    @cached_property
    def register(self) -> DataFrame:
        """All raw customer snapshots."""
        return self.read(REGISTER)

    @cached_property
    def newest_snapshot(self) -> DataFrame:
        return customers.newest_snapshot(self.register)

    @cached_property
    def city_dictionary(self) -> Dictionary:
        return Dictionary.from_lines(self.read(CITY_DICTIONARY))

    @cached_property
    def city_mapping(self) -> Lookup:
        """Lookup from the latest snapshot's city spellings to their dictionary matches."""
        return cities.city_mapping(
            customers.clean_customers(self.newest_snapshot), self.city_dictionary
        )

    def transactions(self, *columns: str) -> DataFrame:
        """Return the given source columns for all transactions, regardless of amount. Only these are cast."""
        silver_df = self._published(SILVER_TRANSACTIONS)
        if silver_df is not None:
            return silver_df.select(*columns)
        return coerce_columns(
            transactions.clean_transactions(self.ledger).select(*columns),
            transactions.COERCIONS,
        )

    def n_ledger_rows(self) -> int:
        """Return an upper bound on the number of transactions without reading any columns."""
        silver_df = self._published(SILVER_TRANSACTIONS)
        return (self.ledger if silver_df is None else silver_df).count()

    def purchases(self, with_products: bool = False) -> DataFrame:
        silver_df = self._published(SILVER_TRANSACTIONS)
        if silver_df is None:
            return transactions.extract_purchases(self.ledger, with_products)
        return transactions.purchases(silver_df)

    def traceable_purchases(self, with_products: bool = False) -> DataFrame:
        """Return purchases that have both a customer ID (registered or not) and a date."""
        return transactions.drop_missing_id_or_date(self.purchases(with_products))

    def customers(self, with_cities: bool = False) -> DataFrame:
        """Return one row per current customer."""
        silver_df = self._published(SILVER_CUSTOMERS)
        if silver_df is not None:
            return silver_df
        typed_df = customers.cast_customers(self.newest_snapshot)
        return (
            customers.silver(typed_df, self.city_mapping)
            if with_cities
            else customers.deduplicate_snapshot(typed_df)
        )

    def loadable_snapshots(self) -> DataFrame:
        """Return all snapshots, deduplicated to one row per snapshot and customer."""
        return customers.deduplicate_by_snapshot(
            customers.cast_customers(self.register)
        )

    def scored_customers(
        self, rules: RfvRules = DEFAULT_RULES, with_cities: bool = False
    ) -> DataFrame:
        return gold.score_customers(
            self.customers(with_cities), self.purchases(), rules
        )

    def product_breakdown(self) -> gold.Breakdown:
        """Aggregate the measures by buyer and product."""
        if self._published(SILVER_TRANSACTIONS) is None:
            return gold.build_product_breakdown(
                self.purchases(),
                transactions.build_product_mapping(clean_columns(self.ledger)),
            )
        return gold.Breakdown.of(gold.aggregate_product_measures(self.purchases()))

    def ledger_summary(self) -> tuple[DataFrame, gold.Breakdown]:
        """Compute transaction counts (``n_rows``) per ID and measures per buyer and product in a single scan."""
        silver_df = self._published(SILVER_TRANSACTIONS)
        if silver_df is not None:
            return gold.split_summary(
                gold.summarize_transactions(silver_df, "produto_padronizado")
            )
        summary_df = gold.summarize_transactions(
            transactions.cast_transactions(self.ledger), "produto"
        )
        mapping = transactions.build_product_mapping(summary_df)
        return gold.split_summary(
            transactions.with_product(summary_df, mapping), mapping.n_keys
        )

    def gold_inputs(self) -> tuple[DataFrame, gold.Breakdown]:
        """Return customers with cities and per-product measures, running city and product matching concurrently."""
        load_customers = partial(self.customers, with_cities=True)
        return tuple(
            run_concurrently(self.spark, load_customers, self.product_breakdown)
        )


class Outputs:
    """Output directory for a job's tables."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def csv(self, name: str) -> Table:
        return Table(self.spark, self.path(name), "csv")
