"""Jobs that standardise city and product spellings, audit the matches and extend the dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from freguesia.jobs.inputs import CITY_DICTIONARY, Inputs, Outputs
from freguesia.operators import matching
from freguesia.operators.cleaning import clean_columns, coerce_columns
from freguesia.operators.matching import MATCH_THRESHOLD
from freguesia.operators.proposals import propose_entries
from freguesia.plans import (
    cities,
    city_discovery,
    customers,
    publishing,
    stores,
    transactions,
)
from freguesia.plans.cities import MATCH_COLUMNS
from freguesia.runtime import create_small_df


def standardize_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Standardise the latest snapshot's cities against the dictionary, leaving unmatched values unchanged.

    Returns one row per customer record, including duplicate IDs. The final rows, the mapping audit and the
    match rate are also written as CSV under the snapshot date.
    """
    inputs = Inputs(spark, data_dir)
    snapshot_date = customers.get_latest_snapshot_date(inputs.register)
    customers_df = customers.clean_customers(
        customers.get_snapshot(inputs.register, snapshot_date)
    )
    mapping = cities.city_mapping(customers_df, inputs.city_dictionary, threshold)
    outputs = Outputs(
        spark, Outputs(spark, out_dir).path(f"ingest_date={snapshot_date}/clientes")
    )
    typed_df = coerce_columns(customers_df, customers.COERCIONS)
    publishing.export_final_customers(outputs.csv, typed_df, mapping, threshold)
    return cities.with_city(customers_df, mapping).select(
        "id_pessoa", "ingest_date", "cidade", "cidade_normalizada", *MATCH_COLUMNS
    )


def standardize_city_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise cities against the most frequent names in the data, without a dictionary.

    Intended as a fallback for new sources. Cities outside the five most frequent are left unchanged.
    """
    customers_df = customers.clean_customers(Inputs(spark, data_dir).newest_snapshot)
    mapping = cities.city_mapping(customers_df, dictionary=None)
    return cities.with_city(customers_df, mapping).select(
        "id_pessoa", "cidade", *MATCH_COLUMNS
    )


def standardize_product(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Map each transaction's free-text product to a canonical name, leaving unmatched values unchanged.

    Returns one row per transaction. The final rows and the sorted product list are also written as CSV.
    """
    transactions_df = transactions.clean_transactions(Inputs(spark, data_dir).ledger)
    outputs = Outputs(spark, Outputs(spark, out_dir).path("transacoes"))
    mapping = transactions.build_product_mapping(transactions_df, threshold=threshold)
    standardized_df = publishing.export_final_transactions(
        outputs.csv, transactions_df, mapping
    )
    return standardized_df.select(
        "id_pessoa", "ingest_date", "produto", "produto_padronizado"
    )


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products after standardisation, with their row counts and spellings.

    Any value other than the two canonical names is unmatched, and the cube treats it as a separate product.
    """
    transactions_df = transactions.clean_transactions(Inputs(spark, data_dir).ledger)
    return transactions.get_distinct_products(
        transactions.build_product_mapping(transactions_df)
    )


def dictionary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city dictionary used for matching, with one name and position per match key.

    Lines without letters are skipped. Duplicate keys keep the last name and the first occurrence's position.
    """
    return matching.build_dictionary_keys(Inputs(spark, data_dir).read(CITY_DICTIONARY))


def infer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a fallback dictionary from the five most frequent city names in the latest snapshot.

    Names are title-cased before counting. A very frequent misspelling is treated as a valid name.
    """
    return cities.infer_city_names(
        customers.select_clean_city(Inputs(spark, data_dir).newest_snapshot)
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct city key across all snapshots against every dictionary entry.

    Returns one row per pair with a similarity score from 0 to 100, showing how close the other candidates were.
    """
    inputs = Inputs(spark, data_dir)
    return cities.score_all_pairs(
        customers.select_clean_city(inputs.register), inputs.city_dictionary
    )


def city_mapping_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every city spelling with its mapped name for manual review.

    Returns one row per spelling in the latest snapshot, also written as sorted CSV. Unmatched spellings have
    an empty match key and keep their best score.
    """
    audit_df = cities.audit_mapping(Inputs(spark, data_dir).city_mapping)
    Outputs(spark, out_dir).csv("city_mapping_audit").replace(audit_df)
    return audit_df


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's city match rate at different thresholds.

    Returns one row per snapshot and threshold from 70 to 100. The rate is over rows, not distinct spellings.
    """
    inputs = Inputs(spark, data_dir)
    return cities.compute_coverage_by_snapshot(
        customers.clean_customers(inputs.register), inputs.city_dictionary
    )


def city_review_queue(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """List the city keys that need manual review: near misses and ambiguous matches.

    Returns one row per key with its top two candidates and the number of affected customer rows.
    """
    inputs = Inputs(spark, data_dir)
    cities_df = customers.select_clean_city(inputs.newest_snapshot)
    return cities.find_uncertain_matches(cities_df, inputs.city_dictionary, threshold)


def product_mapping_audit(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """List every product spelling with its match and the associated transaction value.

    A high-value unmatched spelling needs a new dictionary entry; a low-scoring match may be a false positive.
    """
    transactions_df = Inputs(spark, data_dir).transactions("produto", "valor_transacao")
    return transactions.audit_products(transactions_df, threshold=threshold)


def store_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every store code with its canonical form to identify codes that lost their leading zeros.

    Other jobs compare codes as strings, so they treat any code that differs from its canonical form as a
    separate store.
    """
    return stores.audit_store_codes(
        Inputs(spark, data_dir).transactions("num_loja", "valor_transacao")
    )


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city keys into connected components, linking keys that differ by one letter.

    Returns one row per key across all snapshots. No dictionary is needed; each cluster is labelled with its
    most frequent key.
    """
    cities_df = customers.select_clean_city(Inputs(spark, data_dir).register)
    return city_discovery.cluster_spellings(matching.count_keys(cities_df, "cidade"))


def city_dictionary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the next twenty cities for the dictionary and report how many rows each would match.

    Each proposal is the most frequent key not matched by the dictionary or an earlier proposal.
    """
    inputs = Inputs(spark, data_dir)
    cities_df = customers.select_clean_city(inputs.newest_snapshot)
    return propose_entries(
        matching.match_spellings(cities_df, "cidade", inputs.city_dictionary)
    )


def product_dictionary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose products and abbreviations missing from the product list, most frequent first.

    Returns one row per proposal, as in :func:`city_dictionary_growth`.
    """
    transactions_df = clean_columns(Inputs(spark, data_dir).ledger)
    product_dictionary = matching.Dictionary.of(transactions.PRODUCTS)
    return propose_entries(
        matching.match_spellings(transactions_df, "produto", product_dictionary)
    )


def approx_city_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match city keys using blocking, for dictionaries too large for an all-pairs comparison.

    Returns one row per key. Reported scores are exact, but a few matches are missed. The numbers of scored
    and possible pairs are saved.
    """
    inputs = Inputs(spark, data_dir)
    matches_df, *pair_counts = city_discovery.match_by_blocking(
        matching.count_keys(customers.select_clean_city(inputs.register), "cidade"),
        matching.build_dictionary_keys(inputs.read(CITY_DICTIONARY)),
    )
    pair_counts_df = create_small_df(
        spark, [pair_counts], "n_pairs_scored bigint, n_pairs_possible bigint"
    )
    publishing.report(
        Outputs(spark, out_dir).table("pairs_scored"), pair_counts_df, "Pairs scored"
    )
    return matches_df


def learned_city_matcher(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn canonical city names and their variants from the data, and save them as a dictionary.

    Returns one row per key in the latest snapshot, with its inferred canonical key.
    """
    cities_df = customers.select_clean_city(Inputs(spark, data_dir).newest_snapshot)
    learned_df = city_discovery.learn_canonical_names(
        matching.count_keys(cities_df, "cidade")
    )
    Outputs(spark, out_dir).table("learned_cities").replace(
        city_discovery.build_learned_dictionary(learned_df, cities_df)
    )
    return learned_df
