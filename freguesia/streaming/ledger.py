"""Streaming jobs on raw transactions.

These jobs use no watermark: rows arrive months late and some are dated decades ahead, so a watermark would
drop data. Every result is built from sums, minima and maxima, which are independent of arrival order.
Each function starts a query that writes under ``out_dir``; see :func:`freguesia.streaming.runner.start`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.measures import sum_counts, sum_money
from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.lookup import (
    BATCH_BROADCAST_BYTES,
    Lookup,
    count_by,
    filter_by_batch_keys,
)
from freguesia.operators.quality import flag_orphans
from freguesia.plans import activity, gold, transactions
from freguesia.plans.gold import OVERALL
from freguesia.runtime import checkpoint, run_concurrently
from freguesia.streaming.runner import StreamingTable, start
from freguesia.streaming.sinks import AppendSink, KeyedRows, RunningTotalsSink

SCHEMA = """
    id_pessoa bigint, data_transacao string, produto string, valor_transacao string, num_loja string,
    ingest_date date
"""


def _with_orphan_flag(accounts_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_orphan`` to a batch's accounts, joining only the customers that appear in the batch."""
    accounts_df = checkpoint(accounts_df)
    batch_customers_df = filter_by_batch_keys(
        customers, accounts_df, "id_pessoa", BATCH_BROADCAST_BYTES
    )
    # Force a sort-merge join: the ids compress well, so Spark would underestimate them and broadcast in every batch.
    return flag_orphans(accounts_df, batch_customers_df.hint("merge"), "id_pessoa")


def silver_transactions(
    raw: DataFrame, customers: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTable:
    """Append cleaned, typed and standardised rows, with ``is_orphan`` set for ids not in ``customers``."""

    def prepare_batch(batch_df: DataFrame, _: int) -> DataFrame:
        accounts_df = count_by(batch_df, "id_pessoa")
        silver_df, orphan_lookup = run_concurrently(
            batch_df.sparkSession,
            lambda: transactions.silver(batch_df),
            lambda: Lookup(
                _with_orphan_flag(accounts_df, customers).filter("is_orphan"),
                "id_pessoa",
            ),
        )
        return orphan_lookup.attach(silver_df, "is_orphan").fillna({"is_orphan": False})

    sink = AppendSink(raw.sparkSession, f"{out_dir}/table")
    return StreamingTable(
        [start(raw, sink, f"{out_dir}/progress", prepare=prepare_batch, every=every)],
        sink.read,
    )


def rfv_segments(
    raw: DataFrame,
    out_dir: str,
    rules: RfvRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingTable:
    """Maintain each buyer's RFV scores and segment. Each batch upserts only the buyers it contains."""

    def prepare_batch(updates_df: DataFrame, _: int) -> DataFrame:
        return gold.score(updates_df, OVERALL, rules).select("id_pessoa", *OVERALL)

    purchases_df = transactions.extract_purchases(raw).filter(
        F.col("id_pessoa").isNotNull()
    )
    measures_df = gold.aggregate_measures(purchases_df, "id_pessoa")
    sink = KeyedRows(raw.sparkSession, f"{out_dir}/table", "id_pessoa")
    query = start(
        measures_df,
        sink,
        f"{out_dir}/progress",
        prepare=prepare_batch,
        stateful=True,
        every=every,
    )
    return StreamingTable([query], sink.read)


def daily_product_sales(
    raw: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain sales totals per day and product group, tracking late-arriving rows separately as corrections.

    Purchases without a date are aggregated under a null date and filtered out on read.
    """

    def prepare_batch(batch_df: DataFrame, _: int) -> DataFrame:
        is_late = (
            F.coalesce(transactions.delivery_delay_days(), F.lit(0))
            > transactions.LATE_AFTER_DAYS
        )
        return (
            transactions.extract_purchases(batch_df, with_products=True)
            .groupBy(
                "data_transacao", transactions.product_group().alias("product_group")
            )
            .agg(
                F.count_if(~is_late).alias("n_on_time"),
                sum_money("valor_transacao", ~is_late).alias("on_time_value"),
                F.count_if(is_late).alias("n_late"),
                sum_money("valor_transacao", is_late).alias("late_value"),
            )
        )

    sink = RunningTotalsSink(
        raw.sparkSession, f"{out_dir}/table", ["data_transacao", "product_group"]
    )
    query = start(raw, sink, f"{out_dir}/progress", prepare=prepare_batch, every=every)
    return StreamingTable(
        [query], lambda: sink.read().filter(F.col("data_transacao").isNotNull())
    )


def deduplicate_transactions(
    raw: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTable:
    """Append each cleaned transaction once, regardless of how far apart its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if it has only been seen at the current batch's timestamp.
    """

    def prepare_batch(updates_df: DataFrame, _: int) -> DataFrame:
        return updates_df.filter(F.col("first_seen") == F.col("last_seen")).drop(
            "first_seen", "last_seen"
        )

    deduplicated_df = (
        transactions.clean_transactions(raw)
        .withColumn("seen", F.current_timestamp())
        .groupBy(*transactions.SOURCE_COLUMNS)
        .agg(
            F.min("ingest_date").alias("ingest_date"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    sink = AppendSink(raw.sparkSession, f"{out_dir}/table")
    query = start(
        deduplicated_df,
        sink,
        f"{out_dir}/progress",
        prepare=prepare_batch,
        stateful=True,
        every=every,
    )
    return StreamingTable([query], sink.read)


class _ActivitySessionStore(KeyedRows):
    """A sink that merges the purchases in a raw batch into each buyer's array of activity sessions.

    A batch with fewer rows than the table reads and upserts only its own buyers. A larger one writes a full
    snapshot, which is cheaper than finding its distinct buyers and needs no deduplication on the next read.
    """

    def __init__(self, spark: SparkSession, path: str, gap_days: int):
        super().__init__(spark, path, "id_pessoa")
        self._gap_days = gap_days

    def _merged(self, new_df: DataFrame, existing_df: DataFrame, how: str) -> DataFrame:
        fragments = F.concat(F.coalesce("spells", F.array()), "fragments")
        sessions = F.coalesce(
            activity.merge_spells(fragments, self._gap_days), "spells"
        )
        return new_df.join(existing_df.hint("merge"), "id_pessoa", how).select(
            "id_pessoa", sessions.alias("spells")
        )

    def take(self, batch_id: int, df: DataFrame) -> None:
        purchases_df = transactions.drop_missing_id_or_date(
            transactions.extract_purchases(df)
        )
        fragments_df = activity.build_spell_fragments(purchases_df, self._gap_days)
        if batch_id == 0:
            sessions = activity.merge_spells(F.col("fragments"), self._gap_days)
            self.take_whole(
                batch_id, fragments_df.select("id_pessoa", sessions.alias("spells"))
            )
        elif df.count() < self.n_rows_before(batch_id):
            super().take(
                batch_id, self._merged(fragments_df, self.before(batch_id, df), "left")
            )
        else:
            self.take_whole(
                batch_id, self._merged(fragments_df, self.before(batch_id), "full")
            )


def stream_activity_sessions(
    raw: DataFrame,
    out_dir: str,
    gap_days: int = activity.SPELL_GAP_DAYS,
    every: str | None = None,
) -> StreamingTable:
    """Maintain each buyer's activity sessions. A late-arriving purchase may extend a session or merge two.

    A buyer's sessions are stored in a single row, so upserting it also removes any sessions that were merged.
    Sessions are more than ``gap_days`` apart, so the date range bounds the number per buyer.
    """
    sink = _ActivitySessionStore(raw.sparkSession, f"{out_dir}/table", gap_days)
    # Prune columns up front, because a micro-batch includes every column of the stream, used or not.
    pruned_df = raw.select("id_pessoa", "data_transacao", "valor_transacao")
    query = start(pruned_df, sink, f"{out_dir}/progress", every=every)
    return StreamingTable(
        [query], lambda: sink.read().select("id_pessoa", F.inline("spells"))
    )


def quality_monitor(
    raw: DataFrame, customers: DataFrame, out_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain data quality counts per ingest date: empty rows, nulls, refunds, future dates and orphans."""

    def prepare_batch(batch_df: DataFrame, _: int) -> DataFrame:
        is_non_empty = ~F.col("is_empty")
        metric_conditions = {
            "n_rows": F.lit(True),
            "n_empty": F.col("is_empty"),
            "n_null_id": is_non_empty & F.col("id_pessoa").isNull(),
            "n_null_date": is_non_empty & F.col("data_transacao").isNull(),
            "n_null_amount": is_non_empty & F.col("valor_transacao").isNull(),
            "n_negative": F.col("valor_transacao") < 0,
            "n_future": transactions.delivery_delay_days() < 0,
        }
        accounts_df = (
            transactions.cast_keeping_empty_rows(batch_df)
            .groupBy("ingest_date", "id_pessoa")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                )
            )
        )
        n_orphans = sum_counts(F.col("n_rows") - F.col("n_empty"), F.col("is_orphan"))
        return (
            _with_orphan_flag(accounts_df, customers)
            .groupBy("ingest_date")
            .agg(
                *(F.sum(name).alias(name) for name in metric_conditions),
                n_orphans.alias("n_orphans"),
            )
        )

    sink = RunningTotalsSink(raw.sparkSession, f"{out_dir}/table", ["ingest_date"])
    return StreamingTable(
        [start(raw, sink, f"{out_dir}/progress", prepare=prepare_batch, every=every)],
        sink.read,
    )
