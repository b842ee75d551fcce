"""Impact of ledger data quality issues on the scores: unparsed amounts, refunds and duplicate rows.

The standard tables parse only plain numbers, ignore refunds and count every duplicate. These reports show
what correcting the ledger would change, without modifying those tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_date, to_local_money, to_money
from freguesia.functions.measures import MONEY_TOTAL_TYPE, sum_counts, sum_money
from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.cleaning import compute_once
from freguesia.operators.lookup import count_by
from freguesia.plans import gold
from freguesia.plans.gold import OVERALL
from freguesia.plans.transactions import SOURCE_COLUMNS
from freguesia.runtime import spread_keys


def summarize_recoverable_amounts(cleaned_ledger: DataFrame) -> DataFrame:
    """Summarise, per store, the amounts that fail to cast and those recoverable using the local number format."""
    unparsed_text = F.when(
        to_money("valor_transacao").isNull(), F.col("valor_transacao")
    )
    failures = compute_once(cleaned_ledger, {"lost_text": unparsed_text}).filter(
        F.col("lost_text").isNotNull()
    )
    amount = F.col("amount")
    return (
        failures.withColumn("amount", to_local_money("lost_text"))
        .groupBy("num_loja")
        .agg(
            F.count("*").alias("n_lost"),
            F.count(amount).alias("n_recoverable"),
            sum_money(amount, amount > 0).alias("purchase_value"),
            sum_money(-amount, amount < 0).alias("refund_value"),
        )
    )


def _aggregate_refund_days(transactions: DataFrame, n_rows: int) -> DataFrame:
    """Count daily refunds and purchases for each (customer, amount) pair that has at least one refund."""
    amount = F.col("valor_transacao")
    return (
        transactions.filter(amount != 0)
        .groupBy(
            "id_pessoa",
            F.abs(amount).alias("amount"),
            F.col("data_transacao").alias("day"),
        )
        .agg(
            F.count_if(amount < 0).alias("n_refunds"),
            F.count_if(amount > 0).alias("n_purchases"),
        )
        .transform(spread_keys, n_rows, "id_pessoa", "amount")
        .withColumn(
            "has_refund",
            F.max("n_refunds").over(Window.partitionBy("id_pessoa", "amount")) > 0,
        )
        .filter("has_refund")
        .drop("has_refund")
    )


def _compute_refund_balances(daily_counts: DataFrame) -> DataFrame:
    """Add running counts of purchases and matched refunds, and daily unmatched refunds, per customer and amount."""
    date_window = Window.partitionBy("id_pessoa", "amount").orderBy("day")
    is_matchable = F.col("id_pessoa").isNotNull() & F.col("day").isNotNull()
    # The cumulative unmatched count is the running maximum of the excess of refunds over purchases.
    running_unmatched = F.greatest(
        F.max(F.col("refunded") - F.col("bought")).over(date_window), F.lit(0)
    )
    daily_unmatched = F.col("left_over") - F.lag("left_over", default=0).over(
        date_window
    )
    return (
        daily_counts.withColumns(
            {
                total: F.sum(F.when(is_matchable, F.col(count)).otherwise(0)).over(
                    date_window
                )
                for total, count in (
                    ("bought", "n_purchases"),
                    ("refunded", "n_refunds"),
                )
            }
        )
        .withColumn("left_over", running_unmatched)
        .withColumns(
            {
                "matched": F.col("refunded") - F.col("left_over"),
                "n_unmatched": F.when(is_matchable, daily_unmatched).otherwise(
                    F.col("n_refunds")
                ),
            }
        )
    )


def match_refunds(transactions: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return refunds by customer, date and amount, with the matched ``purchase_date`` or the reason for no match.

    Matching is FIFO: a refund consumes the customer's oldest unmatched purchase of the same amount, on or
    before the refund date. ``status`` is 'matched', 'no_purchase', 'no_id' or 'no_date'.

    The n-th matched refund pairs with the n-th purchase, so both running counts are stacked into one column of
    boundaries, and each interval between them pairs the next refund date with the next purchase date. This avoids
    a join, and a window has at most three rows per day. ``n_rows`` is the approximate number of transactions; it
    sizes the tasks and does not affect the result. If omitted, the transactions are counted.
    """
    daily_counts = _aggregate_refund_days(
        transactions, transactions.count() if n_rows is None else n_rows
    )
    day, null = F.col("day"), F.lit(None)
    boundaries = F.stack(
        F.lit(3),
        *("bought", null, day, null),
        *("matched", day, null, null),
        *(null, day, null, "n_unmatched"),
    ).alias("mark", "refund_date", "purchase_date", "n_refunds")
    window = Window.partitionBy("id_pessoa", "amount")
    desc_window = window.orderBy(F.desc_nulls_last("mark"))
    is_boundary = F.col("mark").isNotNull()
    interval_size = F.col("mark") - F.coalesce(
        F.lead("mark").over(desc_window), F.lit(0)
    )
    next_dates = {
        name: F.when(is_boundary, F.min(name).over(desc_window)).otherwise(F.col(name))
        for name in ("refund_date", "purchase_date")
    }
    status = (
        F.when(F.col("id_pessoa").isNull(), "no_id")
        .when(F.col("refund_date").isNull(), "no_date")
        .when(is_boundary, "matched")
        .otherwise("no_purchase")
    )
    return (
        _compute_refund_balances(daily_counts)
        .select("id_pessoa", "amount", boundaries)
        .withColumns(next_dates | {"n_refunds": F.coalesce("n_refunds", interval_size)})
        .filter(
            (F.col("n_refunds") > 0) & (F.col("refund_date").isNotNull() | ~is_boundary)
        )
        .select(
            "id_pessoa",
            "refund_date",
            "amount",
            status.alias("status"),
            "purchase_date",
            "n_refunds",
        )
    )


def restate_scores(
    customers: DataFrame, cleaned_ledger: DataFrame, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each customer's value and segment with those computed from a corrected ledger.

    The correction deduplicates rows, parses amounts in the local number format and subtracts refunds:
    restated = standard - resent + recovered - refunded, floored at 0.
    """
    deduplicated = compute_once(
        count_by(
            cleaned_ledger.filter(F.col("id_pessoa").isNotNull()), *SOURCE_COLUMNS
        ),
        {"day": to_date("data_transacao"), "plain": to_money("valor_transacao")},
    ).withColumn("amount", F.coalesce("plain", to_local_money("valor_transacao")))
    plain_amount, amount, day, n_rows = map(F.col, ("plain", "amount", "day", "n_rows"))
    corrections = {
        "resent_value": sum_money(plain_amount * (n_rows - 1), plain_amount > 0),
        "recovered_value": sum_money(amount, plain_amount.isNull() & (amount > 0)),
        "refunded_value": sum_money(-amount, amount < 0),
        "restated_value": F.greatest(sum_money(amount), F.lit(0)),
    }
    accounts = deduplicated.groupBy("id_pessoa").agg(
        F.max(F.when(plain_amount > 0, day)).alias("last_date"),
        sum_counts(n_rows, plain_amount > 0).alias("n_purchases"),
        sum_money(plain_amount * n_rows, plain_amount > 0).alias("purchase_value"),
        rules.recency_days(F.max(F.when(amount > 0, day))).alias("restated_recency"),
        F.count_if(amount > 0).alias("restated_frequency"),
        *(value.alias(name) for name, value in corrections.items()),
    )
    restated_score = rules.rfv_score(
        *(F.col(f"restated_{name}") for name in ("recency", "frequency", "value"))
    )
    return gold.score(
        customers.join(accounts, "id_pessoa", "left"), OVERALL, rules
    ).select(
        "id_pessoa",
        OVERALL.value,
        OVERALL.segment,
        *(
            F.coalesce(name, F.lit(0)).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in corrections
        ),
        rules.segment(restated_score).alias("restated_cluster"),
    )
