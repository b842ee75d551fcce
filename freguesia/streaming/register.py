"""Streaming job on raw customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.operators.matching import Dictionary
from freguesia.plans import cities, customers
from freguesia.runtime import checkpoint
from freguesia.streaming.runner import StreamingTable, start
from freguesia.streaming.sinks import AppendSink, KeyedRows

SCHEMA = """
    id_pessoa bigint, cidade string, nivel_cliente string, data_alteracao_nivel string, ingest_date date
"""


def stream_current_customers(
    raw: DataFrame, dictionary: Dictionary, out_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain one row per customer id, taken from its latest snapshot regardless of arrival order.

    The state for each id holds the minimum and maximum row on its latest ingest date. If they differ, the id is
    flagged ``in_conflict`` and its attributes are set to null. Rows with a null id are appended to ``without_id``.
    """
    typed_df = customers.cast_customers(raw)
    has_id = F.col("id_pessoa").isNotNull()
    attributes = F.struct(*customers.ATTRIBUTES).alias("values")
    latest_df = (
        typed_df.filter(has_id)
        .groupBy("id_pessoa")
        .agg(
            F.max(F.struct("ingest_date", attributes)).alias("greatest"),
            F.min(
                F.struct((-F.unix_date("ingest_date")).alias("age"), attributes)
            ).alias("least"),
        )
    )

    def prepare_batch(updates_df: DataFrame, _: int) -> DataFrame:
        in_conflict = F.col("least.values") != F.col("greatest.values")
        # Checkpoint because the result is read twice below and a stateful batch must be evaluated only once.
        current_df = checkpoint(
            updates_df.select(
                "id_pessoa",
                "greatest.ingest_date",
                in_conflict.alias("in_conflict"),
                *(
                    F.when(~in_conflict, F.col("least.values")[c]).alias(c)
                    for c in customers.ATTRIBUTES
                ),
            )
        )
        standardised_df = cities.city_mapping(current_df, dictionary).attach(
            current_df, "cidade_padronizada"
        )
        return standardised_df.select(
            [c.replace("cidade", "cidade_padronizada") for c in current_df.columns]
        )

    sink = KeyedRows(raw.sparkSession, f"{out_dir}/table", "id_pessoa")
    null_id_sink = AppendSink(raw.sparkSession, f"{out_dir}/without_id")
    queries = [
        start(
            latest_df,
            sink,
            f"{out_dir}/progress",
            prepare=prepare_batch,
            stateful=True,
            every=every,
        ),
        start(
            typed_df.filter(~has_id),
            null_id_sink,
            f"{out_dir}/progress_without_id",
            every=every,
        ),
    ]
    return StreamingTable(queries, sink.read)
