"""Fuzzy matching of free-text values against an ordered dictionary of canonical names.

Only distinct spellings are scored. The source rows never leave the JVM: results are joined back
through a :class:`~freguesia.operators.lookup.Lookup`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.similarity import Outline, find_best_matches
from freguesia.functions.spelling import key_of, match_key, title_case
from freguesia.functions.text import WHITE_SPACE, strip
from freguesia.operators.cleaning import compute_once, require_columns
from freguesia.operators.expand import expand_rows
from freguesia.operators.lookup import Lookup, count_by
from freguesia.operators.tiles import PAIRS_PER_TILE, find_closest_entries
from freguesia.runtime import checkpoint, repartition_by_row_count

MATCH_THRESHOLD = 80

# A dictionary within both limits is serialized into the task closure; a larger one is joined.
MAX_TASK_LINES = 20_000
MAX_TASK_LINE_LENGTH = 500

# Above this many entries, scoring is expensive enough to justify repartitioning across all cores.
_CHEAP_ENTRIES = 4

_MATCH_COLUMNS = (
    "value_key string, place int, match_key string, canonical_name string, score double"
)


def build_dictionary_keys(lines: DataFrame) -> DataFrame:
    """Compute match keys for dictionary lines (``line_no``, ``line_text``), skipping those without letters.

    Deduplicates by match key, keeping the last name and the first line number.
    """
    names = lines.select("line_no", strip("line_text").alias("name"))
    return (
        compute_once(names, {"match_key": match_key("name")})
        .filter(F.col("match_key") != "")
        .groupBy("match_key")
        .agg(
            F.max_by("name", "line_no").alias("canonical_name"),
            F.min("line_no").cast("bigint").alias("first_line_no"),
        )
    )


@dataclass(frozen=True)
class Dictionary:
    """Canonical names by match key: the ordered dict ``names`` if small, otherwise the DataFrame ``keys``."""

    names: dict[str, str] | None = None
    keys: DataFrame | None = None

    @classmethod
    def of(cls, names: Iterable[str]) -> "Dictionary":
        """Build an in-memory dictionary from names, keyed as in :func:`build_dictionary_keys`."""
        names_by_key = {key_of(name): name.strip(WHITE_SPACE) for name in names}
        names_by_key.pop("", None)
        return cls(names=names_by_key)

    @classmethod
    def from_lines(
        cls, lines: DataFrame, max_task_lines: int = MAX_TASK_LINES
    ) -> "Dictionary":
        """Build a dictionary from a DataFrame of any size with ``line_no`` and ``line_text``."""
        lines = lines.filter(F.col("line_text").isNotNull())
        short_text = F.when(
            F.length("line_text") <= MAX_TASK_LINE_LENGTH, F.col("line_text")
        )
        head = lines.select("line_no", short_text.alias("name")).take(
            max_task_lines + 1
        )
        if len(head) <= max_task_lines and all(line.name is not None for line in head):
            return cls.of(line.name for line in sorted(head))
        return cls(keys=checkpoint(build_dictionary_keys(lines)))


def _rank_in_task(
    values: DataFrame, column: str, names: dict[str, str], keep: int | None
) -> DataFrame:
    entries = [Outline.of(key) for key in names]

    def rank_matches(value: str | None) -> Iterator[tuple]:
        value_key = key_of(value)
        if not value_key or not names:
            yield value_key, None, None, None, 0.0
        elif keep == 1 and value_key in names:
            yield value_key, 1, value_key, names[value_key], 100.0
        else:
            for rank, (key, score) in enumerate(
                find_best_matches(value_key, entries, keep), start=1
            ):
                yield value_key, rank, key, names[key], score

    if len(names) > _CHEAP_ENTRIES:
        values = repartition_by_row_count(values, PAIRS_PER_TILE / len(names))
    return expand_rows(values, rank_matches, [column], _MATCH_COLUMNS)


def _rank_by_tiles(
    values: DataFrame, column: str, keys: DataFrame, keep: int | None
) -> DataFrame:
    keyed = checkpoint(values.withColumn("value_key", match_key(column)))
    value_keys = keyed.select("value_key").filter(F.col("value_key") != "").distinct()
    keys = keys.select("first_line_no", "match_key", "canonical_name")
    if keep == 1:
        join_cond = F.col("value_key") == F.col("match_key")
        exact = value_keys.join(keys, join_cond).withColumn("score", F.lit(100.0))
        scored = find_closest_entries(
            value_keys.join(keys, join_cond, "left_anti"), keys, keep
        ).unionByName(exact)
    else:
        scored = find_closest_entries(value_keys, keys, keep)
    rank_window = Window.partitionBy("value_key").orderBy(
        F.desc("score"), "first_line_no"
    )
    ranked = scored.withColumn("place", F.row_number().over(rank_window))
    if keep:
        ranked = ranked.filter(F.col("place") <= keep)
    return keyed.join(ranked, "value_key", "left").select(
        *keyed.columns,
        "place",
        "match_key",
        "canonical_name",
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def rank_entries(
    values: DataFrame, column: str, dictionary: Dictionary, keep: int | None = None
) -> DataFrame:
    """Pair each row of ``values`` with its ``keep`` most similar dictionary entries (all by default).

    Adds the ``value_key`` of ``column`` and the entry's ``place`` (its rank from 1, with ties broken by
    dictionary order), ``match_key``, ``canonical_name`` and ``score``. If the key or the dictionary is
    empty, the value yields one row with null entry columns and score 0.
    """
    if dictionary.names is not None:
        return _rank_in_task(values, column, dictionary.names, keep)
    return _rank_by_tiles(values, column, dictionary.keys, keep)


def add_best_match(
    values: DataFrame,
    column: str,
    dictionary: Dictionary,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add each value's best dictionary entry, a ``matched`` flag and the resulting ``standard_name``."""
    is_matched = F.col("place").isNotNull() & (F.col("score") >= threshold)
    standard_name = F.when(is_matched, F.col("canonical_name")).otherwise(F.col(column))
    best_matches = rank_entries(values, column, dictionary, keep=1)
    return best_matches.withColumns(
        {"matched": is_matched, "standard_name": standard_name}
    )


def match_spellings(
    rows: DataFrame,
    column: str,
    dictionary: Dictionary,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return each distinct value of ``column`` with ``n_rows`` and the :func:`add_best_match` columns."""
    return add_best_match(
        count_by(require_columns(rows, column), column), column, dictionary, threshold
    )


def build_standard_name_lookup(
    rows: DataFrame,
    column: str,
    dictionary: Dictionary,
    into: str,
    threshold: float = MATCH_THRESHOLD,
) -> Lookup:
    """Build a lookup from each value of ``column`` to its standard name, aliased as ``into``."""
    matches = match_spellings(rows, column, dictionary, threshold)
    return Lookup(
        matches.select(column, "n_rows", F.col("standard_name").alias(into)), column
    )


def standardize(
    rows: DataFrame,
    column: str,
    dictionary: Dictionary,
    into: str,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add the column ``into`` with the canonical name for ``column``, or the original value if unmatched."""
    return build_standard_name_lookup(rows, column, dictionary, into, threshold).attach(
        rows, into
    )


def count_keys(rows: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` and ``n_spellings`` for each non-empty match key (``value_key``) of a column."""
    return (
        compute_once(count_by(rows, column), {"value_key": match_key(column)})
        .filter(F.col("value_key") != "")
        .groupBy("value_key")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_spellings"))
    )


def rank_entries_by_key(
    rows: DataFrame, column: str, dictionary: Dictionary, keep: int | None = None
) -> DataFrame:
    """Apply :func:`rank_entries` to each distinct non-empty match key of a column, including ``n_rows``."""
    keys = count_keys(rows, column).select(F.col("value_key").alias("_key"), "n_rows")
    ranked = rank_entries(keys, "_key", dictionary, keep)
    return ranked.filter(F.col("place").isNotNull()).drop("_key")


def get_most_frequent_names(rows: DataFrame, column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent title-cased values as ``rank_no``, ``name`` and ``n_rows``."""
    sort_order = (F.desc("n_rows"), F.asc("name"))
    return (
        count_by(rows, column)
        .filter(F.col(column).isNotNull())
        .groupBy(title_case(column).alias("name"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
            "name",
            "n_rows",
        )
    )
