"""Basic, shuffle-free cleaning of a raw table: column names, whitespace, empty rows and types."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.text import missing_to_null, quoted, strip, upper_snake_name

Coercion = Callable[[str], Column]


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Raise a descriptive ``ValueError`` before any job runs if a required column is missing."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise ValueError(
            f"Required column {', '.join(missing)} is absent; found {df.columns}."
        )
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to UPPER_SNAKE case; raise ``ValueError`` if the new names collide."""
    source_names = defaultdict(list)
    for name in df.columns:
        source_names[upper_snake_name(name)].append(name)
    if collisions := {new: old for new, old in source_names.items() if len(old) > 1}:
        raise ValueError(f"Column names collide once normalised: {collisions}.")
    return df.toDF(*source_names)


def clean_columns(df: DataFrame) -> DataFrame:
    """Trim every string column and convert blanks and missing-value markers to null."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    trimmed = df.withColumns({name: strip(name) for name in string_columns})
    return trimmed.withColumns({name: missing_to_null(name) for name in string_columns})


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that are used in downstream filters.

    Predicate pushdown inlines the expression into the filter once per reference. That repeats the
    work and can make the generated method too large for the JVM to compile. A filter on a generator's
    output cannot be pushed below it, so the values are routed through a single-row generator.
    """
    if not columns:
        return df
    computed = df.withColumns(dict(columns))
    other_columns = [quoted(name) for name in computed.columns if name not in columns]
    with_barrier = computed.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
    return with_barrier.selectExpr(*map(quoted, computed.columns))


def is_empty_row(df: DataFrame, ignore: Collection[str] = ()) -> Column:
    """Return a condition that is true when every column not in ``ignore`` is null."""
    return F.expr(
        " AND ".join(
            f"{quoted(name)} IS NULL" for name in df.columns if name not in ignore
        )
    )


def drop_empty_rows(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Drop the rows that match :func:`is_empty_row`."""
    flagged = compute_once(df, {"_is_empty": is_empty_row(df, ignore)})
    return flagged.filter("NOT _is_empty").drop("_is_empty")


def coerce_columns(df: DataFrame, coercions: Mapping[str, Coercion]) -> DataFrame:
    """Cast the listed columns that exist in ``df``. Invalid values become null; no rows are dropped."""
    coerced_columns = {
        name: coerce(name) for name, coerce in coercions.items() if name in df.columns
    }
    return compute_once(df, coerced_columns)
