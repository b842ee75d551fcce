"""Read CSV files with different encodings and headers in a single scan.

Spark's CSV source applies one header and one encoding to all files, cannot split files with multiline
fields, and does not report which files are malformed. This module divides each file into *splits*, small
CSV chunks that each start with the file's header, and parses them with SQL string functions.

Records end at LF or CRLF and blank lines between them are skipped. A field that starts with a double
quote may contain commas, line breaks and doubled quotes; any other quote or backslash is literal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import rounded_share
from freguesia.functions.text import missing_to_null
from freguesia.operators.cleaning import compute_once
from freguesia.operators.expand import expand_rows
from freguesia.runtime import checkpoint_with_metrics, estimate_task_count
from freguesia.sources.blobs import read_ranges
from freguesia.sources.csv_layout import (
    LATIN_1,
    SPLIT_BYTES,
    UNCLOSED_QUOTE,
    UTF_8,
    SplitRange,
    get_block_size,
    find_ranges,
    ranges_of_file,
)

NO_HEADER = "no_header"
TOO_MANY_FIELDS = "too_many_fields"

_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10

_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+"
_FIELD = rf'(?:"{_IN_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# Fast path: most records are a line without quotes, which is cheaper to match whole than field by field.
_PLAIN_LINE = r'[^"\r\n]*+(?=\r?\n)'
# If no complete record matches, a quote is unclosed and the remaining text is captured as one record.
_NEXT_RECORD = (
    rf"(?s)\G{_BLANK_LINES}(?![ \t]*+\z)({_PLAIN_LINE}|{_RECORD}|.++)(?:\r?\n|\z)"
)
_QUOTED_FIELD = rf'(?s)^"({_IN_QUOTES})"(.*)'


@dataclass(frozen=True)
class FileSet:
    """A checkpointed file listing (``file_id``, ``path``, ``n_bytes``, etc.) with size statistics."""

    files: DataFrame
    n_files: int
    n_bytes: int
    largest: int

    @classmethod
    def of(cls, files: DataFrame) -> "FileSet":
        checkpointed, metrics = checkpoint_with_metrics(
            files,
            n_files=F.count("*"),
            n_bytes=F.sum("n_bytes"),
            largest=F.max("n_bytes"),
        )
        return cls(
            checkpointed, **{name: value or 0 for name, value in metrics.items()}
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` based on the total size of these files plus a per-file open cost."""
        cost_bytes = self.n_bytes + self.n_files * _OPEN_COST_BYTES
        return df.repartition(
            estimate_task_count(df.sparkSession, cost_bytes, _BYTES_PER_TASK)
        )


def _detect_encoding(content_col: str) -> Column:
    return F.when(F.is_valid_utf8(F.col(content_col).cast("string")), UTF_8).otherwise(
        LATIN_1
    )


def read_splits(file_set: FileSet, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read files as one row per split: ``file_id``, ``path``, ``encoding``, ``fault`` and ``content``.

    A small file is a single split; the splits of a large file are read and parsed in parallel. Data after
    an unclosed quote is not read, and is reported as an empty split with ``fault`` set.
    """
    keys = ["file_id", "path"]
    null_string = F.lit(None).cast("string")
    is_small = F.col("n_bytes") <= piece_bytes
    full_range = (null_string, F.lit(0), F.lit(0), "n_bytes", null_string)
    ranges = (
        file_set.files.filter(is_small)
        .select(*keys, *full_range)
        .toDF(*keys, *SplitRange._fields)
    )
    if file_set.largest > piece_bytes:
        large_file_ranges = expand_rows(
            file_set.spread(file_set.files.filter(~is_small)),
            partial(ranges_of_file, piece_bytes=piece_bytes),
            ["path"],
            "encoding string, header_end bigint, start bigint, end bigint, fault string",
            carry=keys,
        )
        ranges = ranges.unionByName(large_file_ranges)

    def read_split(
        path: str, header_end: int, start: int, end: int
    ) -> Iterator[tuple[bytes]]:
        yield (read_ranges(path, (0, header_end), (start, end)),)

    input_cols = ["path", "header_end", "start", "end"]
    passthrough_cols = [*keys, "encoding", "fault"]
    splits = expand_rows(
        file_set.spread(ranges),
        read_split,
        input_cols,
        "content binary",
        passthrough_cols,
    )
    return splits.withColumn(
        "encoding", F.coalesce("encoding", _detect_encoding("content"))
    )


def split_archived_files(
    archive: DataFrame, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split the files stored in the ``file_bytes`` column. Only splits of large files are shuffled."""

    def split_content(content: bytes) -> Iterator[tuple]:
        block_size = get_block_size(piece_bytes)
        blocks = (
            content[start : start + block_size]
            for start in range(0, len(content), block_size)
        )
        for encoding, header_end, start, end, fault in find_ranges(blocks):
            yield encoding, fault, content[:header_end] + content[start:end]

    is_small = F.octet_length("file_bytes") <= piece_bytes
    schema = "encoding string, fault string, content binary"
    splits = expand_rows(
        archive.filter(~is_small),
        split_content,
        ["file_bytes"],
        schema,
        carry=["file_id"],
    )
    whole_file_cols = (
        "file_id",
        _detect_encoding("file_bytes"),
        F.lit(None).cast("string"),
        "file_bytes",
    )
    return splits.hint("rebalance").union(
        archive.filter(is_small).select(*whole_file_cols)
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes; return null if a quote is unclosed."""
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"^{_RECORD}\z"), quoted
    )


def with_header(splits: DataFrame) -> DataFrame:
    """Decode each split, replacing ``content`` with the ``records`` and ``header`` arrays."""
    body = F.when(
        F.startswith("content", F.lit(b"\xef\xbb\xbf")), F.substr("content", F.lit(4))
    ).otherwise(F.col("content"))
    text = F.when(F.col("encoding") == UTF_8, body.cast("string")).otherwise(
        F.decode(body, "ISO-8859-1")
    )
    return (
        splits.withColumn("records", F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1))
        .withColumn("header", F.transform(_fields(F.get("records", 0)), unquoted))
        .drop("content")
    )


def explode_records(decoded: DataFrame) -> DataFrame:
    """Explode :func:`with_header` output to one row per record, with ``is_header``, ``fields`` and ``problem``.

    Any parse error makes the whole file unreadable. A file without records still yields one row. Callers
    apply :func:`unquoted` to each field, as a lambda over the array would disable Spark's codegen here.
    """
    records = decoded.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    problem = (
        F.when(F.col("record_no").isNull(), F.coalesce("fault", F.lit(NO_HEADER)))
        .when(F.col("fields").isNull(), UNCLOSED_QUOTE)
        .when(F.array_size("fields") > F.array_size("header"), TOO_MANY_FIELDS)
    )
    return (
        compute_once(records.drop("records"), {"fields": _fields(F.col("record"))})
        .withColumns(
            {"is_header": F.coalesce("record_no", F.lit(0)) == 0, "problem": problem}
        )
        .drop("record", "record_no", "fault")
    )


def get_readable_headers(splits: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``header`` for each file that has no parse errors."""
    return (
        explode_records(with_header(splits))
        .filter(F.col("is_header") | F.col("problem").isNotNull())
        .groupBy("file_id")
        .agg(
            F.any_value("header").alias("header"),
            F.count("problem").alias("n_problems"),
        )
        .filter(F.col("n_problems") == 0)
        .drop("n_problems")
    )


def profile_files(splits: DataFrame) -> DataFrame:
    """Return one row per file with either its ``problem`` or its ``encoding``, ``n_rows`` and ``columns``.

    ``columns`` lists ``column_no``, ``raw_name``, ``n_null`` and ``null_share`` for each header field.
    A value counts as null if it is absent from a short record, is empty, or exactly matches a null marker.
    """
    is_header = F.col("is_header")
    fields = F.when(F.col("problem").isNull(), F.col("fields"))
    field_counts = (
        explode_records(with_header(splits))
        .select("*", F.posexplode_outer(fields).alias("position", "field"))
        .withColumn("field", unquoted(F.col("field")))
        .groupBy(
            "file_id",
            "position",
            "problem",
            F.when(is_header, F.col("field")).alias("raw_name"),
            F.when(is_header, F.col("encoding")).alias("encoding"),
        )
        .agg(
            F.count_if(~is_header).alias("n_fields"),
            F.count_if(~is_header & missing_to_null("field").isNotNull()).alias(
                "n_values"
            ),
        )
    )
    # Both collected lists are bounded: at most one entry per header field.
    names = F.when(F.col("raw_name").isNotNull(), F.struct("position", "raw_name"))
    non_null_counts = F.when(F.col("n_values") > 0, F.struct("position", "n_values"))
    file_stats = field_counts.groupBy("file_id").agg(
        F.min("problem").alias("problem"),
        F.max("encoding").alias("encoding"),
        F.max("n_fields").alias("n_rows"),
        F.sort_array(F.collect_list(names)).alias("names"),
        F.map_from_entries(F.collect_list(non_null_counts)).alias("n_values"),
    )

    def profile_column(header_field: Column) -> Column:
        n_null = F.col("n_rows") - F.coalesce(
            F.try_element_at("n_values", header_field["position"]), F.lit(0)
        )
        return F.struct(
            (header_field["position"] + 1).alias("column_no"),
            header_field["raw_name"].alias("raw_name"),
            n_null.alias("n_null"),
            rounded_share(n_null, F.col("n_rows")).alias("null_share"),
        )

    is_readable = F.col("problem").isNull()
    return file_stats.select(
        "file_id",
        "problem",
        F.when(is_readable, F.col("encoding")).alias("encoding"),
        F.when(is_readable, F.col("n_rows")).alias("n_rows"),
        F.when(is_readable, F.transform("names", profile_column)).alias("columns"),
    )
