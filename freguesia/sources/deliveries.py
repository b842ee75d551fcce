"""List and unpack delivered files.

Raw, drop and landing folders share one layout: ``[ingest_date=YYYY-MM-DD/]<dataset>/<file>``, with
optional subfolders below the dataset. A file outside a date partition is treated as delivered today.
"""

import fnmatch
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.operators.expand import SMALL_INPUT_BATCHES, expand_rows
from freguesia.runtime import session_defaults, create_small_df
from freguesia.sources import listing
from freguesia.sources.blobs import write_file
from freguesia.sources.hadoop import HadoopPath

METADATA_SUFFIX = ".meta.json"

# Any partition column name is accepted, so that existing layouts such as data=2024-02-01 can be read.
_DATE_PARTITION_PATTERN = r"\w+=(\d{4}-\d\d-\d\d)"
_DELIVERY_PATH_PATTERN = (
    rf"(?s)^(?:{_DATE_PARTITION_PATTERN}/)?+([^/]+)/((?:file_id=(-?\d+)\.)?(.*))"
)
_UNSAFE_FILE_NAME_PATTERN = re.compile(
    r"^[._]|[\x00-\x1f%+/\\:=*?\[\]{}]|\.(?=(meta\.json|_COPYING_)$)"
)
# File names are limited to 255 bytes, which must also fit the id prefix and the metadata suffix.
_MAX_NAME_BYTES = 200


def list_date_partitions(
    spark: SparkSession, root: str, dataset: str | None = None
) -> dict[date, str]:
    """Return the date partitions of ``root``, oldest first, optionally only those containing ``dataset``."""
    folder = HadoopPath(spark, root)
    partitions = {
        date.fromisoformat(match[1]): f"{folder.uri}/{name}"
        for name in folder.subfolders()
        if (match := re.fullmatch(_DATE_PARTITION_PATTERN, name))
        and (dataset is None or folder.exists(f"{name}/{dataset}"))
    }
    return dict(sorted(partitions.items()))


def get_latest_partition_date(spark: SparkSession, root: str, dataset: str) -> date:
    """Return the date of the latest partition under ``root`` that contains the dataset."""
    partitions = list_date_partitions(spark, root, dataset)
    if not partitions:
        raise FileNotFoundError(
            f"No dated folder with the dataset '{dataset}' in {root}."
        )
    return max(partitions)


def parse_delivery_paths(
    files: DataFrame, root_uri: str, today: date | None
) -> DataFrame:
    """Parse ``ingest_date``, ``dataset``, ``file_name`` and ``file_id`` from each ``path``.

    The id comes from the ``file_id=N.`` prefix written by :func:`unpack_archive`, falling back to a hash
    of the other three. Ingest metadata files and files outside a dataset folder are excluded.
    """
    relative_path = F.substr("path", F.lit(len(root_uri) + 2))

    def extract(group: int) -> Column:
        return F.nullif(
            F.regexp_extract(relative_path, _DELIVERY_PATH_PATTERN, group), F.lit("")
        )

    def decode_name(name: Column) -> Column:
        decoded = F.try_url_decode(F.regexp_replace(name, r"/\+|^\+\z", ""))
        return F.coalesce(F.when(extract(4).isNotNull(), decoded), name)

    ingest_date = F.coalesce(extract(1).try_cast("date"), F.lit(today))
    return files.filter(
        relative_path.rlike(_DELIVERY_PATH_PATTERN)
        & ~relative_path.endswith(METADATA_SUFFIX)
    ).select(
        F.coalesce(
            extract(4).try_cast("bigint"),
            F.xxhash64(ingest_date, extract(2), extract(3)),
        ).alias("file_id"),
        ingest_date.alias("ingest_date"),
        decode_name(extract(2)).alias("dataset"),
        F.coalesce(decode_name(extract(5)), F.lit("")).alias("file_name"),
        F.concat_ws("/", extract(2), extract(3)).alias("relative_path"),
        *files.columns,
    )


def _list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    roots = create_small_df(
        spark, [(folder, None) for folder in folders], "path string, changed_at bigint"
    )
    return (
        listing.walk(roots, len(folders))
        .filter(F.col("kind") == listing.FILE)
        .select("path", "n_bytes")
    )


def list_deliveries(
    spark: SparkSession,
    root: str,
    today: date | None,
    patterns: Mapping[str, str] | None = None,
    since: date = date.min,
) -> DataFrame:
    """Return one row per file under ``root``, listing the folders on the executors.

    ``patterns`` maps the datasets to include to a glob pattern for their file names. Partitions dated
    before ``since`` are pruned.
    """
    root_uri = HadoopPath(spark, root).uri
    partition_uris = [
        folder
        for day, folder in list_date_partitions(spark, root).items()
        if day >= since
    ]
    folders = [
        f"{parent}/{name}"
        for parent in (root_uri, *partition_uris)
        for name in HadoopPath(spark, parent).subfolders()
        if not re.fullmatch(rf"{_DATE_PARTITION_PATTERN}|[._].*", name)
        and (patterns is None or name in patterns)
    ]

    def filter_by_pattern(relative_path: str) -> Iterator[tuple]:
        dataset, *_, name = relative_path.split("/")
        if fnmatch.fnmatchcase(name, patterns[dataset]):
            yield ()

    files = parse_delivery_paths(_list_files(spark, folders), root_uri, today)
    return (
        files
        if patterns is None
        else expand_rows(files, filter_by_pattern, ["relative_path"], "struct<>")
    )


def list_deliveries_for_date(
    spark: SparkSession, root: str, day: date, dataset: str
) -> DataFrame:
    """List the files of one dataset and day, with the same schema as :func:`list_deliveries`."""
    folder = list_date_partitions(spark, root).get(day)
    files = _list_files(spark, [f"{folder}/{dataset}"] if folder else [])
    return parse_delivery_paths(files, HadoopPath(spark, root).uri, day)


def _sanitize_file_name(name: str) -> str:
    """Percent-encode a name to prevent path traversal and hidden files. Split long names into '+' subfolders."""
    encoded = _UNSAFE_FILE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if len(encoded.encode()) <= _MAX_NAME_BYTES:
        return encoded or "+"
    chunk_size = _MAX_NAME_BYTES // 4
    return "/+".join(
        encoded[start : start + chunk_size]
        for start in range(0, len(encoded), chunk_size)
    )


def unpack_archive(archive: DataFrame, root: str) -> int:
    """Write archived deliveries as files under their date partition and dataset; return the file count.

    The table has ``file_id``, ``ingest_date``, ``dataset``, ``file_name`` and ``file_bytes``. Names are
    untrusted input, so they are escaped with an encoding that :func:`parse_delivery_paths` reverses.
    """
    root_uri = HadoopPath(archive.sparkSession, root).uri

    def unpack_file(
        file_id: int, day: date, dataset: str, name: str, content: bytes
    ) -> Iterator[tuple]:
        path = f"{root_uri}/ingest_date={day}/{_sanitize_file_name(dataset)}/file_id={file_id}.{_sanitize_file_name(name)}"
        write_file(path, [content])
        yield (path,)

    columns = ["file_id", "ingest_date", "dataset", "file_name", "file_bytes"]
    with session_defaults(archive.sparkSession, SMALL_INPUT_BATCHES):
        return expand_rows(
            archive, unpack_file, columns, "path string", carry=[]
        ).count()
