"""Tests for reading CSV deliveries. All files, including the malformed ones, are synthetic."""

import itertools
import os
import random
import tracemalloc
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freguesia.functions.text import MISSING_MARKERS
from freguesia.plans.landing import land
from freguesia.runtime import create_small_df
from freguesia.sources import csv_files, csv_layout, listing
from freguesia.sources.csv_files import FileSet
from freguesia.sources.deliveries import list_deliveries, unpack_archive
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

FIELDS = [
    b"a",
    b"",
    b" ",
    b"NA",
    b"s\xc3\xa3o",
    b'"x,y"',
    b'"l1\nl2\r\n\n"',
    b'"q""q"',
    b'""',
    b'5"',
    b'"a"b"',
    b"\\",
]
NOISE_BYTES = [b'"', b",", b"\n", b"\r", b"\r\n", b"\xe3", b" \t\n", b"\x00"]


def generate_random_csv(rng: random.Random) -> bytes:
    n_columns = rng.randint(1, 4)
    line_end = rng.choice([b"\n", b"\r\n"])
    records = [
        b",".join(rng.choices(FIELDS, k=n_columns)) for _ in range(rng.randint(0, 14))
    ]
    content = (
        rng.choice([b"", b"\xef\xbb\xbf"])
        + line_end.join(records)
        + rng.choice([b"", line_end])
    )
    for _ in range(rng.randint(0, 2)):
        pos = rng.randint(0, len(content))
        content = content[:pos] + rng.choice(NOISE_BYTES) + content[pos:]
    return content


FILES = [generate_random_csv(random.Random(seed)) for seed in range(600)]
PARSED_FILES = [brute_force.parse_csv_records(content) for content in FILES]


def values():
    return F.transform("fields", csv_files.unquoted)


def assert_profiles(splits) -> None:
    def build_profile(encoding, records):
        header, *data = records
        padded_rows = [record + [""] * len(header) for record in data]
        return (
            encoding,
            len(data),
            header,
            [
                sum(r[i] in MISSING_MARKERS for r in padded_rows)
                for i in range(len(header))
            ],
        )

    result = csv_files.profile_files(splits)
    assert_same_rows(
        result.select(
            "file_id", "encoding", "n_rows", "columns.raw_name", "columns.n_null"
        ),
        [
            (n, *(build_profile(*parsed) if parsed else [None] * 4))
            for n, parsed in enumerate(PARSED_FILES)
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> FileSet:
    root = tmp_path_factory.mktemp("deliveries")
    (root / "things").mkdir()
    for n, content in enumerate(FILES):
        (root / "things" / f"file_id={n}.random.csv").write_bytes(content)
    return FileSet.of(list_deliveries(spark, str(root), date(2024, 1, 1)))


@pytest.mark.parametrize("piece_bytes", [20, csv_files.SPLIT_BYTES])
def test_archived_file_parsing_matches_reference_parser(spark, piece_bytes):
    assert 200 < sum(map(bool, PARSED_FILES)) < 550
    archive = create_small_df(
        spark, enumerate(FILES), "file_id bigint, file_bytes binary"
    )
    splits = csv_files.split_archived_files(archive, piece_bytes)
    assert_profiles(splits)
    headers = [(n, parsed[1][0]) for n, parsed in enumerate(PARSED_FILES) if parsed]
    assert_same_rows(csv_files.get_readable_headers(splits), headers)


@pytest.mark.parametrize("piece_bytes", [1, 20, csv_files.SPLIT_BYTES])
def test_results_are_independent_of_split_size(stored, piece_bytes):
    splits = csv_files.read_splits(stored, piece_bytes)
    assert (splits.count() > 2 * len(FILES)) == (piece_bytes <= 20)
    assert_profiles(splits)
    records = csv_files.explode_records(csv_files.with_header(splits)).filter(
        "NOT is_header"
    )
    assert_same_rows(
        [
            row
            for row in collect_rows(records.select("file_id", values()))
            if PARSED_FILES[row[0]]
        ],
        [
            (n, record)
            for n, parsed in enumerate(PARSED_FILES)
            if parsed
            for record in parsed[1][1:]
        ],
    )


def test_long_field_is_not_truncated(spark):
    archive = create_small_df(
        spark,
        [(1, b'note\n"' + b'x""\n' * 200_000 + b'"')],
        "file_id int, file_bytes binary",
    )
    records = csv_files.explode_records(
        csv_files.with_header(csv_files.split_archived_files(archive))
    )
    assert collect_rows(records.select(values())) == [
        (["note"],),
        (['x"\n' * 200_000],),
    ]


def test_archived_file_names_round_trip_through_unpack_and_list(spark, tmp_path):
    names = [
        "n" * 255,
        "📱._/+" * 60,
        "a+b c%2F",
        "x._COPYING_",
        "x.meta.json",
        "..",
        "+",
        "",
    ]
    rows = [(n, date(2024, 1, 1), name[:8], name) for n, name in enumerate(names)]
    archive = create_small_df(
        spark,
        rows,
        "file_id bigint, ingest_date date, dataset string, file_name string",
    )
    assert unpack_archive(
        archive.withColumn("file_bytes", F.lit(b"")), str(tmp_path)
    ) == len(rows)
    assert_same_rows(
        list_deliveries(spark, str(tmp_path), date.max).select(archive.columns), rows
    )


@pytest.mark.parametrize("start", [b'a,"b\n', b'a,b\n1,2\n3,"4\n'])
def test_data_after_unclosed_quote_is_not_buffered(start):
    tracemalloc.start()
    ranges = list(
        csv_layout.find_ranges([start, *itertools.repeat(b"5,6\n" * 1000, 2000)])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ranges[-1].fault == csv_layout.UNCLOSED_QUOTE
    assert peak_bytes < 100_000 and all(
        split.end - split.start < 10 for split in ranges
    )


def test_reports_record_exceeding_max_split_size(monkeypatch):
    monkeypatch.setattr(csv_layout, "MAX_PIECE_BYTES", 100)
    errors = [
        split.fault
        for split in csv_layout.find_ranges(
            [b"a\n1\n", b"x" * 80, b"x" * 80, b"\n", b"2"]
        )
    ]
    assert errors == [None, csv_layout.RECORD_TOO_LONG, None]


def test_landing_caches_split_offsets_until_file_changes(spark, tmp_path, monkeypatch):
    (tmp_path / "raw/things").mkdir(parents=True)
    (tmp_path / "raw/things/good.csv").write_bytes(b"a,b\n" + b"1,2\n" * 500)
    (tmp_path / "raw/things/open.csv").write_bytes(b'a,b\n"' + b"1,2\n" * 500)
    files = list_deliveries(spark, str(tmp_path / "raw"), date(2024, 1, 1))
    manifest = land(
        files, str(tmp_path / "landing"), datetime.now(UTC), piece_bytes=100
    )
    assert_same_rows(
        manifest.select("n_rows", "problem"), [(500, None), (None, "unclosed_quote")]
    )

    landed_uri = manifest.filter("readable").first().bronze_path
    monkeypatch.setattr(csv_layout, "find_ranges", lambda blocks: ["searched again"])
    assert len(list(csv_layout.ranges_of_file(landed_uri, 100))) == 21
    Path(landed_uri.removeprefix("file:")).write_bytes(b"a\n" * 1002)
    assert csv_layout.ranges_of_file(landed_uri, 100) == ["searched again"]


def test_listing_runs_in_parallel_and_skips_unchanged_directories(spark, tmp_path):
    for n in range(12):
        (tmp_path / str(n)).mkdir()
        (tmp_path / str(n) / "old.csv").touch()
    for directory in (tmp_path, *tmp_path.iterdir()):
        os.utime(directory, (1, 1))
    root = create_small_df(
        spark, [(f"file:{tmp_path}", None)], "path string, changed_at bigint"
    )
    first_listing = listing.walk(root, 1)
    assert (
        first_listing.filter("kind = 'file'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )

    (tmp_path / "3" / "new.csv").touch()
    second_listing = listing.walk(first_listing.filter("kind = 'folder'"), 13)
    assert_same_rows(
        second_listing.groupBy("kind").count(), [("folder", 13), ("file", 2)]
    )
