"""Edge cases for all five raw tables. All values, including the corrupted ones, are synthetic test data."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa

from tests.support import copy_tables, build_table_like

FIRST = date(2023, 5, 1)
SECOND = date(2023, 8, 1)
THIRD = date(2023, 11, 1)
NEWEST = date(2024, 2, 5)
EMPTY_SNAPSHOT_DATE = date(2023, 9, 1)
LONG_NOTE = "cliente pediu para anotar que " * 40

TRANSACTIONS = [
    # Values on the band boundaries, with an exact duplicate and a later redelivery.
    (1, "2024-01-02", "Vale Pré-Pago", "500", "007", date(2024, 1, 2)),
    (1, "2024-01-02", "Vale Pré-Pago", "500", "007", date(2024, 1, 2)),
    (1, " 2024-01-02\t", "Vale Pré-Pago\xa0", "500", "007", date(2024, 1, 10)),
    (1, "3/12/2023", "recarg dig", "49.99", "7", date(2023, 12, 10)),
    # Refunds, zero amounts and amounts that round to zero do not count as purchases.
    (2, "2024-01-31", "vale", "-10", "007", date(2024, 2, 1)),
    (2, "2024-01-31", "vale", "0", "007", date(2024, 1, 31)),
    (2, "2024-01-31", "vale", "0.004", "007", date(2023, 12, 31)),
    # Missing, invalid, far-future and far-past dates, and missing products.
    (3, None, None, "50.00", None, NEWEST),
    (3, "2024-02-30", "???", ".5", "N/A", NEWEST),
    (4, "2261-12-31 23:59:59", "Recarga Digital", "2E2", "APP", NEWEST),
    (4, "1678-01-01", "VALE", "30.", "APP", NEWEST),
    (4, "2018-11-04", LONG_NOTE + "recarga digital", "10.005", "APP", NEWEST),
    # Gaps of exactly 60 and 61 days, both products on the same day, and dates on the adoption window boundaries.
    (5, "2023-01-01", "vale", "10", "001", FIRST),
    (5, "2023-03-02", "vale", "20", "001", FIRST),
    (5, "2023-05-02", "vale", "30", "002", THIRD),
    (5, "2023-05-31", "recarga", "40", "002", SECOND),
    (5, "2023-05-31", "vale", "50", "002", SECOND),
    (5, "2023-08-28", "recarga", "60", "002", THIRD),
    (5, "2023-08-29", "recarga", "70", "002", THIRD),
    # A refund before its purchase, two refunds for one purchase, a same-day refund, and locale-formatted amounts.
    (8, "2023-06-01", "vale", "-25", "0007.00", THIRD),
    (8, "2023-06-02", "vale", "25", "app", THIRD),
    (8, "2023-06-03", "vale", "-25", "000", THIRD),
    (8, "2023-06-03", "vale", "-25.00", "0", THIRD),
    (8, "2023-06-04", "vale", "-25", "7.5", THIRD),
    (8, "2023-06-04", "vale", "25", "70", THIRD),
    (9, "2024-01-20", "vale", "R$ 1.250,00", "007", NEWEST),
    (9, "2024-01-20", "vale", "R$ 1.250,00", "007", NEWEST),
    (9, "2024-01-21", "vale", "(250.01)", "007", NEWEST),
    # Quarantined, removed and unknown ids.
    (6, "2024-01-15", "pix", "1,50", "001", NEWEST),
    (7, "2024-01-15", "pix", "9e99", "001", NEWEST),
    (-(2**63), "2024-01-15", "pix", "10", "only store", NEWEST),
    (None, "2024-01-15", "pix", "10", "store without buyers", NEWEST),
    (None, " ", "NULL", "", None, date(2025, 1, 1)),
    (None, None, None, None, None, NEWEST),
]

CUSTOMERS = [
    (1, "ORVUNORIA", "3", "2023-01-01", NEWEST),
    (1, " ORVUNORIA ", "3.0", "1/1/2023", NEWEST),
    (2, None, "2.5", "ontem", NEWEST),
    (3, "123", "1e6", None, NEWEST),
    (4, LONG_NOTE + "Orvunória", "-1", "2030-01-01 10:00:00", NEWEST),
    # This customer changes tier, is missing from one snapshot, and reappears with a different city spelling.
    (5, "Zanunuçu", "1", "2023-01-01", FIRST),
    (5, "Zanunuçu", "2", "2023-03-02", SECOND),
    (5, "ZANUNUCU\t- zq", "3", "2023-03-02", NEWEST),
    (6, "Vorilumbé", "1", None, THIRD),
    (6, "Vorilumbé", "1", None, NEWEST),
    (6, "vorilumbé", "1", None, NEWEST),
    (7, "santa  d'oeste", None, None, THIRD),
    (8, None, None, None, THIRD),
    (8, None, None, None, NEWEST),
    (8, None, None, None, NEWEST),
    (9, None, None, None, NEWEST),
    (None, "Orvunória", None, None, NEWEST),
    (None, "n/a", " ", None, EMPTY_SNAPSHOT_DATE),
]

_CUSTOMER_FILES = {
    "../../escape.csv": b'CIDADE,id pessoa\n"Nova\r\nZanunu\xe7u",12.0\n,0013\n"a ""b"" c"d,1.5\n,\n',
    "_hidden (1).csv": b'\xef\xbb\xbf\n \t\r\nId Pessoa,Cidade,obs\r\n12,x\r\n,,only extra\r\n14,5" pipe\\',
    "50% + more:*.csv": b"ID_PESSOA,CIDADE,DATA_ALTERACAO_NIVEL\n15,Orvunoria,2018-11-04 00:30:00\n",
    "notes.meta.json": b"CIDADE,,ingest date\nOrvunoria,a,b\n",
    "São João 📱 #1 .csv ": b"ID_PESSOA,CIDADE\n22,Orvunoria\n",
    "empty.csv": b"",
    "empty too.csv": b"",
    "blank.csv": b" \n\t\n",
    "header only.csv": b"ID_PESSOA,CIDADE",
    "cut.csv": b'ID_PESSOA,CIDADE\n16,Orvunoria\n17,"Orvu""',
    "wide.csv": b"ID_PESSOA,CIDADE\n18,Orvunoria\n19,Orvunoria,\n",
    "twice.csv": b"ID_PESSOA,CIDADE,CIDADE,cidade \n20,a,b,c\n",
    "semicolons.csv": b"ID_PESSOA;CIDADE\n21;Orvunoria\n",
}
FILES = [
    *(
        (9000 + n, NEWEST, "clientes", *file)
        for n, file in enumerate(_CUSTOMER_FILES.items())
    ),
    (
        -5,
        NEWEST,
        "transacoes",
        "",
        b"produto,valor transacao,id pessoa\nvale,10,13\nvale,10,13\npix,5,15\n",
    ),
    (9100, FIRST, "clientes", "empty.csv", b"ID_PESSOA,CIDADE\n30,Orvunoria\n"),
    (
        9101,
        SECOND,
        "transacoes",
        "alone.csv",
        b"ID_PESSOA,PRODUTO,VALOR_TRANSACAO\n30,vale,10\n",
    ),
]


def _run(
    ingest_ts: str,
    n_rows: int | None = 100,
    null_rate: float = 0.1,
    source='NaN "x".csv',
    **extra,
) -> str:
    profile = {
        "n_rows": n_rows,
        "n_cols": 1,
        "columns": ["NaN"],
        "nulls_pct_by_col": {"NaN": null_rate},
    }
    return json.dumps(
        {"source_file": source, "ingest_ts": ingest_ts, "profile": profile, **extra}
    )


LOG_LINES = [
    _run("2023-09-01T23:59:59.999999Z", sha256="a", encoding="utf-8"),
    # Exactly at the alert thresholds, then just beyond them.
    _run("2023-09-02T00:00:00Z", 80, 0.2, sha256="b"),
    _run("2023-09-03T00:00:00Z", 120, 0.3, sha256="b", encoding="latin-1"),
    _run("2023-09-04T00:00:00Z", 95, 0.4001, encoding="utf-8"),
    _run("2023-09-04T00:00:00Z", 181, 0.4001, encoding="utf-8"),
    _run("2023-09-05T00:00:00Z", None, float("nan")),
    '  {"source_file": "bare.csv", "ingest_ts": "2023-09-01T00:00:00Z"} ',
    _run("2023-02-30T00:00:00Z"),
    _run("2023-09-06 00:00:00"),
    _run("2023-09-06T00:00:00Z", source=7),
    _run("2023-09-06T00:00:00Z")[:-1],
    _run("2023-09-06T00:00:00Z") + "]",
    _run("2023-09-06T00:00:00Z") * 2,
    _run("2023-09-06T00:00:00Z", source="a.csv").replace('"', "'"),
    f"[{_run('2023-09-06T00:00:00Z')}]",
    "null",
    "\t\xa0",
]

DICTIONARY_LINES = [(100, "NULL"), (101, "ZANUNUCU"), (102, "12 - 34")]


def _shuffle_rows(table: pa.Table) -> pa.Table:
    return table.take(random.Random(0).sample(range(len(table)), len(table)))


def copy_with_edge_cases(source: str, target: Path) -> str:
    """Copy the tables with the edge cases added. Rows are shuffled because results must not depend on row order."""
    edge_cases = {
        "raw_transacoes": TRANSACTIONS,
        "raw_clientes": CUSTOMERS,
        "raw_files": FILES,
        "ingest_log": list(enumerate(LOG_LINES, start=10**9)),
        "canon_cidades": DICTIONARY_LINES,
    }

    def make_appender(rows):
        return lambda table: _shuffle_rows(
            pa.concat_tables([table, build_table_like(table, rows)])
        )

    return copy_tables(
        source,
        target,
        **{name: make_appender(rows) for name, rows in edge_cases.items()},
    )
