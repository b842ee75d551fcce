"""End-to-end pipeline tests on the local filesystem. All input files, including malformed ones, are synthetic."""

import csv
import hashlib
import json
import re
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from freguesia import cli
from freguesia.config import FlowConfig
from freguesia.export import export_tables
from freguesia.flow import Flow
from freguesia.jobs import bronze, gold, silver
from freguesia.plans import validation
from freguesia.plans.gold import CUBE_SCHEMA
from freguesia.sources.tables import Table
from tests.support import assert_same_rows, query, collect_rows

NOW = datetime(2024, 2, 5, 23, 30, tzinfo=UTC)
FILES = {
    "clientes/north.csv": (
        "Id Pessoa,Cidade,Obs\n1,TARUMÃ,vip\n2,taruma - xy,\n3,Vila,\n3,Outra,\n".encode(
            "latin-1"
        )
    ),
    "clientes/south/list.csv": "cidade,id_pessoa\r\nsão bento,4.0\r\n,\r\n".encode(
        "utf-8-sig"
    ),
    "clientes/cut.csv": b'ID_PESSOA,CIDADE\n5,"Vi',
    "transacoes/all.csv": (
        b"DATA,ID_PESSOA,PRODUTO,VALOR_TRANSACAO,NUM_LOJA\n"
        b"2024-01-20 10:00:00,1,vale,600,007\n2/1/2023,1,recarg dig,400,007\n2024-01-20,3,pix,5,008\n"
    ),
    "data=2024-01-01/clientes/north.csv": b"ID_PESSOA,CIDADE\n9,Taruma\n",
}
EXPECTED_CUBE = [
    (1, "Tarumã", "Vale Pre Pago", 12, Decimal("1000.00"), "Engajados"),
    (1, "Tarumã", "Recarga Digital", 395, Decimal("1000.00"), "Engajados"),
    (2, "Tarumã", None, None, Decimal("0.00"), "Inativos"),
    (4, "São Bento", None, None, Decimal("0.00"), "Inativos"),
]


def create_flow(spark, root: Path, files=FILES) -> Flow:
    for name, content in files.items():
        (root / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (root / "raw" / name).write_bytes(content)
    (root / "cities.txt").write_text("Tarumã\nVila\n", encoding="utf-8")
    return Flow(
        spark, FlowConfig.under(str(root), city_dictionary=str(root / "cities.txt"))
    )


def assert_cube(flow: Flow) -> None:
    columns = [
        "id_pessoa",
        "cidade",
        "produto",
        "recencia_dias_prod",
        "valor_total_geral",
        "cluster_rfv_total",
    ]
    assert_same_rows(flow.cube.read().select(columns), EXPECTED_CUBE)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_csv_rows(flow: Flow, name: str) -> list[dict]:
    table = Table(
        flow.spark,
        f"{flow.config.bronze_validated}/ingest_date=2024-02-05/{name}",
        "csv",
    )
    part_files = sorted(local(table.current().path).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory) -> Flow:
    """Return a completed pipeline, running each step on a new instance to simulate restarts."""
    config = create_flow(spark, tmp_path_factory.mktemp("a flow")).config
    Flow(spark, config).ingest(NOW)
    for step in ("validate", "load", "score", "check"):
        Flow(spark, config).run([step])
    return Flow(spark, config)


def test_builds_cube_from_latest_accepted_files(flow):
    assert_cube(flow)
    assert flow.cube.read().schema == StructType.fromDDL(CUBE_SCHEMA)
    results = Table(flow.spark, f"{flow.config.gold_dir}/sanity_checks").read()
    assert set(collect_rows(results.select("clientes_rows", "transacoes_orfas"))) == {
        (3, 1)
    }


def test_writes_metadata_sidecar_for_readable_files(flow):
    landing_dir = Path(flow.config.bronze_landing) / "ingest_date=2024-02-05"
    assert (landing_dir / "clientes/cut.csv").read_bytes() == FILES["clientes/cut.csv"]
    assert not (landing_dir / "clientes/cut.csv.meta.json").exists()
    assert json.loads((landing_dir / "clientes/north.csv.meta.json").read_text()) == {
        "dataset": "clientes",
        "source_file": f"file:{flow.config.raw_dir}/clientes/north.csv",
        "bronze_path": f"file:{landing_dir}/clientes/north.csv",
        "ingest_ts": "2024-02-05T23:30:00.000000Z",
        "route": "batch",
        "encoding": "latin-1",
        "sha256": hashlib.sha256(FILES["clientes/north.csv"]).hexdigest(),
        "profile": {
            "n_rows": 4,
            "n_cols": 3,
            "columns": ["Id Pessoa", "Cidade", "Obs"],
            "nulls_pct_by_col": {"Id Pessoa": 0, "Cidade": 0, "Obs": 0.75},
        },
    }


def test_csv_outputs_preserve_extra_columns_timestamps_and_leading_zeros(flow):
    assert {
        row["id_pessoa"]: row["OBS"]
        for row in read_csv_rows(flow, "clientes/validated")
    }["1"] == "vip"
    assert ("vip", "Tarumã") in {
        (r["OBS"], r["cidade_padronizada"])
        for r in read_csv_rows(flow, "clientes/final")
    }
    first_row = read_csv_rows(flow, "transacoes/final")[0]
    assert (
        first_row["data_transacao"],
        first_row["num_loja"],
        first_row["ingest_date"],
    ) == (
        "2024-01-20 10:00:00",
        "007",
        "2024-02-05",
    )


def test_reports_are_sorted_and_include_rejection_reasons(flow):
    audit = read_csv_rows(flow, "clientes/city_mapping_audit")
    assert [row["cidade"] for row in audit] == [
        "Outra",
        "são bento",
        "TARUMÃ",
        "taruma - xy",
        "Vila",
    ]
    assert read_csv_rows(flow, "clientes/city_coverage")[0]["coverage_pct"] == "60.0"
    products = [
        row["produto_padronizado"] for row in read_csv_rows(flow, "transacoes/products")
    ]
    assert products == ["Recarga Digital", "Vale Pre Pago", "pix"]
    assert [
        row["reason"] for row in read_csv_rows(flow, "clientes/rejected_files")
    ] == ["unclosed_quote"]
    quarantined = Table(
        flow.spark, f"{flow.config.silver_dir}/quarantined_customers"
    ).read()
    assert (
        collect_rows(quarantined.select("id_pessoa", "reason"))
        == [(3, "conflicting_id")] * 2
    )


def test_excludes_rejected_files_by_lookup_above_list_limit(flow, monkeypatch):
    monkeypatch.setattr(validation, "_MAX_LISTED_REJECTS", 0)
    validated_day = validation.ValidatedDay(
        flow.spark, flow.config.bronze_validated, validation.CUSTOMERS, NOW.date()
    )
    expected = [(1, "vip"), (2, None), (3, None), (3, None), (4, None)]
    assert_same_rows(
        validated_day.rows_with_extras().select("id_pessoa", "OBS"), expected
    )


def test_validation_preserves_all_extra_columns(spark, tmp_path):
    extras = {f"X{n}": str(n) for n in range(150)}
    content = f"CIDADE,file id,,{','.join(extras)}\nVila,mine,nameless,{','.join(extras.values())}\n"
    flow = create_flow(
        spark,
        tmp_path,
        {"clientes/wide.csv": content.encode(), "clientes/bad.csv": b"OTHER\n1\n"},
    )
    flow.ingest(NOW)
    flow.validate_dataset(validation.CUSTOMERS)
    (row,) = read_csv_rows(flow, "clientes/validated")
    assert (
        row.items() >= (extras | {"_FILE_ID": "mine", "_": "nameless"}).items()
        and "OTHER" not in row
    )


def test_ingest_since_skips_older_raw_partitions(spark, tmp_path):
    manifest = create_flow(spark, tmp_path).ingest(NOW, since=NOW.date())
    assert set(collect_rows(manifest.select("ingest_date"))) == {(NOW.date(),)}


def test_streamed_files_are_logged_and_audited(spark, tmp_path):
    flow = create_flow(spark, tmp_path)
    flow.watch().wait()
    next(Path(flow.config.bronze_landing).glob("*/transacoes/all.csv")).write_bytes(
        b"damaged"
    )
    *_, corrupted_files = flow.audit()
    assert collect_rows(corrupted_files.select("status")) == [("altered",)]
    assert collect_rows(flow.logged_records().select("route")) == [("stream",)] * 4


def test_volume_pivot_uses_configured_product_names(spark, tmp_path):
    config = replace(
        create_flow(spark, tmp_path).config, products=["Vale Presente", "Recarga Digit"]
    )
    flow = Flow(spark, config)
    flow.run()
    assert collect_rows(
        flow.pivot.read()
        .filter("id_pessoa = 1")
        .select("volume_pre_pago", "volume_recarga")
    ) == [(600, 400)]


def test_stateful_jobs_require_output_directory(spark, small, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    for name in ("rfv_incremental_merge", "stream_rfv_segments"):
        with pytest.raises(SystemExit, match="--out"):
            cli.main(["job", name, "--data", small])


def test_jobs_run_on_stored_silver_tables(flow):
    scored = gold.rfv_by_customer(flow.spark, flow.config.silver_dir)
    assert_same_rows(
        scored, collect_rows(flow.cube.read().select(scored.columns).distinct())
    )


def test_jobs_run_on_exported_tables(flow, tmp_path):
    export_dir = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError, match="needs the table 'raw_clientes'"):
        silver.customer_history(flow.spark, export_dir)
    export_tables(flow.spark, flow.config, export_dir)
    assert_same_rows(
        gold.rfv_cube(flow.spark, export_dir), collect_rows(flow.cube.read())
    )
    history = silver.customer_history(flow.spark, export_dir).filter("id_pessoa = 9")
    assert collect_rows(history.select("valid_from", "valid_to")) == [
        (date(2024, 1, 1), NOW.date())
    ]
    assert (
        bronze.ingest_log_read(flow.spark, export_dir).filter("is_valid").count() == 4
    )
    with pytest.raises(FileExistsError):
        export_tables(flow.spark, flow.config, export_dir)


def test_cli_queries_stored_tables_by_name(flow, tmp_path, monkeypatch, capsys):
    config_path = tmp_path / "flow.json"
    config_path.write_text(
        json.dumps({"paths": {"data_root": str(Path(flow.config.raw_dir).parent)}})
    )
    monkeypatch.setattr(cli, "build_session", lambda master: flow.spark.newSession())
    from_clause = "rfv_cube JOIN customer_volume_pivot USING (id_pessoa) JOIN silver_customers USING (id_pessoa)"
    cli.main(
        ["sql", str(config_path), f"SELECT sum(volume_recarga) FROM {from_clause}"]
    )
    assert "800.00" in capsys.readouterr().out


def test_failed_run_resumes_with_same_run_id(spark, tmp_path, monkeypatch):
    flow = create_flow(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Flow, "_load_transactions", lambda self: 1 / 0)
        flow.run(run_id="nightly")
    assert not flow.cube.exists()

    config_path = tmp_path / "flow.toml"
    config_path.write_text(
        f'[paths]\ndata_root = "{tmp_path}"\ncity_dictionary = "{tmp_path}/cities.txt"\n'
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["run", str(config_path), "--run-id", "nightly"])
    assert_cube(flow)
    assert spark.read.text(flow.config.log_dir).count() == 4

    flow.run()
    assert_cube(flow)
    assert (
        spark.read.text(flow.config.log_dir).count(),
        flow.transactions.read().count(),
    ) == (8, 3)


def test_reingest_overwrites_file_and_audit_detects_drift_and_corruption(
    spark, tmp_path, caplog
):
    flow = create_flow(
        spark,
        tmp_path,
        {"clientes/a.csv": b"CIDADE\nx\n", "clientes/b.txt": b"not wanted"},
    )
    flow = Flow(
        spark, replace(flow.config, files={"clientes": "*.csv", "transacoes": "*.csv"})
    )
    landed_uri = flow.ingest(NOW).first().bronze_path
    assert "'transacoes' was not delivered" in caplog.text
    (tmp_path / "raw/clientes/a.csv").write_bytes(b"CIDADE\ny\n")
    flow.ingest(NOW.replace(minute=45))
    assert local(landed_uri).read_bytes() == b"CIDADE\ny\n"

    local(flow.ingest(NOW.replace(day=19)).first().bronze_path).write_bytes(b"damaged")
    alerts, gaps, corrupted_files = flow.audit()
    assert collect_rows(alerts.select("alert")) == [("stale",)]
    assert collect_rows(gaps.select("n_missed")) == [(1,)]
    assert collect_rows(corrupted_files.select("status")) == [("altered",)]
    assert spark.read.text(flow.config.log_dir).count() == 3
    with pytest.raises(
        FileNotFoundError, match="No dated folder with the dataset 'transacoes'"
    ):
        flow.validate_dataset(validation.TRANSACTIONS)


def test_reingesting_unreadable_file_overwrites_stale_sidecar(spark, tmp_path):
    create_flow(spark, tmp_path, {"clientes/a.csv": b"CIDADE\nx\n"}).ingest(NOW)
    landed_uri = (
        create_flow(spark, tmp_path, {"clientes/a.csv": b""})
        .ingest(NOW)
        .first()
        .bronze_path
    )
    assert json.loads(local(f"{landed_uri}.meta.json").read_text()) == {
        "problem": "no_header"
    }


def test_backfill_builds_only_missing_or_requested_partitions(spark, tmp_path):
    flow = create_flow(spark, tmp_path)
    days = (date(2024, 1, 1), NOW.date())
    flow.ingest(NOW)

    def get_versions() -> list[str]:
        return [flow.daily_cubes.part(day).current().path[-1] for day in days]

    assert collect_rows(
        flow.backfill(days[:1]).select("id_pessoa", "cluster_rfv_total")
    ) == [(9, "Inativos")]
    assert flow.backfill().filter("id_pessoa = 1").first().recencia_dias_total == 16
    assert get_versions() == ["1", "1"]
    assert flow.backfill(days[:1]).count() == 5
    assert get_versions() == ["2", "1"]


def test_archived_files_are_copied_unchanged_into_landing_directory(
    spark, awkward, awkward_db, tmp_path
):
    manifest = bronze.bronze_ingest(spark, awkward, str(tmp_path))
    assert_same_rows(
        manifest.drop("bronze_path"), query(awkward_db, "ingested_files").fetchall()
    )
    contents = dict(
        awkward_db.sql("SELECT file_id, file_bytes FROM raw_files").fetchall()
    )
    for row in manifest.collect():
        expected_dir = (
            tmp_path
            / "bronze"
            / "landing"
            / f"ingest_date={row.ingest_date}"
            / row.dataset
        )
        assert local(row.bronze_path).resolve().parent == expected_dir
        assert local(row.bronze_path).read_bytes() == contents[row.file_id]


def test_loads_toml_and_yaml_configs(tmp_path):
    example = FlowConfig.from_file(Path(__file__).parents[1] / "flow.example.toml")
    assert (example.gold_dir, example.rules.as_of) == (
        "/data/customers/gold",
        date(2024, 2, 1),
    )
    pytest.importorskip("yaml")
    (tmp_path / "flow.yaml").write_text(
        "project: {name: x}\npaths: {data_root: /d, raw_dir: /in}\n"
        "files: {clientes: c.csv}\nrfv: {as_of: 2025-01-01}"
    )
    config = FlowConfig.from_file(tmp_path / "flow.yaml")
    assert (config.raw_dir, config.silver_dir, config.files) == (
        "/in",
        "/d/silver",
        {"clientes": "c.csv"},
    )
    assert config.rules.as_of == date(2025, 1, 1)


def test_cli_runs_job_and_saves_result(spark, small, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "job",
            "segment_playbook",
            "--data",
            small,
            "--as-of",
            "2262-12-31",
            "--save",
            str(tmp_path),
        ]
    )
    assert "Em risco" in capsys.readouterr().out
    assert (
        Table(spark, tmp_path)
        .read()
        .filter("cluster_rfv_total = 'Clientes VIP'")
        .isEmpty()
    )
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_jobs())


def test_cli_passes_settings_to_job(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    command = [
        "job",
        "reactivation_priority",
        "--data",
        small,
        "--save",
        str(tmp_path),
        "--set",
    ]
    cli.main([*command, "size=3"])
    assert Table(spark, tmp_path).read().count() == 3
    with pytest.raises(SystemExit, match="no setting 'length'"):
        cli.main([*command, "length=3"])


def test_catalog_lists_every_job():
    catalog = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", catalog, re.MULTILINE) == list(cli.get_jobs())
