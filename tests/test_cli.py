"""End-to-end tests for the CLI, running commands in the order an operator would."""

import pytest

from civiclake.cli import main
from civiclake.jobs import all_jobs
from tests.builders import alignment_entry, deputy_document, response, write_tables
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")

CROSSWALK_HEADER = "id_parlamentar_voz;id_parlamentar;telefone;email;raca;transparenciaparlamentar_estrelas"


def run(*args):
    return main([str(arg) for arg in args])


def test_end_to_end_from_logs_to_report(spark, tmp_path, capsys):
    logs_dir = write_tables(
        tmp_path / "logs",
        roster_responses=[response(1, 1, {"dados": [{"id": 1}]})],
        deputy_responses=[response(1, 1, deputy_document(1))],
        alignment_responses=[
            response(1, 1, {"parlamentares": [alignment_entry(9, {"2024-03-31": 75})]})
        ],
    )
    lake_args = ("--lake", tmp_path / "lake")
    crosswalk_path = tmp_path / "crosswalk.csv"
    crosswalk_path.write_text(f"{CROSSWALK_HEADER}\n9;1;;;;\n")
    for command in ("ingest-roster", "ingest-deputies", "ingest-alignment"):
        assert run(command, *lake_args, "--logs", logs_dir) == 0
    assert run("load-crosswalk", crosswalk_path, *lake_args) == 0
    assert run("build-warehouse", *lake_args, "--as-table", "gold_alignment") == 0
    assert spark.catalog.getTable("gold.gold_alignment").tableType == "EXTERNAL"
    assert run("test-warehouse", *lake_args) == 0

    report_path = tmp_path / "report"
    assert (
        run(
            "run",
            "party_alignment_quarterly",
            "--data",
            lake_args[1],
            "--output",
            report_path,
        )
        == 0
    )
    report_df = spark.read.parquet(str(report_path))
    assert_rows_equal(report_df.select("partido_atual", "mean_perc"), [("PA", 75.0)])

    crosswalk_path.write_text(f"{CROSSWALK_HEADER}\n8;;;;;\n")
    assert run("load-crosswalk", crosswalk_path, *lake_args, "--mode", "append") == 0
    assert run("test-warehouse", *lake_args) == 1
    assert "crosswalk_raw id_parlamentar not_null FAILED: 1" in capsys.readouterr().out
    assert run("refresh", *lake_args, "--logs", logs_dir) == 0
    assert "gold.gold_alignment_quarterly: 1 rows" in capsys.readouterr().out


def test_validate_rejects_file_violating_inferred_contract(tmp_path):
    csv_path = tmp_path / "table.csv"
    contract_args = ("--contract", tmp_path / "contract.json")
    csv_path.write_text("id;name\n1;Ana\n5;\n")
    assert run("infer-contract", csv_path, *contract_args) == 0
    assert run("validate", csv_path, *contract_args) == 0
    csv_path.write_text("id;name\n6;Ana\n")
    assert run("validate", csv_path, *contract_args) == 1


def test_list_jobs_prints_every_job_with_description(capsys):
    assert run("list-jobs") == 0
    output = capsys.readouterr().out
    assert "gold_alignment_quarterly" in all_jobs()
    assert all(f"  {name}: " in output for name in all_jobs())
