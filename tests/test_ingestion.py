"""Tests for ingesting hand-written API responses into the raw tables and through to gold."""

import json
from datetime import date, datetime

import pytest

from civiclake.plans import refresh
from civiclake.plans.ingestion import alignment, deputies, roster
from civiclake.plans.ingestion.apis import DEPUTY_LANDING, LiveApiClient, LoggedApis
from civiclake.plans.inputs import read_id_table, read_input
from civiclake.plans.quality.fetches import rejection_reasons
from civiclake.plans.schemas import DEPUTY_FIELDS
from civiclake.sources.delimited import read_csv
from civiclake.streaming.responses import stream_fetch_health, stream_ingest_alignment
from tests.builders import (
    alignment_entry,
    make_stub_transport,
    day,
    deputy_document,
    link,
    response,
    write_tables,
)
from tests.comparing import assert_rows_equal


def _get_quarantine_reasons(lake, name):
    quarantined_rows = lake.folder("quarantine", name).read().collect()
    assert all(row.payload for row in quarantined_rows)
    return {
        row[0]: [tuple(reason) for reason in row.reasons] for row in quarantined_rows
    }


def test_roster_uses_latest_usable_document_per_page(spark, lake, tmp_path):
    entries = [
        {"id": -1, "nome": " Zé;\n", "idLegislatura": "057", "extra": {}},
        "no object",
        {"id": "-2", "idLegislatura": 57.5},
        [{"id": 3}],
        {"id": 2**63},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        roster_responses=[
            response(1, 1, {"dados": [{"id": 9}]}, day(0)),
            response(2, 1, {"dados": entries}, day(0)),
            response(3, 1, {}),
            response(4, 1, {"dados": []}, status=500),
            response(5, 2, {"dados": [{"id": 9}]}),
            response(6, 2, {"dados": {"id": 9}}),
        ],
    )
    result_df = roster.ingest_roster(spark, data_dir, lake.root)
    expected = [(-1, " Zé;\n", 57), (None, None, None), (None, None, None)]
    assert_rows_equal(result_df.select("id", "nome", "idlegislatura"), expected)
    assert_rows_equal(
        read_csv(spark, roster.id_table_path(lake), result_df.schema),
        result_df.collect(),
    )


def test_large_roster_page_is_fully_ingested(spark, tmp_path):
    page = {"dados": [{"id": key, "nome": "x" * 10_000} for key in range(2100)]}
    data_dir = write_tables(tmp_path, roster_responses=[response(1, 1, page)])
    assert roster.ingest_roster(spark, data_dir).count() == 2100


def test_read_id_table_raises_on_missing_column_or_file(spark, tmp_path):
    (tmp_path / "ids.csv").write_text(";id\n0;7\n1;8.0\n2;\n")
    assert_rows_equal(
        read_id_table(spark, str(tmp_path / "ids.csv")), [(7,), (8,), (None,)]
    )
    (tmp_path / "names.csv").write_text("name\nAna\n")
    with pytest.raises(ValueError, match="No such columns"):
        read_id_table(spark, str(tmp_path / "names.csv"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_id_table(spark, str(tmp_path / "absent.csv"))


def test_deputy_documents_are_validated_individually(spark, lake, tmp_path):
    documents = {
        1: deputy_document(
            -1, "José D'Ávila .", None, cpf="123.456.789-09", redeSocial=["a", "é"]
        ),
        2: deputy_document(
            2, "?", cpf=5, sexo=1, redeSocial="none", undeclared={"a": []}
        ),
        3: deputy_document(3, cpf="9" * 20, ultimoStatus__idLegislatura=57.5),
        4: deputy_document(4, id=None, ultimoStatus__gabinete=["closed"]),
        5: {"dados": []},
        6: deputy_document(6),
    }
    data_dir = write_tables(
        tmp_path / "data",
        deputy_ids=[{"id": key} for key in (1, 1, 2, 3, 4, 5, 99, None)],
        deputy_responses=[
            response(0, 4, deputy_document(4)),
            *(response(key, key, document) for key, document in documents.items()),
        ],
    )
    for _ in range(2):
        result_df = deputies.ingest_deputies(spark, data_dir, lake.root)
        assert_rows_equal(
            result_df.select(
                "id", "nomecivil", "cpf", "sexo", "redesocial", "arquivo_origem"
            ),
            [
                (-1, "JOSE DAVILA", 12345678909, None, "['a', 'é']", "1_deputado.json"),
                (2, "", 5, "1", None, "2_deputado.json"),
            ],
        )
    assert _get_quarantine_reasons(lake, "deputy_documents") == {
        3: [("cpf", "coercible"), ("ultimostatus_idlegislatura", "coercible")],
        4: [("id", "not_null"), ("ultimostatus_gabinete_email", "not_null")],
        5: [("dados", "is_object")],
    }


def test_rerun_parses_only_responses_newer_than_landed(spark, lake, tmp_path):
    ids = [{"id": key} for key in (1, 2, 3, 4)]
    first_batch = [
        response(10 + key, key, deputy_document(key, "Old"), day(5))
        for key in (1, 2, 3)
    ]
    second_batch = [
        response(20, 1, deputy_document(1, "Late"), day(4)),
        response(21, 2, deputy_document(2, "Tied"), day(5)),
        response(22, 3, {}, day(6)),
        response(23, 4, deputy_document(4, "New"), day(0)),
    ]
    before_dir = write_tables(
        tmp_path / "before", deputy_ids=ids, deputy_responses=first_batch
    )
    after_dir = write_tables(
        tmp_path / "after", deputy_ids=ids, deputy_responses=first_batch + second_batch
    )
    deputies.ingest_deputies(spark, before_dir, lake.root)

    newer_df = DEPUTY_LANDING.without_superseded(
        lake, read_input(spark, after_dir, "deputy_responses")
    )
    assert_rows_equal(newer_df.select("response_id"), [(21,), (22,), (23,)])
    changed_df = LoggedApis(spark, after_dir, lake).deputy_details()
    assert_rows_equal(changed_df.select("response_id"), [(21,), (23,)])
    rerun_rows = deputies.ingest_deputies(spark, after_dir, lake.root).collect()
    assert len(rerun_rows) == 4
    assert_rows_equal(rerun_rows, deputies.ingest_deputies(spark, after_dir))


def test_staging_preserves_raw_text_and_dotted_column_names(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        deputy_responses=[
            response(1, 1, deputy_document(1, " zé ")),
            response(2, 2, {"dados": 1}),
        ],
    )
    deputies.stage_deputy_documents(spark, data_dir, lake.root)
    staged_df = read_csv(spark, lake.path("staging", "deputies"), infer_types=False)
    assert staged_df.columns == ["deputy_id", *DEPUTY_FIELDS]
    assert_rows_equal(
        staged_df.select("cpf", "`ultimoStatus.nome`"), [("00123456789", " zé ")]
    )
    assert (
        lake.folder("quarantine", "documents_without_record").read().first().deputy_id
        == 2
    )


def test_invalid_entry_quarantines_only_its_own_document(spark, lake, tmp_path):
    first_quarter = {"2023-03-31": 1}
    pages = {
        1: [
            alignment_entry(
                "7.9", {"2023-03-31T03:00": "1e1", "x 2023-03-31": None}, total="86.5"
            ),
            alignment_entry(None, {"2023-06-31": "n/d"}),
            "no object",
        ],
        2: {
            "a": alignment_entry(1, first_quarter),
            "b": alignment_entry(2, first_quarter, n=True),
        },
        3: [alignment_entry(1, {"now": 1, "2023-03-31": "NaN"})],
        4: [alignment_entry(1, {}, afavor=None)],
        5: "closed",
    }
    responses = [
        response(page, page, {"parlamentares": entries})
        for page, entries in pages.items()
    ]
    responses.append(
        response(6, 6, '{"parlamentares": {"2x": {"id": 1}, "2x": {"id": 2, "id": 3}}}')
    )
    data_dir = write_tables(
        tmp_path / "data", alignment_responses=responses + responses
    )
    assert_rows_equal(
        alignment.ingest_alignment(spark, data_dir, lake.root).drop(
            "arquivo_origem", "data_carga"
        ),
        [
            (7, 1, 2, 86, "2023-03-31", 10.0),
            (7, 1, 2, 86, "2023-03-31", None),
            (7, 1, 2, 86, "2023-06-31", None),
        ],
    )
    assert_rows_equal(
        alignment.alignment_batch_gate(spark, data_dir, lake.root).drop("response_id"),
        [
            (1, 1, 1, 3, 0, 0, "accepted"),
            (2, 2, 0, 1, 0, 1, "rejected"),
            (3, 1, 0, 2, 1, 1, "rejected"),
            (4, 1, 0, 0, 0, 1, "empty"),
            (5, 0, 0, 0, 0, 0, "empty"),
            (6, 2, 0, 0, 0, 2, "empty"),
        ],
    )
    expected_reasons = {
        2: [("n", "is_number")],
        3: [("perc_governismo", "is_number"), ("trimestre", "has_date")],
    }
    assert (
        _get_quarantine_reasons(lake, "alignment_documents")
        == _get_quarantine_reasons(lake, "alignment_batches")
        == expected_reasons
    )


@pytest.mark.parametrize("job", [alignment.ingest_alignment, stream_ingest_alignment])
def test_150_mb_document_is_loaded_in_parallel(spark, tmp_path, job):
    entries = {
        key: alignment_entry(key, {f"{2000 + key % 60}-03-31": 5}, note="x" * 75_000)
        for key in range(2000)
    }
    responses = [response(1, 1, {"parlamentares": entries})]
    loaded_df = job(spark, write_tables(tmp_path, alignment_responses=responses))
    assert_rows_equal(
        loaded_df.groupBy("perc_governismo").count(), [(5.0, 2000), (None, 2000 * 59)]
    )
    assert len(loaded_df.inputFiles()) == 8


def test_very_long_strings_and_numbers_are_validated_normally(spark, lake, tmp_path):
    long_string_doc = deputy_document(1, ultimoStatus__descricaoStatus="X" * 21_000_000)
    long_number_doc = json.dumps(deputy_document(2, cpf=777)).replace("777", "7" * 1001)
    data_dir = write_tables(
        tmp_path / "data",
        deputy_ids=[{"id": 1}, {"id": 2}],
        deputy_responses=[
            response(1, 1, long_string_doc),
            response(2, 2, deputy_document(2)),
            response(3, 2, long_number_doc),
        ],
    )
    result_df = deputies.ingest_deputies(spark, data_dir, lake.root)
    assert_rows_equal(
        result_df.selectExpr("id", "length(ultimostatus_descricaostatus)"),
        [(1, 21_000_000)],
    )
    assert _get_quarantine_reasons(lake, "deputy_documents") == {
        2: [("cpf", "coercible")]
    }


def test_alignment_table_is_unchanged_when_no_document_is_accepted(
    spark, lake, tmp_path
):
    for run_index, afavor in enumerate([3, None]):
        document = {
            "parlamentares": [alignment_entry(1, {"2023-03-31": 5}, afavor=afavor)]
        }
        responses = [response(run_index, 1, document)]
        data_dir = write_tables(
            tmp_path / str(run_index), alignment_responses=responses
        )
        assert_rows_equal(
            alignment.ingest_alignment(spark, data_dir, lake.root).select("afavor"),
            [(3,)],
        )


ROSTER = {"dados": [{"id": key} for key in range(1, 7)]}
DEPUTIES = {
    1: deputy_document(1, "José D'Ávila", "Pão"),
    2: deputy_document(2, "Silva Jr .", "PB"),
    3: deputy_document(3, "Ana", None),
    4: deputy_document(4, "Rui", "PB", ultimoStatus__gabinete__email=None),
    5: deputy_document(5, "Bia", "PB"),
}
ALIGNMENT = {
    "parlamentares": {
        "101": alignment_entry(101, {"2023-03-31": 86.5, "2023-06-30": 87.5}, total=87),
        "102": alignment_entry(102, {"2023-06-30": 66.7}, total=67),
        "103": alignment_entry(103, {}, total=0),
        "104": alignment_entry(104, {"2023-03-31": 50}),
        "999": alignment_entry(999, {"2023-03-31": 100}),
        "vacant": {"id": None},
    }
}
QUARTERLY_GOLD = [
    (1, "JOSE DAVILA", "PAO", date(2023, 1, 1), 86),
    (1, "JOSE DAVILA", "PAO", date(2023, 4, 1), 88),
    (2, "SILVA JR", "PB", date(2023, 4, 1), 67),
]


@pytest.fixture
def chamber_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        roster_responses=[response(1, 1, ROSTER)],
        deputy_responses=[
            response(key, key, document) for key, document in DEPUTIES.items()
        ],
        alignment_responses=[response(1, 1, ALIGNMENT)],
        crosswalk_raw=[link(100 + key, key) for key in range(1, 5)],
    )


def test_refresh_end_to_end_from_api_responses_to_gold(spark, lake, chamber_dir):
    responses = {"/roster": (200, ROSTER), "/alignment": (200, ALIGNMENT)}
    responses |= {
        f"/deputy/{key}": (200, document) for key, document in DEPUTIES.items()
    }
    client = LiveApiClient(
        lake,
        "/roster",
        "/deputy/{}",
        "/alignment",
        transport=make_stub_transport(responses),
    )
    gold_df = refresh.run_refresh(
        refresh.Run(lake, "first"), client, chamber_dir, day(0)
    )
    assert_rows_equal(gold_df, QUARTERLY_GOLD)
    assert_rows_equal(
        spark.table("gold.gold_alignment"),
        [(1, "JOSE DAVILA", "PAO", 87), (2, "SILVA JR", "PB", 67), (3, "ANA", None, 0)],
    )
    assert_rows_equal(
        lake.folder("audit", "warehouse_tests").read().select("passed"), [(True,)] * 7
    )

    health_df = (
        stream_fetch_health(spark, lake.root)
        .groupBy("source_name")
        .sum("n_ok", "n_timeouts")
    )
    assert_rows_equal(
        health_df, [("roster", 1, 0), ("deputy", 5, 1), ("alignment", 1, 0)]
    )
    assert_rows_equal(
        rejection_reasons(spark, lake.root).drop("first_seen", "last_seen"),
        [("deputy", "ultimostatus_gabinete_email", "not_null", 1, 1)],
    )


@pytest.mark.parametrize("stopped_at", ["load_deputies", "run_warehouse_tests"])
def test_restarted_refresh_skips_completed_steps(
    spark, lake, chamber_dir, monkeypatch, stopped_at
):
    def interrupt(*args):
        raise InterruptedError

    run = refresh.Run(lake, "nightly")
    client = LoggedApis(spark, chamber_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, stopped_at, interrupt)
        refresh.run_refresh(run, client, chamber_dir, datetime(2026, 1, 1))
    assert_rows_equal(
        refresh.run_refresh(run, client, chamber_dir, datetime(2026, 1, 2)),
        QUARTERLY_GOLD,
    )

    for table in ("raw.deputies_raw", "raw.alignment_raw"):
        assert_rows_equal(
            spark.table(table).select("data_carga").distinct(),
            [(datetime(2026, 1, 1),)],
        )
    assert lake.obsolete_paths() == []
