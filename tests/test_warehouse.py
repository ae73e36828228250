"""Tests for the catalog entries and lake data written by warehouse jobs and exports."""

import json
from pathlib import Path

import pytest

from civiclake.plans.analytics import exports
from civiclake.plans.warehouse import build, catalog, merges
from civiclake.plans.warehouse.models import LAYERS, MODELS, SOURCES
from civiclake.sources.delimited import read_csv
from civiclake.sources.lake import Lake
from tests.builders import (
    day,
    deputy_document,
    link,
    raw_deputy,
    raw_alignment_row,
    response,
    write_tables,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def data_dir(tmp_path):
    in_office_fields = {
        "ultimostatus_situacao": "EXERCICIO",
        "ultimostatus_nomeeleitoral": "ZÉ",
    }
    return write_tables(
        tmp_path / "data",
        deputies_raw=[
            raw_deputy(1, loaded=10, ultimostatus_siglauf="SP", **in_office_fields),
            raw_deputy(2, loaded=10, **in_office_fields),
            raw_deputy(2, loaded=5),
        ],
        crosswalk_raw=[link(101, 1)],
        alignment_raw=[
            raw_alignment_row(101, 0, 10.0, loaded=0),
            raw_alignment_row(101, 0, 30.0, loaded=600),
            raw_alignment_row(101, 0, 20.0, loaded=400),
            raw_alignment_row(101, 5, 40.0, loaded=400),
        ],
        deputy_ids=[{"id": deputy_id} for deputy_id in (1, 2, 3)],
        deputy_responses=[
            response(1, 1, deputy_document(1, party=None), day(11)),
            response(2, 2, deputy_document(2, party="PB"), day(10)),
            response(3, 3, deputy_document(3, party="PC"), day(0)),
        ],
    )


def _get_table_types(spark):
    return [
        spark.catalog.getTable(f"{model.layer}.{model.name}").tableType
        for model in MODELS
    ]


def test_models_declare_inputs_and_are_in_dependency_order():
    layers = dict.fromkeys(SOURCES, "raw")
    for model in MODELS:
        referenced_tables = {
            name for name, layer in layers.items() if f"{layer}.{name}" in model.query
        }
        assert referenced_tables == set(model.inputs)
        layers[model.name] = model.layer


def test_rebuild_replaces_models_and_can_change_materialization(spark, lake, data_dir):
    def build_and_count_rows(models):
        report_df = build.warehouse_build(spark, data_dir, lake.root, models)
        return dict(report_df.select("model_name", "n_rows").collect())

    initial_counts = build_and_count_rows(MODELS)
    assert _get_table_types(spark) == ["VIEW"] * 3 + ["EXTERNAL"] * 3 + ["VIEW"] * 2
    swapped_models = [
        model.stored("table" if model.storage == "view" else "view") for model in MODELS
    ]
    assert build_and_count_rows(swapped_models) == initial_counts
    assert _get_table_types(spark) == ["EXTERNAL"] * 3 + ["VIEW"] * 3 + ["EXTERNAL"] * 2
    assert build_and_count_rows(MODELS) == initial_counts


def test_rebuild_recovers_from_catalog_tables_with_missing_data(spark, lake, data_dir):
    expected_rows = build.gold_alignment_quarterly(spark, data_dir).collect()
    for layer, name in (("raw", "alignment_raw"), ("silver", "dim_deputies")):
        lake.declare_table(layer, name, lake.path("gone", name), "other int")
    assert_rows_equal(build.gold_alignment_quarterly(spark, data_dir), expected_rows)


def test_dim_deputies_logs_and_keeps_duplicate_ids(spark, data_dir, caplog):
    assert build.dim_deputies(spark, data_dir).count() == 3
    assert "dim_deputies.id fails the test unique" in caplog.text


def test_interrupted_upsert_leaves_table_readable(spark, lake, data_dir, stop_write):
    with stop_write("deputies_raw", after=1):
        merges.upsert_deputies(spark, data_dir, lake.root)
    assert lake.reopen_table("raw", "deputies_raw").count() == 3

    merged_df = merges.upsert_deputies(spark, data_dir, lake.root)
    assert_rows_equal(
        merged_df.select("id", "ultimostatus_siglapartido", "merge_action"),
        [(1, None, "replaced"), (2, "PA", "kept"), (3, "PC", "inserted")],
    )
    rerun_df = merges.upsert_deputies(spark, data_dir, lake.root)
    assert_rows_equal(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_interrupted_merge_resumes_from_unfinished_period(
    spark, lake, data_dir, stop_write
):
    latest_folder = lake.folder("silver", "alignment_newest")
    with stop_write("alignment_newest", after=1):
        merges.merge_alignment_loads(spark, data_dir, lake.root, "nightly")
    assert_rows_equal(latest_folder.read().select("perc_governismo_trimestre"), [(10,)])
    first_period_path = latest_folder.find("nightly.0")

    merged_df = merges.merge_alignment_loads(spark, data_dir, lake.root, "nightly")
    assert_rows_equal(merged_df.select("perc_governismo_trimestre"), [(30,), (40,)])
    written_paths = latest_folder.current_paths() + latest_folder.obsolete_paths()
    assert [path for path in written_paths if path.endswith("nightly.0")] == [
        first_period_path
    ]


def test_contact_directory_is_partitioned_by_state_including_null(
    spark, lake, data_dir
):
    exports.contact_directory(spark, data_dir, lake.root)
    partitions = lake.folder("exports", "contact_directory").current_partitions()
    entries_by_partition = {
        name: json.loads(part_file.read_text("utf-8"))
        for name, partition_path in partitions.items()
        for part_file in Path(partition_path.removeprefix("file:")).glob("*.json")
    }
    assert {
        name: (entry["id"], entry["email"])
        for name, entry in entries_by_partition.items()
    } == {
        "uf_atual=SP": (1, None),
        "uf_atual=__HIVE_DEFAULT_PARTITION__": (2, None),
    }


def test_republishing_one_year_preserves_other_partitions(
    spark, lake, data_dir, tmp_path
):
    exports.publish_quarter_matrix(spark, data_dir, lake.root)
    revised_dir = write_tables(
        tmp_path / "revised",
        deputies_raw=[raw_deputy(1)],
        crosswalk_raw=[link(101, 1)],
        alignment_raw=[
            raw_alignment_row(101, 0, 98.0),
            raw_alignment_row(101, 7, 99.0),
        ],
    )
    exports.publish_quarter_matrix(spark, revised_dir, lake.root, years=[2024])
    partitions = lake.folder("exports", "quarter_matrix").current_partitions()
    assert_rows_equal(
        read_csv(spark, partitions["ano=2023"]), [(1, "PA", 30, None, None, None)]
    )
    assert_rows_equal(
        read_csv(spark, partitions["ano=2024"]), [(1, "PA", None, None, None, 99)]
    )

    only_2024_dir = write_tables(
        tmp_path / "only-2024",
        deputies_raw=[raw_deputy(1)],
        crosswalk_raw=[link(101, 1)],
        alignment_raw=[raw_alignment_row(101, 4, 7.0)],
    )
    exports.publish_quarter_matrix(spark, only_2024_dir, lake.root)
    all_years_df = read_csv(spark, lake.path("exports", "quarter_matrix"))
    assert_rows_equal(
        all_years_df.select("ano", "t1", "t4"), [(2023, 30, None), (2024, 7, None)]
    )


def test_runs_outside_lake_do_not_overwrite_its_published_models(
    spark, lake, data_dir, tmp_path
):
    published_rows = build.gold_alignment_quarterly(
        spark, data_dir, lake.root
    ).collect()
    other_dir = write_tables(
        tmp_path / "other",
        deputies_raw=[raw_deputy(1, "PZ")],
        crosswalk_raw=[link(5, 1)],
        alignment_raw=[raw_alignment_row(5, 0, 1.0)],
    )
    other_lake = Lake.at(spark, str(tmp_path / "other-lake"))
    build.warehouse_tests(spark, other_dir).collect()
    for lake_dir in (None, other_lake.root):
        assert build.gold_alignment_quarterly(spark, other_dir, lake_dir).count() == 1
    assert_rows_equal(spark.table("gold.gold_alignment_quarterly"), published_rows)

    other_lake.take_over_names()
    build.gold_alignment_quarterly(spark, other_dir, other_lake.root)
    assert spark.table("gold.gold_alignment_quarterly").first().partido_atual == "PZ"


def test_model_descriptions_list_columns_in_schema_order(spark, data_dir):
    for model in MODELS:
        model_df = build.evaluate(spark, data_dir, model.name)
        assert list(model.description.columns) == model_df.columns


def test_data_dictionary_is_read_from_catalog_and_survives_rebuild(
    spark, lake, data_dir
):
    entries = catalog.warehouse_catalog(spark, data_dir, lake.root).collect()
    assert len(entries) == 135
    assert {entry.model_name for entry in entries if entry.model_description} == set(
        LAYERS
    )
    assert all(
        entry.column_description
        for entry in entries
        if entry.tests or entry.layer != "raw"
    )
    metadata_by_column = {entry[:2]: entry[2:10] for entry in entries}
    expected_id_metadata = (
        "silver",
        "table",
        1,
        "bigint",
        "bronze_deputies",
        "not_null,unique",
        3,
        0,
    )
    expected_name_metadata = (
        "gold",
        "view",
        2,
        "string",
        "dim_deputies,fact_alignment_total",
        "",
        3,
        0,
    )
    assert metadata_by_column["dim_deputies", "id"] == expected_id_metadata
    assert (
        metadata_by_column["gold_alignment", "nome_eleitoral_atual"]
        == expected_name_metadata
    )
    assert metadata_by_column["alignment_raw", "total"] == (
        "raw",
        "table",
        4,
        "bigint",
        "",
        "",
        4,
        4,
    )
    assert_rows_equal(catalog.warehouse_catalog(spark, data_dir, lake.root), entries)
