"""Tests for the physical plan properties that determine how the jobs scale."""

import pytest

from civiclake.operators.fuzzy import find_similar_text_pairs
from civiclake.operators.joins import salted_join
from civiclake.plans.analytics import parties
from civiclake.plans.ingestion import alignment, deputies, staged_files
from civiclake.plans.ingestion.apis import ALIGNMENT_LANDING, DEPUTY_LANDING
from civiclake.plans.inputs import read_input
from civiclake.plans.preparation import cleaning, layouts, relations
from civiclake.plans.quality import raw_tables, validation
from civiclake.plans.warehouse import build
from civiclake.plans.warehouse.models import FACT_ALIGNMENT_QUARTERLY
from civiclake.session import create_small_dataframe
from civiclake.storage import materialize
from tests.builders import (
    link,
    raw_deputy,
    raw_alignment_row,
    write_table,
    write_tables,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_parsing_has_no_python_udfs_and_only_round_robin_shuffles(
    spark, data_dir, plan_of
):
    deputy_docs_df = DEPUTY_LANDING.usable_documents(
        read_input(spark, data_dir, "deputy_responses")
    )
    alignment_docs_df = ALIGNMENT_LANDING.usable_documents(
        read_input(spark, data_dir, "alignment_responses")
    )
    for df, n_shuffles in (
        (deputies.get_accepted_records(deputies.validate_documents(deputy_docs_df)), 0),
        (
            alignment.explode_accepted_documents(
                alignment.validate_documents(alignment_docs_df)
            ),
            1,
        ),
        (
            staged_files.validate_files(
                read_input(spark, data_dir, "deputy_csv_files")
            ),
            1,
        ),
        (build.bronze_deputies(spark, data_dir), 0),
        (cleaning.sanitize_staged_records(spark, data_dir), 0),
        (layouts.unpivot_quarter_columns(spark, data_dir), 0),
    ):
        plan = plan_of(df)
        assert (
            plan.count(") Exchange")
            == plan.count("RoundRobinPartitioning")
            == n_shuffles
        )
        assert "Python" not in plan


def test_warehouse_tests_scan_each_table_once_and_prune_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(build.warehouse_tests(spark, data_dir))
    assert plan.count("ReadSchema") == 4
    assert "nomecivil" not in plan


def test_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(relations.seated_mandates(spark, data_dir))
    assert "EqualTo(ultimostatus_situacao,EXERCICIO)" in plan
    assert "nomecivil" not in plan

    plan = plan_of(parties.party_alignment_quarterly(spark, data_dir))
    assert "LessThanOrEqual(perc_governismo,100.0)" in plan
    assert "afavor" not in plan and "nomecivil" not in plan


def test_contract_checks_share_one_scan_per_table(spark, data_dir, plan_of):
    assert (
        plan_of(validation.validate_contract(spark, data_dir)).count("ReadSchema") == 2
    )


def test_load_audit_does_not_group_by_quarter(spark, tmp_path, plan_of):
    alignment_rows = [
        raw_alignment_row(deputy, quarter, 50)
        for deputy in range(3)
        for quarter in range(12)
    ]
    audit_df = raw_tables.load_audit(
        spark, write_tables(tmp_path, alignment_raw=alignment_rows)
    )
    assert_rows_equal(
        audit_df.drop("arquivo_origem", "data_carga"), [(36, 3, 12, 36, 0, 0, True)]
    )
    grouping_keys = [
        line for line in plan_of(audit_df).splitlines() if line.startswith("Keys")
    ]
    assert grouping_keys and not any("trimestre" in line for line in grouping_keys)


@pytest.fixture
def hot_dir(tmp_path, as_on_a_cluster, settings):
    """Lower the AQE skew thresholds and write tables with a hot key that exceeds them."""
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    for part in range(4):
        tables = {
            "alignment_raw": [
                raw_alignment_row(1, n % 12, n % 101, loaded=n) for n in range(3000)
            ],
            "crosswalk_raw": [link(part, part)] + [link(9, 2**40)] * 30_000,
            "deputies_raw": [raw_deputy(part)],
        }
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return str(tmp_path)


def test_aqe_splits_skewed_partitions_in_unaggregated_joins(spark, hot_dir, plan_of):
    gold_df = build.gold_alignment_quarterly(spark, hot_dir)
    fact_df = spark.sql(FACT_ALIGNMENT_QUARTERLY.query)
    for df in (gold_df, fact_df, raw_tables.gold_row_reconciliation(spark, hot_dir)):
        df.collect()
        assert "skew=true" in plan_of(df)


def _make_near_duplicate_names(spark, *names_per_block):
    """Return a materialized DataFrame of names by block, and its expected near-duplicate pairs."""
    pairs = [
        (block, name, f"{name}x", 1)
        for block, n_names in enumerate(names_per_block)
        for name in (chr(0x100 + n) * 12 for n in range(n_names))
    ]
    names = [(block, name) for block, *variants, _ in pairs for name in variants]
    return (
        materialize(
            create_small_dataframe(spark, names, "block int, name string"), "names"
        ),
        pairs,
    )


def test_fuzzy_match_does_not_broadcast_exploded_segments(spark, plan_of):
    names_df, expected = _make_near_duplicate_names(spark, 1, 32, 33, 200)
    pairs_df = find_similar_text_pairs(names_df, ["block"], "name")
    assert_rows_equal(pairs_df, expected)
    plan = plan_of(pairs_df)
    assert "Generate" in plan and "BroadcastHashJoin Inner" not in plan


def test_fuzzy_match_does_not_explode_small_blocks(spark, plan_of):
    names_df, expected = _make_near_duplicate_names(spark, 1, 2, 20)
    pairs_df = find_similar_text_pairs(names_df, ["block"], "name")
    assert_rows_equal(pairs_df, expected)
    assert "Generate" not in plan_of(pairs_df)


def test_salted_join_does_not_broadcast_replicated_rows(spark, plan_of):
    df = materialize(spark.range(100).selectExpr("id DIV 100 AS key", "id"), "rows")
    joined_df = salted_join(df, df.toDF("key", "other"), ["key"])
    assert_rows_equal(
        joined_df, [(0, left, right) for left in range(100) for right in range(100)]
    )
    assert "BroadcastHashJoin Inner" not in plan_of(joined_df)
