"""Tests for data quality jobs with no exact SQL equivalent, and for persisted job outputs."""

import json
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from civiclake import storage
from civiclake.operators.contracts import Contract, count_failures
from civiclake.plans.expected_sql import parse_quarter_sql
from civiclake.plans.inputs import read_id_table, read_input
from civiclake.plans.quality import fetches, raw_tables, validation
from civiclake.plans.quality.expected_sql import LOAD_AUDIT
from civiclake.plans.schemas import DEPUTY_FIELDS
from tests.builders import raw_alignment_row, response, write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}


def _collect_leaf_types(value, *path):
    if not isinstance(value, dict):
        return {(".".join(path), JSON_TYPES.get(type(value), "null"))}
    return {
        leaf
        for key, child in value.items()
        for leaf in _collect_leaf_types(child, *path, key)
    }


def _is_close_count(estimate, count):
    return abs(estimate - count) <= max(2, 0.05 * count)


def test_schema_drift_reports_leaf_fields_at_any_depth(spark, sample_data, tmp_path):
    nested = {"end": True}
    for _ in range(40):
        nested = {"down": nested}
    edge_case = {
        "dados": {
            "CPF": 10**40,
            "a.b": 1,
            "a": {"b": 2},
            "é": [{"x": 1}],
            "none": {},
            **nested,
        }
    }
    responses = pq.read_table(
        sample_data / "sf0.01" / "deputy_responses.parquet"
    ).to_pylist()
    responses += [
        response(-1, 1, edge_case),
        response(-1, 1, edge_case),
        response(-2, 1, [edge_case]),
    ]

    fetch_times_by_leaf = defaultdict(list)
    for row in {row["response_id"]: row for row in responses}.values():
        try:
            record = json.loads(row["payload"])["dados"]
        except (ValueError, TypeError, KeyError):
            continue
        if row["http_status"] in range(200, 300) and isinstance(record, dict):
            for leaf in _collect_leaf_types(record):
                fetch_times_by_leaf[leaf].append(row["fetched_at"])
    declared_paths = {path.lower() for path in DEPUTY_FIELDS}
    assert_rows_equal(
        fetches.schema_drift(spark, write_tables(tmp_path, deputy_responses=responses)),
        [
            (
                path,
                json_type,
                len(times),
                min(times),
                max(times),
                path.lower() in declared_paths,
            )
            for (path, json_type), times in fetch_times_by_leaf.items()
        ],
    )


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
def test_load_audit_is_exact_with_hundreds_of_quarters(spark, tmp_path, rows_per_task):
    dense_rows = [
        raw_alignment_row(deputy, quarter, quarter)
        for deputy in (1, 2)
        for quarter in range(200)
    ]
    sparse_rows = [
        raw_alignment_row(deputy, quarter, percentage, loaded=1)
        for deputy, step in ((None, 2), (1, 3), (2**40, 7))
        for quarter in (None, "", *range(0, 300, step))
        for percentage in (None, float("nan"), -1.0)
    ]
    null_rows = [
        raw_alignment_row(None, None, None, loaded=2),
        raw_alignment_row(1, None, 5, loaded=3),
    ]
    data_dir = write_tables(
        tmp_path, alignment_raw=dense_rows + sparse_rows + null_rows
    )
    assert_matches_sql(
        raw_tables.load_audit(spark, data_dir, rows_per_task), LOAD_AUDIT, data_dir
    )


def test_pending_ids_are_written_as_an_id_table(spark, sample_data, lake):
    reconciliation_df = fetches.roster_reconciliation(
        spark, str(sample_data / "sf0.01"), lake.root
    )
    pending_ids = reconciliation_df.where("state = 'pending'").select("id").collect()
    assert pending_ids
    assert_rows_equal(
        read_id_table(spark, lake.path("params", "pending_ids")), pending_ids
    )


def test_loaded_and_quarantined_counts_sum_to_staged_count(spark, sample_data, lake):
    data_dir = str(sample_data / "sf0.01")
    rejected_df = validation.validation_gate(spark, data_dir, lake.root).where(
        "NOT accepted"
    )
    staged_df = read_input(spark, data_dir, "deputies_staged")
    quarantined_df = lake.folder("quarantine", "deputies_staged").read()
    assert_rows_equal(
        quarantined_df.select(staged_df.columns),
        staged_df.join(rejected_df, "file_name", "left_semi"),
    )
    assert (
        quarantined_df.count()
        == quarantined_df.where("size(batch_reasons) > 0").count()
        > 0
    )
    loaded_df = spark.table("raw.deputies_validated")
    assert dict(loaded_df.dtypes)["cpf"] == "bigint"
    assert loaded_df.count() + quarantined_df.count() == staged_df.count()


def test_staged_records_satisfy_inferred_contract(spark, sample_data, lake):
    data_dir = str(sample_data / "sf0.001")
    validation.infer_contract(spark, data_dir, lake.root)
    contract_json = storage.read_text(
        spark, lake.path("contracts", "deputies_staged.json")
    )
    staged_df = read_input(spark, data_dir, "deputies_staged")
    assert (
        count_failures(staged_df, Contract.from_json(contract_json))
        .where("failures > 0")
        .isEmpty()
    )


def test_column_profiles_are_exact_except_for_distinct_counts(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    profiles = validation.approx_column_profile(spark, str(data_dir)).collect()
    assert len({profile[:2] for profile in profiles}) == len(profiles) == 34 + 6 + 8
    for profile in profiles:
        table_path = data_dir / f"{profile.table_name}.parquet"
        column = pq.read_table(table_path, columns=[profile.column_name])[0].to_pandas()
        values, kind = column.dropna(), column.dtype.kind
        bounds = (values.min(), values.max())
        no_bounds = (None, None)
        assert (profile.n_rows, profile.n_missing) == (
            len(column),
            len(column) - len(values),
        )
        assert (profile.min_number, profile.max_number) == (
            bounds if kind in "if" else no_bounds
        )
        assert (profile.min_time, profile.max_time) == (
            bounds if kind == "M" else no_bounds
        )
        assert _is_close_count(profile.approx_distinct, values.nunique())


def test_quantile_rank_error_is_within_one_percent(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    reference_table = run_sql(
        f"""SELECT {parse_quarter_sql("trimestre")}, date_trunc('month', data_carga)::DATE,
                   list(perc_governismo), count(DISTINCT id)
            FROM alignment_raw WHERE perc_governismo BETWEEN 0 AND 100 GROUP BY ALL""",
        data_dir,
    ).drop_null()
    groups = {
        (q, month): rest
        for q, month, *rest in map(dict.values, reference_table.to_pylist())
    }
    actual_rows = validation.approx_alignment_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(groups)
    for row in actual_rows:
        values, n_deputies = groups[row[:2]]
        assert row.n_values == len(values)
        assert _is_close_count(row.approx_deputies, n_deputies)
        for probability, quantile in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert quantile in values
            assert np.less(values, quantile).mean() <= probability + 0.01
            assert np.less_equal(values, quantile).mean() >= probability - 0.01
