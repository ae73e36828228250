"""Tests for incremental jobs on an existing warehouse, including interruptions and reruns."""

from datetime import date

import pytest

from civiclake.cli import main
from civiclake.plans.ingestion.apis import LiveApiClient, LoggedApis
from civiclake.plans.quality.fetches import roster_reconciliation
from civiclake.plans.refresh import refresh_sources_to_gold, run_refresh
from civiclake.plans.runs import Run
from civiclake.plans.warehouse import build, expected_sql, merges, updates
from civiclake.plans.warehouse.models import SOURCES
from civiclake.sources.lake import Lake
from civiclake.streaming.responses import stream_ingest_alignment
from tests.builders import (
    alignment_entry,
    make_stub_transport,
    day,
    deputy_document,
    link,
    raw_deputy,
    raw_alignment_row,
    response,
    make_edge_case_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

FIRST, SECOND = date(2023, 1, 1), date(2023, 4, 1)
# Must be later than the refresh's live API responses, which are stamped with the current time.
FETCHED, LOADED = day(99_000), day(99_001)


@pytest.fixture
def news_dir(tmp_path):
    """Write responses fetched after the refresh, with one party change and one new deputy."""
    entries = [
        alignment_entry(101, {"2023-06-30": 20}),
        alignment_entry(102, {"2023-06-30": 30}),
    ]
    return write_tables(
        tmp_path / "news",
        crosswalk_raw=[link(101, 1), link(102, 2)],
        deputy_ids=[{"id": 1}, {"id": 2}],
        deputy_responses=[
            response(n, n, deputy_document(n, party="PB"), FETCHED) for n in (1, 2)
        ],
        alignment_responses=[response(5, 1, {"parlamentares": entries})] * 2,
    )


@pytest.fixture
def refreshed(lake, news_dir):
    stub_responses = {
        "/roster": (200, {"dados": [{"id": 1}, {"id": 2}]}),
        "/1": (200, deputy_document(1)),
        "/alignment": (
            200,
            {"parlamentares": [alignment_entry(101, {"2023-03-31": 10})]},
        ),
    }
    merges.get_or_init_raw_table(lake, news_dir, "crosswalk_raw")
    client = LiveApiClient(
        lake,
        "/roster",
        "/{}",
        "/alignment",
        transport=make_stub_transport(stub_responses),
    )
    run_refresh(Run(lake, "first"), client, lake.root, day(0))
    return lake


def test_incremental_jobs_update_refreshed_warehouse(spark, refreshed, news_dir):
    root = refreshed.root
    states_df = roster_reconciliation(spark, root, root).select("id", "state")
    assert_rows_equal(states_df, [(1, "landed"), (2, "pending")])
    merged_df = merges.upsert_deputies(
        spark, root, root, LoggedApis(spark, news_dir), LOADED
    )
    assert_rows_equal(merged_df.select("data_carga").distinct(), [(LOADED,)])
    stream_ingest_alignment(spark, news_dir, root)
    assert_rows_equal(
        build.gold_alignment_quarterly(spark, root, root).drop("nome_eleitoral_atual"),
        [(1, "PB", FIRST, 10), (1, "PB", SECOND, 20), (2, "PB", SECOND, 30)],
    )


def test_jobs_find_source_logs_of_refreshed_lake(spark, lake, news_dir, capsys):
    refresh_sources_to_gold(spark, news_dir, lake.root)
    assert_rows_equal(
        roster_reconciliation(spark, lake.root).select("state"), [("departed",)] * 2
    )
    main(
        [
            "update-warehouse",
            "--lake",
            lake.root,
            "--data",
            news_dir,
            "--logs",
            lake.root,
        ]
    )
    assert "gold.alignment_changes: 2 rows" in capsys.readouterr().out
    assert main(["withdraw-loads", "--lake", lake.root]) == 0


def test_resumed_update_returns_same_changes_and_rerun_returns_none(
    spark, refreshed, news_dir, stop_write
):
    def run_update():
        return updates.update_warehouse(
            spark, news_dir, refreshed.root, loaded_at=LOADED
        )

    for dataset in ("raw.alignment_raw", "gold_alignment_current"):
        with stop_write(dataset, after=0, completed=True):
            run_update()
    assert_rows_equal(
        run_update().select(
            "id", "trimestre", "change_type", "partido_atual", "old_partido_atual"
        ),
        [
            (1, FIRST, "updated", "PB", "PA"),
            (1, SECOND, "inserted", "PB", None),
            (2, SECOND, "inserted", "PB", None),
        ],
    )
    assert run_update().isEmpty()
    gold_df = spark.table("gold.gold_alignment_quarterly")
    assert_rows_equal(
        gold_df.select("perc_governismo_trimestre"), [(10,), (20,), (30,)]
    )


def _assert_gold_matches_full_rebuild(lake):
    rebuilt_df = build.build_current_alignment(
        **{name: lake.scan("raw", name) for name in SOURCES}
    )
    assert_rows_equal(lake.scan("gold", "gold_alignment_current"), rebuilt_df)


def test_update_publishes_new_deputy_history_without_rescanning_raw(
    spark, lake, tmp_path, monkeypatch
):
    input_files_by_table = {}
    original_publish = Lake.publish_table

    def spy_publish_table(self, layer, name, df, *args):
        input_files_by_table[name] = df.inputFiles()
        return original_publish(self, layer, name, df, *args)

    monkeypatch.setattr(Lake, "publish_table", spy_publish_table)
    late_entry = alignment_entry(101, {"2023-03-31": 99, "2023-06-30": 21})
    data_dir = write_tables(
        tmp_path / "data",
        deputies_raw=[raw_deputy(1, party=None)],
        crosswalk_raw=[link(101, 1), link(102, 2), link(103, 3)],
        alignment_raw=[
            *(
                raw_alignment_row(radar_id, 0, 10.0, loaded=9)
                for radar_id in (101, 102, 103)
            ),
            raw_alignment_row(101, 1, 20.0),
        ],
        deputy_ids=[{"id": 2}],
        deputy_responses=[response(1, 2, deputy_document(2))],
        alignment_responses=[response(5, 1, {"parlamentares": [late_entry]})],
    )
    changes_df = updates.update_warehouse(spark, data_dir, lake.root)
    assert_rows_equal(
        changes_df.select(
            "id", "trimestre", "change_type", "perc_governismo_trimestre"
        ),
        [(1, SECOND, "updated", 21), (2, FIRST, "inserted", 10)],
    )
    assert any(
        "/raw/alignment_raw/" in file
        for file in input_files_by_table["fact_alignment_quarterly"]
    )
    assert not any(
        "/raw/alignment_raw/" in file
        for file in input_files_by_table["gold_alignment_current"]
    )


@pytest.mark.parametrize("n_documents", [0, 4])
def test_update_matches_full_rebuild_with_nulls_ties_and_duplicates(
    spark, lake, tmp_path, n_documents
):
    documents = [
        response(n, 1, {"parlamentares": entries}, day(load_day))
        for n, load_day in enumerate([0, 547, 600, 601][:n_documents])
        for quarters in [
            {"2023-03-31": 50 + n, f"202{n + 2}-12-31": 86.5, "2023-06-30": 101}
        ]
        for entries in [
            [alignment_entry(radar_id, quarters) for radar_id in range(7 + n, 50, 2)]
        ]
    ]
    tables = make_edge_case_tables(1) | {"alignment_responses": documents * 2}
    tables["deputies_raw"] = tables["deputies_raw"][:30] * 2
    data_dir = write_tables(tmp_path / "data", **tables)
    changes_df = updates.update_warehouse(spark, data_dir, lake.root)
    assert not changes_df.isEmpty()
    assert_matches_sql(changes_df, expected_sql.ALIGNMENT_CHANGES, data_dir)
    _assert_gold_matches_full_rebuild(lake)


def test_update_reads_alignment_log_once_and_skips_streamed_responses(
    spark, lake, news_dir, tmp_path
):
    stream_ingest_alignment(spark, news_dir, lake.root)
    new_response = response(
        6, None, {"parlamentares": [alignment_entry(101, {"2023-03-31": 10})]}
    )
    later_dir = write_tables(
        tmp_path / "later",
        alignment_responses=[new_response, new_response, response(7, 1, None)],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class CountingApiClient(LoggedApis):
        def alignment_versions(self):
            log_df = (
                super()
                .alignment_versions()
                .union(LoggedApis(spark, later_dir).alignment_versions())
            )
            return log_df.mapInArrow(count_rows, log_df.schema)

    updates.update_warehouse(
        spark, news_dir, lake.root, CountingApiClient(spark, news_dir)
    )
    loaded_df = lake.scan("raw", "alignment_raw").select("perc_governismo")
    assert_rows_equal(loaded_df, [(10.0,), (20.0,), (30.0,)])
    assert rows_read.value == 4


def test_resumed_update_excludes_loads_withdrawn_since_interruption(
    spark, refreshed, news_dir, stop_write
):
    with stop_write("gold_alignment_current", after=0):
        updates.update_warehouse(spark, news_dir, refreshed.root, loaded_at=LOADED)
    first_load_df = refreshed.scan("raw", "alignment_raw").filter(
        "perc_governismo = 10"
    )
    updates.withdraw_loads(spark, news_dir, refreshed.root, first_load_df)
    changes_df = updates.update_warehouse(
        spark, news_dir, refreshed.root, loaded_at=LOADED
    )
    assert_rows_equal(changes_df.select("id", "trimestre"), [(1, SECOND), (2, SECOND)])
    _assert_gold_matches_full_rebuild(refreshed)


def test_interrupted_withdrawal_resumes_without_data_loss(
    spark, lake, tmp_path, stop_write
):
    good_rows = [raw_alignment_row(1, 0, 10.0), raw_alignment_row(2, 0, float("nan"))]
    bad_load_rows = [
        raw_alignment_row(1, n, value, loaded=5)
        for n, value in enumerate([11.0, 12.0, 101.0])
    ]
    data_dir = write_tables(
        tmp_path / "data", alignment_raw=good_rows + bad_load_rows * 2
    )
    with stop_write("alignment_newest", after=1):
        updates.withdraw_loads(spark, data_dir, lake.root)
    latest_folder = lake.folder("silver", "alignment_newest")
    assert latest_folder.read().count() == 2

    assert_rows_equal(
        updates.withdraw_loads(spark, data_dir, lake.root),
        [
            (1, FIRST, "restored", 11, day(5), 10, day(0)),
            (1, SECOND, "removed", 12, day(5), None, None),
        ],
    )
    assert_rows_equal(latest_folder.read(), [(1, FIRST, 10, day(0))])
    withdrawn_loads_df = lake.folder("audit", "withdrawn_loads").read()
    assert_rows_equal(withdrawn_loads_df, [("load.json", day(5))])
    assert updates.withdraw_loads(
        spark, data_dir, lake.root, withdrawn_loads_df
    ).isEmpty()
    assert lake.scan("raw", "alignment_raw").count() == 2
    assert lake.folder("quarantine", "withdrawn_alignment").read().count() == 6
