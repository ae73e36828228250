"""Build, publish and test the warehouse models, individually or all together."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.quoting import literal
from civiclake.operators.checks import DataTest, run_data_tests
from civiclake.operators.joins import join_dimension
from civiclake.operators.reshape import union_all
from civiclake.plans.current import (
    NAME_COLUMN_MAP,
    PARTY_COLUMN_MAP,
    STATE_COLUMN_MAP,
    build_chamber_series,
    get_latest_deputies,
)
from civiclake.plans.inputs import (
    INPUT_SCHEMAS,
    resolve_input_path,
    register_input_location,
    read_input,
)
from civiclake.plans.warehouse import models
from civiclake.plans.warehouse.models import DATA_TESTS, LAYERS, MODELS, SOURCES, Model
from civiclake.session import run_concurrently, enable_skew_join_optimization
from civiclake.sources.lake import Lake

logger = logging.getLogger(__name__)


def register_sources(
    lake: Lake, data_dir: str, sources: Iterable[str] = SOURCES
) -> None:
    """Register the raw tables in ``data_dir`` as ``raw.<name>`` without copying the data."""
    for name in sources:
        location = resolve_input_path(lake.spark, data_dir, name)
        lake.declare_table("raw", name, location, INPUT_SCHEMAS[name], SOURCES[name])
        register_input_location(lake, name, location)


def build_models(lake: Lake, chosen: Sequence[Model] = MODELS, label: str = "") -> None:
    """Publish models given in dependency order; consecutive independent ones run concurrently."""
    enable_skew_join_optimization(lake.spark)
    batch: list[Model] = []
    for model in chosen:
        if any(pending.name in model.inputs for pending in batch):
            _publish_concurrently(lake, batch, label)
            batch = []
        batch.append(model)
    _publish_concurrently(lake, batch, label)


def _publish_concurrently(
    lake: Lake, independent_models: Sequence[Model], label: str
) -> None:
    run_concurrently(
        lake.spark,
        *(partial(_publish, lake, model, label) for model in independent_models),
    )


def _publish(lake: Lake, model: Model, label: str) -> None:
    query = model.query_over(lake.qualified)
    if model.storage == "view":
        lake.publish_view(model.layer, model.name, query, model.description)
    else:
        lake.publish_table(
            model.layer, model.name, lake.spark.sql(query), label, model.description
        )
    logger.info("Published %s %s.%s", model.storage, model.layer, model.name)


def build_with_upstream(lake: Lake, data_dir: str, target: Model) -> DataFrame:
    """Publish a model and only its upstream dependencies, then read it back from the catalog."""
    required_names = {target.name}
    for model in reversed(MODELS):
        if model.name in required_names:
            required_names.update(model.inputs)
    register_sources(
        lake, data_dir, [name for name in SOURCES if name in required_names]
    )
    build_models(lake, [model for model in MODELS if model.name in required_names])
    return lake.scan(target.layer, target.name)


def run_warehouse_tests(
    lake: Lake, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Run data tests on the published sources and models, and return the results."""
    return run_data_tests(tests, lambda name: lake.scan(LAYERS[name], name))


def evaluate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source, or compute a model from its inputs, without publishing anything."""
    if name in SOURCES:
        return read_input(spark, data_dir, name)
    model = next(model for model in MODELS if model.name == name)
    escaped_model = replace(
        model, query=model.query.replace("{", "{{").replace("}", "}}")
    )
    input_dfs = {
        input_name: evaluate(spark, data_dir, input_name) for input_name in model.inputs
    }
    return spark.sql(
        escaped_model.query_over(lambda layer, input_name: f"{{{input_name}}}"),
        **input_dfs,
    )


def build_current_alignment(
    deputies_raw: DataFrame,
    crosswalk_raw: DataFrame,
    alignment_raw: DataFrame,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the latest percentage per known deputy and quarter, with current deputy attributes.

    For an incremental build, pass a previous ``build_chamber_series`` result as ``earlier``;
    ``alignment_raw`` then only needs to contain the rows added since.
    """
    deputies = get_latest_deputies(
        deputies_raw, **NAME_COLUMN_MAP | PARTY_COLUMN_MAP | STATE_COLUMN_MAP
    )
    series = build_chamber_series(alignment_raw, crosswalk_raw, earlier)
    return join_dimension(series, deputies, "id").select(
        "id",
        "trimestre",
        *NAME_COLUMN_MAP,
        *PARTY_COLUMN_MAP,
        *STATE_COLUMN_MAP,
        "perc_governismo_trimestre",
        "data_carga",
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    chosen: Sequence[Model] = MODELS,
) -> DataFrame:
    """Build each model as a view or table in its layer, and return the row count per model."""
    lake = Lake.at(spark, lake_dir)
    register_sources(lake, data_dir)
    build_models(lake, chosen)
    row_counts = (
        lake.scan(model.layer, model.name).selectExpr(
            f"{literal(model.name)} AS model_name",
            f"{literal(model.layer)} AS layer",
            f"{literal(model.storage)} AS stored_as",
            "count(*) AS n_rows",
        )
        for model in chosen
    )
    return union_all(*row_counts)


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on the raw tables and the derived dimension (read-only)."""
    return run_data_tests(DATA_TESTS, partial(evaluate, spark, data_dir))


def bronze_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish deputies with readable names, padded CPFs, parsed dates and social networks."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.BRONZE_DEPUTIES
    )


def bronze_crosswalk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the tracker's typed deputy details, which map radar ids to chamber ids."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.BRONZE_CROSSWALK
    )


def bronze_alignment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the typed alignment rows, with calendar quarters and integer percentages."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.BRONZE_ALIGNMENT
    )


def dim_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the deputy dimension and test its key; failures are logged and no row is dropped."""
    lake = Lake.at(spark, lake_dir)
    dimension = build_with_upstream(lake, data_dir, models.DIM_DEPUTIES)
    key_tests = [
        test for test in DATA_TESTS if test.table_name == models.DIM_DEPUTIES.name
    ]
    for failed_test in (
        run_warehouse_tests(lake, key_tests).filter("NOT passed").collect()
    ):
        logger.warning("%s.%s fails the test %s %d times", *failed_test[:4])
    return dimension


def fact_alignment_total(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the vote counts and overall alignment per chamber id and load."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.FACT_ALIGNMENT_TOTAL
    )


def fact_alignment_quarterly(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish every non-null quarterly percentage with its chamber id."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.FACT_ALIGNMENT_QUARTERLY
    )


def gold_alignment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish how often each deputy votes with the government overall, one row per load."""
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.GOLD_ALIGNMENT
    )


def gold_alignment_quarterly(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish how often each deputy votes with the government in each quarter.

    Rows are not deduplicated, and the deputy's current party is also applied to past quarters.
    """
    return build_with_upstream(
        Lake.at(spark, lake_dir), data_dir, models.GOLD_ALIGNMENT_QUARTERLY
    )


def gold_alignment_current(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish one percentage per deputy and quarter, deduplicated across loads and mappings."""
    current_alignment = build_current_alignment(
        **{name: read_input(spark, data_dir, name) for name in SOURCES}
    )
    return Lake.at(spark, lake_dir).publish_table(
        "gold", "gold_alignment_current", current_alignment
    )
