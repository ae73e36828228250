"""Entity resolution: missing and conflicting crosswalk mappings, and duplicate deputies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.functions.text import blank_to_null
from civiclake.operators.fuzzy import find_similar_text_pairs
from civiclake.operators.graphs import cluster_by_shared_groups, count_group_neighbours
from civiclake.operators.groups import with_group_aggregates
from civiclake.operators.joins import salted_join, join_summary
from civiclake.plans.current import get_distinct_id_mappings, get_latest_deputies
from civiclake.plans.inputs import read_input
from civiclake.storage import materialize

_BLOCKING_KEY = ("data_nascimento", "town")


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each chamber id as ok, unknown, unmapped or ambiguously mapped in the crosswalk."""
    deputies = read_input(spark, data_dir, "deputies_raw")
    crosswalk = read_input(spark, data_dir, "crosswalk_raw")
    mappings = get_distinct_id_mappings(crosswalk).toDF("group", "id")
    conflict_counts = count_group_neighbours(
        mappings.selectExpr("*", "true AS is_seeker", "true AS is_member")
    )
    return (
        _get_chamber_ids(deputies, crosswalk)
        .join(
            mappings.groupBy("id").agg(F.expr("count(*) AS n_radar_ids")), "id", "left"
        )
        .join(conflict_counts.selectExpr("id", "n_others AS n_rivals"), "id", "left")
        .fillna(0, ["n_radar_ids", "n_rivals"])
        .selectExpr(
            "id",
            "n_radar_ids",
            "n_rivals",
            """CASE WHEN NOT is_deputy THEN 'unknown_deputy'
                    WHEN n_radar_ids = 0 THEN 'unmapped'
                    WHEN n_rivals > 0 THEN 'shared_radar_id'
                    WHEN n_radar_ids > 1 THEN 'several_radar_ids'
                    ELSE 'ok' END AS finding""",
        )
    )


def repair_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a chamber id for each unmapped radar id that matches one deputy by office e-mail."""
    crosswalk = read_input(spark, data_dir, "crosswalk_raw").filter(
        "id_parlamentar_voz IS NOT NULL"
    )
    radar_emails = crosswalk.selectExpr(
        f"{_normalize_email('email')} AS group",
        "id_parlamentar_voz AS id",
        "true AS is_seeker",
    )
    unmapped_ids = (
        crosswalk.groupBy(F.expr("id_parlamentar_voz AS id"))
        .agg(F.expr("count(id_parlamentar) AS n_links"))
        .filter("n_links = 0")
    )
    unmapped_emails = join_summary(radar_emails, unmapped_ids, "id", "left_semi")
    office_emails = read_input(spark, data_dir, "deputies_raw").selectExpr(
        f"{_normalize_email('ultimostatus_gabinete_email')} AS group",
        "id",
        "false AS is_seeker",
    )
    all_emails = unmapped_emails.unionByName(office_emails).dropna().distinct()
    candidates = count_group_neighbours(
        all_emails.selectExpr("*", "NOT is_seeker AS is_member")
    )
    return unmapped_ids.join(candidates, "id", "left").selectExpr(
        "id AS id_deputado_radar",
        "coalesce(n_others, 0) AS n_candidates",
        "if(n_others = 1, least_member, NULL) AS id_deputado_congresso",
    )


def near_duplicate_deputies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chamber id pairs with the same birth date and town, and names within edit distance 2.

    The hints force sort-merge joins. Spark would otherwise broadcast the deputy rows based on
    their compressed size, although they are many times larger in memory.
    """
    latest_deputies = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"),
        data_nascimento=parse_date("datanascimento"),
        town="municipionascimento",
        name="nomecivil",
        cpf="cpf",
    ).filter("data_nascimento IS NOT NULL AND town != '' AND name != ''")
    block_members = with_group_aggregates(
        latest_deputies.hint("merge"),
        _BLOCKING_KEY,
        having="n_ids > 1",
        n_ids="count(*)",
    )
    candidates = materialize(block_members, "people")
    exact_name_pairs = candidates.selectExpr(
        *_BLOCKING_KEY, "name", "name", "0"
    ).distinct()
    name_pairs = find_similar_text_pairs(candidates, _BLOCKING_KEY, "name").union(
        exact_name_pairs
    )
    left = candidates.selectExpr(
        *_BLOCKING_KEY, "name AS text_a", "id AS one_id", "cpf AS one_cpf"
    )
    right = candidates.selectExpr(
        *_BLOCKING_KEY, "name AS text_b", "id AS other_id", "cpf AS other_cpf"
    )
    left_matches = materialize(
        name_pairs.join(left.hint("merge"), [*_BLOCKING_KEY, "text_a"]), "close-names"
    )
    return (
        salted_join(left_matches, right, [*_BLOCKING_KEY, "text_b"])
        .filter("distance > 0 OR one_id < other_id")
        .selectExpr(
            "least(one_id, other_id) AS id_a",
            "greatest(one_id, other_id) AS id_b",
            "data_nascimento",
            "distance",
            "coalesce(one_cpf = other_cpf AND one_cpf > 0, false) AS same_cpf",
        )
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chamber ids into connected components by shared radar id or CPF (taxpayer id)."""
    deputies = read_input(spark, data_dir, "deputies_raw")
    crosswalk = read_input(spark, data_dir, "crosswalk_raw")
    by_radar_id = _get_group_memberships(
        crosswalk, "concat('radar ', id_parlamentar_voz)", "id_parlamentar"
    )
    by_cpf = _get_group_memberships(
        deputies.filter("cpf > 0"), "concat('cpf ', cpf)", "id"
    )
    clusters = cluster_by_shared_groups(by_radar_id.union(by_cpf))
    return (
        _get_chamber_ids(deputies, crosswalk)
        .join(clusters, F.expr("id = member"), "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def _normalize_email(email: str) -> str:
    return blank_to_null(f"lower({email})")


def _get_group_memberships(
    df: DataFrame, group_expr: str, member_expr: str
) -> DataFrame:
    memberships = df.selectExpr(f"{group_expr} AS group", f"{member_expr} AS member")
    return memberships.filter("group IS NOT NULL AND member IS NOT NULL").distinct()


def _get_chamber_ids(deputies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each chamber ``id`` in either source; ``is_deputy`` flags those in ``deputies``."""
    return (
        deputies.selectExpr("id", "true AS is_deputy")
        .union(crosswalk.selectExpr("id_parlamentar", "false"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("bool_or(is_deputy) AS is_deputy"))
    )
