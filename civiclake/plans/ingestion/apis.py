"""API clients for live fetches and fetch log replay, and the landing zones for their documents."""

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qs, urljoin, urlsplit

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.reshape import union_all
from civiclake.plans.inputs import read_input
from civiclake.sources.http import HttpTransport, ReplayTransport, Transport, fetch_json
from civiclake.sources.json_documents import JSON_LINES, list_items
from civiclake.sources.lake import Lake
from civiclake.sources.landing import (
    LandingZone,
    get_latest_documents,
    filter_usable_responses,
)

# The roster is small and inspected manually, so it is landed as text.
ROSTER_LANDING = LandingZone("roster", "pagina", "id_deputados_{}.json", JSON_LINES)
DEPUTY_LANDING = LandingZone("deputies", "deputy_id", "{}_deputado.json")
ALIGNMENT_LANDING = LandingZone("alignment", "pagina", "deputados_governismo_{}.json")

# The URL template that the logged deputy details were fetched from.
LOGGED_DEPUTY_URL = "https://api.camara.example/v2/deputados/{}"

# Replayed loads use a fixed timestamp so that reruns produce identical rows.
REPLAY_LOAD_TIME = datetime(2026, 1, 1)

# A backfill bulk loads the history before this date, then loads the rest incrementally.
BACKFILL_CUTOFF = "2025-01-01"


class Apis(Protocol):
    """Client for the chamber and vote tracker APIs. Returns the latest usable document per key."""

    def roster_pages(self) -> DataFrame:
        """Return the pages of the roster of sitting deputies, keyed by ``pagina``."""

    def deputy_details(self, ids: DataFrame) -> DataFrame:
        """Return the record of each chamber ``id``, where available, keyed by ``deputy_id``."""

    def alignment_pages(self) -> DataFrame:
        """Return the vote tracker's alignment documents, keyed by ``pagina``."""

    def alignment_versions(self) -> DataFrame:
        """Like ``alignment_pages``, but return all available versions, possibly with duplicates."""


@dataclass(frozen=True)
class LoggedApis:
    """Replays responses from the fetch logs in a data directory.

    If a target ``lake`` is given, keys whose latest document has already landed there are skipped.
    A rerun then parses only the responses that could change the result.
    """

    spark: SparkSession
    data_dir: str
    lake: Lake | None = None

    def roster_pages(self) -> DataFrame:
        return self._documents("roster_responses", ROSTER_LANDING)

    def deputy_details(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the records for ``ids``, or for every deputy in the log if omitted."""
        documents_df = self._documents("deputy_responses", DEPUTY_LANDING)
        if ids is None:
            return documents_df
        requested_ids_df = ids.selectExpr("id AS deputy_id").distinct()
        return documents_df.join(requested_ids_df, "deputy_id", "left_semi")

    def alignment_pages(self) -> DataFrame:
        return self._documents("alignment_responses", ALIGNMENT_LANDING)

    def alignment_versions(self) -> DataFrame:
        responses_df = read_input(self.spark, self.data_dir, "alignment_responses")
        return filter_usable_responses(responses_df, "pagina")

    def _documents(self, log_name: str, landing_zone: LandingZone) -> DataFrame:
        responses_df = read_input(self.spark, self.data_dir, log_name)
        if self.lake is not None:
            responses_df = landing_zone.without_superseded(self.lake, responses_df)
        return get_latest_documents(responses_df, landing_zone.key)


@dataclass(frozen=True)
class LiveApiClient:
    """Fetches live responses and logs them in the lake. ``{}`` in a URL stands for the page or id.

    Pagination follows ``links`` to the last page. If a page count is given, those pages are fetched
    in one batch instead, and an error is raised if the last of them links to a next page.
    """

    lake: Lake
    roster_url: str | None = None
    deputy_url: str | None = None
    alignment_url: str | None = None
    n_roster_pages: int | None = None
    n_alignment_pages: int | None = None
    transport: Transport = HttpTransport()

    def roster_pages(self) -> DataFrame:
        return self._fetch_pages(
            "roster_responses", self.roster_url, self.n_roster_pages
        )

    def deputy_details(self, ids: DataFrame) -> DataFrame:
        return self._fetch(
            "deputy_responses", ids.selectExpr("id AS deputy_id"), self.deputy_url
        )

    def alignment_pages(self) -> DataFrame:
        return self._fetch_pages(
            "alignment_responses", self.alignment_url, self.n_alignment_pages
        )

    def alignment_versions(self) -> DataFrame:
        return self.alignment_pages()

    def _fetch_pages(
        self, log_name: str, url: str | None, n_pages: int | None
    ) -> DataFrame:
        """Fetch all pages, batching the remainder once a ``last`` link gives the page count."""
        batches = []
        visited_links = set()
        first_page = 1
        last_page = n_pages or 1
        is_page_count_known = n_pages is not None
        while True:
            keys = self.lake.spark.range(first_page, last_page + 1).toDF("pagina")
            batches.append(self._fetch(log_name, keys, url))
            last_page_df = batches[-1].filter(f"pagina = {last_page}").select("payload")
            links = dict(
                list_items(last_page_df, "links", "rel string, href string").collect()
            )
            if not links.get("next"):
                if last_page > 1 and not is_page_count_known and last_page_df.isEmpty():
                    raise RuntimeError(
                        f"Page {last_page} of {log_name} failed, and more may follow it"
                    )
                return union_all(*batches)
            if n_pages or links["next"] in visited_links:
                raise RuntimeError(
                    f"The pages of {log_name} do not end with page {last_page}"
                )
            visited_links.add(links["next"])
            if "{}" not in url:
                url = urljoin(url, links["next"])
            page_count = _parse_page_number(links.get("last"), url)
            first_page, last_page, is_page_count_known = (
                last_page + 1,
                max(last_page + 1, page_count),
                page_count > last_page,
            )

    def _fetch(self, log_name: str, keys: DataFrame, url: str | None) -> DataFrame:
        if url is None:
            raise ValueError(f"No address is set to fetch {log_name} from")
        (key_column,) = keys.columns
        responses_df = fetch_json(
            keys, key_column, url, self.transport, self.lake.path("logs", log_name)
        )
        return get_latest_documents(responses_df, key_column)


def _parse_page_number(link: str | None, url_template: str) -> int:
    """Return the link's value for the template's page query parameter, defaulting to 0."""
    param_match = re.search(r"[?&]([^=&]+)=\{\}", url_template)
    values = parse_qs(urlsplit(link or "").query).get(
        param_match and param_match[1], [""]
    )
    return int(values[0]) if values[0].isdecimal() else 0


def fetch_json_by_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Request the details of every listed deputy and record the outcome of each request."""
    responses_df = fetch_json(
        read_input(spark, data_dir, "deputy_ids"),
        "id",
        LOGGED_DEPUTY_URL,
        ReplayTransport(read_input(spark, data_dir, "deputy_responses"), "deputy_id"),
        Lake.at(spark, lake_dir).path("logs", "deputy_requests"),
    )
    return responses_df.selectExpr(
        "id",
        "url",
        "http_status",
        "outcome",
        "if(outcome = 'ok', payload, NULL) AS payload",
    )


def land_json(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: str = BACKFILL_CUTOFF,
) -> DataFrame:
    """Backfill the deputy landing zone, then merge the later responses into it."""
    lake = Lake.at(spark, lake_dir)
    responses_df = read_input(spark, data_dir, "deputy_responses")
    is_before_cutoff = responses_df.fetched_at < cutoff
    DEPUTY_LANDING.land(
        lake, get_latest_documents(responses_df.filter(is_before_cutoff), "deputy_id")
    )
    return DEPUTY_LANDING.land(
        lake, get_latest_documents(responses_df.filter(~is_before_cutoff), "deputy_id")
    )
