"""Daily job and backfill that process saved result pages and upsert into the property table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from listing_lake.functions.dates import utc_date
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal
from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_latest_records
from listing_lake.plans import changes, fetching, loading, scraping, zones
from listing_lake.plans.flattening import loadable_rows
from listing_lake.records.documents import known
from listing_lake.records.properties import KEY_COLUMN
from listing_lake.records.responses import RESPONSE_SCHEMA
from listing_lake.session import configure_session
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.pages import read_pages
from listing_lake.sources.storage import create_state, exists, read_state

log = logging.getLogger(__name__)

StepCounts = dict[str, int]

LOGGED_STAGES = (
    "pages",
    "rejected_pages",
    "listings",
    "changes",
    "requests",
    "documents",
    "merge_rows",
    "table_rows",
)
BACKFILL_COUNTS = ("listings", "changes", "inserted", "replaced", "table_rows")


@dataclass(frozen=True)
class DailyRun:
    """A resumable pipeline run for one date.

    Each step writes its output to the lake and then checkpoints its counts. A restarted run skips
    completed steps and reruns the interrupted one, which is safe because steps are idempotent.
    To reprocess a completed day, e.g. for late-arriving responses, pass a higher ``attempt``.
    """

    lake: Lake
    run_date: date
    attempt: int = 1
    portal: Portal = DEFAULT_PORTAL

    @property
    def name(self) -> str:
        """The run identifier used in output paths."""
        return (
            str(self.run_date)
            if self.attempt == 1
            else f"{self.run_date}.{self.attempt}"
        )

    def detect(self, pages: DataFrame) -> StepCounts:
        """Scrape the day's pages and save the change feed."""
        batch_scrape_runs([self], pages)
        return self.recorded("scrape") | self._step("detect", self._detect)

    def plan_requests(
        self, pages: DataFrame, endpoint: str = changes.DETAIL_ENDPOINT
    ) -> StepCounts:
        """Detect changes and schedule requests. Call ``run`` once the client has logged its responses."""
        counts = self.detect(pages)
        requests_result = changes.save_requests(
            self.change_feed(), self.lake, self.name, endpoint
        )
        return counts | {"scheduled": requests_result.count}

    def fetch_progress(self, responses: DataFrame) -> DataFrame:
        """Save the status of each scheduled request and the ids that still need fetching."""
        recent_responses = responses.filter(col("search_date") >= self.run_date)
        return fetching.save_pending_requests(
            self.change_feed(), recent_responses, self.lake, self.name
        )

    def run(self, pages: DataFrame, responses: DataFrame) -> StepCounts:
        """Run the remaining steps and return the counts from all steps."""
        counts = self.detect(pages)
        counts |= self._step("cache", lambda: self._cache(responses))
        counts |= self._step("land", self._land)
        counts |= self._step("prepare", self._prepare)
        counts |= self._step("commit", self._commit)
        log.info("run %s is complete: %s", self.name, counts)
        return counts

    def change_feed(self) -> DataFrame:
        """Read the new and repriced listings detected by this run."""
        return self.lake.read("changes", self.name, changes.CHANGE_SCHEMA)

    def merged_table(self) -> DataFrame:
        """Read this run's table version, with each row's ``action``: inserted, replaced or kept."""
        version = self.recorded("commit")["table_version"]
        actions = self.lake.read("merge_actions", self.name, loading.ACTION_SCHEMA)
        joined_df = skew_join(
            self.lake.properties.read(version), actions, [KEY_COLUMN], "left"
        )
        return joined_df.fillna({"action": "kept"})

    def recorded(self, step: str) -> StepCounts | None:
        """Return a step's checkpointed counts, or None if it has not completed."""
        return read_state(self.lake.spark, self._record_path(step))

    def record(self, step: str, counts: StepCounts) -> StepCounts:
        """Mark a step as complete by checkpointing its counts."""
        create_state(self.lake.spark, self._record_path(step), counts)
        return counts

    def _record_path(self, step: str) -> str:
        return f"{self.lake.root}/runs/{self.name}/{step}.json"

    def _step(self, step: str, step_fn: Callable[[], StepCounts]) -> StepCounts:
        return self.recorded(step) or self.record(step, step_fn())

    def _detect(self) -> StepCounts:
        snapshot = self.lake.snapshots([self.run_date])
        return {"changes": changes.save_changes(snapshot, self.lake, self.name).count}

    def _cache(self, responses: DataFrame) -> StepCounts:
        matched_responses = fetching.filter_responses_for_changes(
            responses, self.change_feed(), self.run_date
        )
        return fetching.cache_documents(matched_responses, self.lake, self.name)

    def _land(self) -> StepCounts:
        documents = fetching.read_cached_documents(self.lake, self.name).withColumn(
            "city", known("searchCity")
        )
        # Deduplicate by object name: two searches can collide when an underscore makes the city/radius boundary ambiguous.
        deduped_df = get_latest_records(
            documents, ["object_name"], ["city"], keep=["body"]
        )
        return {
            "landed": self.lake.raw.add_documents(
                deduped_df.withColumn("search_date", lit(self.run_date))
            ).new
        }

    def _prepare(self) -> StepCounts:
        """Stage documents and plan the merge in a single step, because staging is shared by all runs."""
        staged_count = zones.stage(
            self.lake.raw.objects(self.run_date, to_copy=True), self.lake
        )
        with loadable_rows(
            self.lake.staging.objects(), self.lake, self.name
        ) as flat_df:
            _, counts = loading.plan_merge(
                loading.deduplicate_listings(flat_df), self.lake, self.name
            )
        return {"staged": staged_count} | counts

    def _commit(self) -> StepCounts:
        updates_df = self.lake.spark.read.parquet(
            self.lake.output_path("merge_rows", self.name)
        )
        version = self.lake.properties.upsert(updates_df, label=f"run {self.name}")
        return {"table_version": version.number, "table_rows": version.rows}


def batch_scrape_runs(runs: list[DailyRun], pages: DataFrame) -> None:
    """Scrape all pending runs in one pass, since scraping does not depend on earlier days.

    All runs must share the same lake and portal.
    """
    if pending_runs := [run for run in runs if run.recorded("scrape") is None]:
        run_dates = [run.run_date for run in pending_runs]
        counts = scraping.scrape(pages, runs[0].lake, run_dates, runs[0].portal).counts
        for run in pending_runs:
            run.record("scrape", counts[run.run_date])


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the API client's Parquet log, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_local_df(spark, [], RESPONSE_SCHEMA)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def run_daily(
    spark: SparkSession,
    run_date: date,
    pages_folder: str,
    responses_path: str,
    lake_folder: str,
    attempt: int = 1,
    portal: Portal = DEFAULT_PORTAL,
) -> StepCounts:
    """Run or resume the daily job for ``run_date``, and return each step's row count."""
    run = DailyRun(
        Lake(configure_session(spark), lake_folder), run_date, attempt, portal
    )
    return run.run(
        read_pages(spark, pages_folder, day=run_date),
        read_responses(spark, responses_path),
    )


def backfill(
    pages: DataFrame, responses: DataFrame, lake: Lake, portal: Portal = DEFAULT_PORTAL
) -> dict[date, StepCounts]:
    """Run the job for each day with saved pages, in order; completed days return their saved counts.

    Days cannot run in parallel, because each is compared with the table the previous day produced.
    """
    date_rows = pages.select(utc_date("modified_at")).distinct().collect()
    runs = [
        DailyRun(lake, run_date, portal=portal) for (run_date,) in sorted(date_rows)
    ]
    batch_scrape_runs(runs, pages)
    return {run.run_date: run.run(pages, responses) for run in runs}


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "search_pages"), load_table(
        spark, data_dir, "api_responses"
    )


def run_counts(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Run the daily job for ``run_date`` and return the row count at each stage."""
    run = DailyRun(create_scratch_lake(spark, seeded_from=data_dir), run_date)
    counts = run.run(*_load_inputs(spark, data_dir))
    stage_counts = [(stage, counts[stage]) for stage in LOGGED_STAGES]
    return create_local_df(spark, stage_counts, "stage string, n bigint")


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill starting from the dataset's property table and return the counts per day."""
    counts_by_date = backfill(
        *_load_inputs(spark, data_dir), create_scratch_lake(spark, seeded_from=data_dir)
    )
    rows = [
        (run_date, *(counts[name] for name in BACKFILL_COUNTS))
        for run_date, counts in counts_by_date.items()
    ]
    schema = ", ".join(
        ["run_date date", *(f"{name} bigint" for name in BACKFILL_COUNTS)]
    )
    return create_local_df(spark, rows, schema)
