"""End-to-end daily carrier pipeline."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yardlight.config.carriers import load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.errors import DataQualityError
from yardlight.plans.carriers.consolidate import RawLoadStore
from yardlight.plans.carriers.enrich import (
    open_enriched_table,
    read_enrichment_sources,
    refresh_window,
)
from yardlight.plans.carriers.quality import check_blank_destinations
from yardlight.session import resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.landing import read_channel

log = logging.getLogger(__name__)


def _run_stage(
    name: str, stage_fn: Callable[[], DataFrame], *, skip: bool = False
) -> None:
    if skip:
        log.info("%s: skipped", name)
        return
    start_time = time.monotonic()
    row_count = stage_fn().count()
    log.info("%s: %d rows in %.1f s", name, row_count, time.monotonic() - start_time)


def carrier_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
    skip_consolidation: bool = False,
    skip_enrichment: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the daily job: consolidate carrier files, enrich loads and check today's blank destinations per carrier.

    The check results are written to ``carrier_blank_check`` and returned. If ``strict``, an alert fails the run
    after all tables have been written.
    """
    carriers = load_carriers(config)
    folder = resolve_output_folder(spark, output)
    source, summaries, appointments = read_enrichment_sources(spark, data_dir)
    raw_store = RawLoadStore(source, folder)
    enriched_table = open_enriched_table(spark, folder)
    check_table = Table(spark, f"{folder}/carrier_blank_check")

    def consolidate() -> DataFrame:
        files = read_channel(spark, data_dir, "feed", landing)
        return raw_store.load(files, raw_store.unseen(files), carriers)

    def enrich() -> DataFrame:
        return refresh_window(
            enriched_table, raw_store.read(), summaries, appointments, as_of
        )

    def check_blanks() -> DataFrame:
        return check_table.replace(
            check_blank_destinations(enriched_table.read(), carriers, as_of.date())
        )

    _run_stage("consolidation", consolidate, skip=skip_consolidation)
    _run_stage("enrichment", enrich, skip=skip_enrichment)
    _run_stage("blank check", check_blanks)

    if alert_count := check_table.read().filter("alert").count():
        message = f"{alert_count} carriers have too many blank destinations; see {check_table.path}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return check_table.read()
