"""End-to-end daily job: ingest new files, then re-enrich and republish the full history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from headroom.operators.metadata import build_load_metadata
from headroom.plans.ingest import IngestReport, run_ingest
from headroom.plans.publish import DEFAULT_LOOKUP_ID, PublishReport, run_enrich
from headroom.plans.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Reports for the ingest and publish steps. ``load`` is ``None`` if an earlier attempt committed the load."""

    load: IngestReport | None
    publishing: PublishReport

    def __str__(self) -> str:
        return f"{self.load or 'The load had already finished'}\n{self.publishing}"


def daily_refresh(
    download_log: DataFrame,
    lookup_sheets: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    lookup_id: str = DEFAULT_LOOKUP_ID,
    run_id: str | None = None,
) -> RefreshReport:
    """Run the ingest step and, if it succeeds, the publish step.

    The job is idempotent and can be retried after a failure at any point. Given the ``run_id`` of
    the failed attempt, it also skips the large writes which that attempt already committed.
    """
    ingest_report = None
    if warehouse.prices.commit_tagged(run_id):
        warehouse.stamp(build_load_metadata(run_time))
    else:
        ingest_report = run_ingest(download_log, warehouse, run_time, tag=run_id)
    return RefreshReport(
        ingest_report,
        run_enrich(
            warehouse.prices.read(),
            lookup_sheets,
            warehouse,
            run_time,
            lookup_id,
            tag=run_id,
        ),
    )
