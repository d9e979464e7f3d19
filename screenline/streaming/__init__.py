"""Tables maintained incrementally with Structured Streaming.

Forms can be entered years after the visit, so these streams use no watermark. Late data is never
dropped, and the final result is independent of arrival order, batch boundaries and restarts.
"""

from screenline.streaming.alerts import UntreatedAlerts
from screenline.streaming.base import StreamJob, read_feed
from screenline.streaming.orders import OrderMatches
from screenline.streaming.report_sync import ReportSync
from screenline.streaming.results import ScreeningResults
from screenline.streaming.summaries import DailyCounts, LatestVersions, PatientStatus

__all__ = [
    "STREAM_JOBS",
    "DailyCounts",
    "LatestVersions",
    "OrderMatches",
    "PatientStatus",
    "ReportSync",
    "ScreeningResults",
    "StreamJob",
    "UntreatedAlerts",
    "read_feed",
]

STREAM_JOBS = {
    job.name: job
    for job in (
        ReportSync,
        ScreeningResults,
        DailyCounts,
        LatestVersions,
        PatientStatus,
        OrderMatches,
        UntreatedAlerts,
    )
}
