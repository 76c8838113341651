"""Last-click marketing attribution for web and app event exports, on PySpark."""

from clicktrail.functions.dates import DateRange
from clicktrail.operators.normalize import normalize_events
from clicktrail.plans.channel_report import channel_report
from clicktrail.plans.rules import (
    BLENDED,
    CORRECTED_BLENDED,
    DEVICE_DAILY,
    DEVICE_RANGE,
    Rules,
)
from clicktrail.plans.session_facts import session_facts
from clicktrail.runtime import build_session
from clicktrail.sources.export import read_table
from clicktrail.sources.tables import read_stored

__all__ = [
    "BLENDED",
    "CORRECTED_BLENDED",
    "DEVICE_DAILY",
    "DEVICE_RANGE",
    "DateRange",
    "Rules",
    "build_session",
    "channel_report",
    "normalize_events",
    "read_stored",
    "read_table",
    "session_facts",
]
