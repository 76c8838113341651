"""Configuration options and common presets for channel reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clicktrail.functions.labels import UNAVAILABLE, WEAK_NATIVE_LABELS
from clicktrail.functions.purchases import PLACEHOLDER_TRANSACTIONS
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.repair import REPAIR_TOLERANCE_SECONDS
from clicktrail.operators.touches import (
    WEB,
    label_from_raw_url,
    label_ignoring_direct,
    label_with_url_fallback,
    label_without_url,
)


@dataclass(frozen=True)
class Rules:
    """Configuration for a channel report. Use `but` to derive a variant of a preset.

    Attributes:
        label_touches: A `label_` function from `operators.touches`, or a custom equivalent.
        sentinel: The export's placeholder for an unknown source or medium, passed to
            `label_touches`.
        input_platform: Platform to filter input events to; None for all platforms.
        report_platform: Platform to report on. Other platforms can still contribute attribution.
        lookback_days: Length of the attribution lookback window.
        history_days: Days to read before the first report date; defaults to `lookback_days`.
        repair_tolerance: Maximum seconds by which a backfilled session id may follow its event.
        blend_users: Also look back over the signed-in user's sessions on other devices.
        cut_at_hyphen: Truncate computed labels at the first hyphen.
        weak_native_labels: Native labels that the computed label overrides.
        distinct_transactions: Count a session's distinct transaction ids, not its purchase events.
        placeholder_transactions: LIKE patterns for transaction ids excluded from that count.
        shipping_in_revenue: Add shipping to revenue.
        one_row_per_session: Count a session once, under its first native label. Otherwise the
            session and its sales metrics are counted once per native label.
        metrics_on_repaired_key: Include events without an exported session id in sales metrics.
        show_device_label: Also group the report by the device-level last-click label.
    """

    label_touches: Callable[[DataFrame, str], DataFrame] = label_with_url_fallback
    sentinel: str = UNAVAILABLE
    input_platform: str | None = WEB
    report_platform: str | None = WEB
    lookback_days: int = LOOKBACK_DAYS
    history_days: int | None = None
    repair_tolerance: int = REPAIR_TOLERANCE_SECONDS
    blend_users: bool = False
    cut_at_hyphen: bool = False
    weak_native_labels: tuple[str, ...] = WEAK_NATIVE_LABELS
    distinct_transactions: bool = False
    placeholder_transactions: tuple[str, ...] = PLACEHOLDER_TRANSACTIONS
    shipping_in_revenue: bool = False
    one_row_per_session: bool = False
    metrics_on_repaired_key: bool = False
    show_device_label: bool = True

    def __post_init__(self):
        if min(self.lookback_days, self.warm_up_days) < 0:
            raise ValueError("Days of lookback and of history cannot be negative.")
        if self.distinct_transactions and self.metrics_on_repaired_key:
            raise ValueError(
                "Distinct transactions are counted on exported session ids only."
            )

    @property
    def warm_up_days(self) -> int:
        return self.lookback_days if self.history_days is None else self.history_days

    @property
    def session_settings(self) -> tuple:
        """Settings that determine sessions and sales metrics, regardless of touch labelling."""
        input_filters = self.input_platform, self.warm_up_days
        return *input_filters, self.repair_tolerance, self.metrics_on_repaired_key

    @property
    def touch_settings(self) -> tuple:
        """Settings that determine each event's touch label."""
        return self.label_touches, self.sentinel

    @property
    def credit_settings(self) -> tuple:
        """Settings that determine last-click attribution for a given set of sessions."""
        return *self.touch_settings, self.lookback_days

    def but(self, **overrides) -> "Rules":
        return replace(self, **overrides)


DEVICE_RANGE = Rules()
DEVICE_DAILY = Rules(
    label_touches=label_without_url, distinct_transactions=True, show_device_label=False
)
BLENDED = Rules(input_platform=None, blend_users=True, cut_at_hyphen=True)
CORRECTED_BLENDED = BLENDED.but(
    cut_at_hyphen=False, one_row_per_session=True, metrics_on_repaired_key=True
)

PRESETS = {
    "device_daily": DEVICE_DAILY,
    "device_range": DEVICE_RANGE,
    "blended": BLENDED,
    "corrected_blended": CORRECTED_BLENDED,
    "raw_utm": DEVICE_RANGE.but(label_touches=label_from_raw_url),
    "last_non_direct": DEVICE_RANGE.but(label_touches=label_ignoring_direct),
    "revenue_with_shipping": DEVICE_RANGE.but(shipping_in_revenue=True),
    "blended_web_only": BLENDED.but(input_platform=WEB),
    "untruncated_blended": BLENDED.but(cut_at_hyphen=False),
}
