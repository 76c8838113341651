"""Last-click attribution of sessions to channels.

A session that begins with a touch is attributed to it. Any other session inherits its prior touch
(the `donor` column): the last touch of the identity's latest session that has one and started at
least one second earlier, within the lookback window. Inherited labels do not propagate further.
A session with neither touch is attributed to direct.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import SECONDS_PER_DAY
from clicktrail.functions.labels import (
    DIRECT,
    PAID_SEARCH,
    WEAK_NATIVE_LABELS,
    is_safeframe,
    coalesce_to_direct,
)
from clicktrail.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_sum,
)
from clicktrail.runtime import estimate_sort_partitions, repartition_by_key

LOOKBACK_DAYS = 30


class Attribution(NamedTuple):
    """Column expressions that describe a session's attribution.

    Attributes:
        touch: The entry touch or the inherited one; null if there is neither.
        basis: `entry`, `inherited` or `default`.
        second: Start time of the session that supplied the touch; null if `basis` is `default`.
    """

    touch: Column
    basis: Column
    second: Column

    def columns(self, suffix: str = "") -> list[Column]:
        """Return the attribution output columns, with `suffix` appended to their names."""
        return [
            coalesce_to_direct(self.touch).alias(f"session_attribution{suffix}"),
            self.basis.alias(f"basis{suffix}"),
            self.second.alias(f"session_attribution_date{suffix}"),
        ]


def find_prior_touches(
    sessions: DataFrame, identity_col: str, also: Sequence[str] = ()
) -> DataFrame:
    """Add `donor`: the identity's latest earlier session with a touch, with no lookback limit.

    It is a struct of `start_second`, `last_touch` and the columns in `also`. Ties resolve to the
    greatest struct. Sessions with a null identity neither supply nor receive a prior touch.
    """
    has_identity = isnotnull(identity_col)
    candidate = when(
        has_identity & isnotnull("last_touch"),
        struct("start_second", "last_touch", *also),
    )
    # Anonymous sessions are usually the majority, so salt them to avoid skew on the null identity.
    salted = sessions.withColumn("_stranger", when(~has_identity, F.hash(*SESSION)))
    tiebreakers = [column for column in SESSION if column != identity_col]
    timeline = Timeline([identity_col, "_stranger"], "start_second", tiebreakers)
    prior_touch_aggs = {"donor": running_max(candidate, WindowFrame.EARLIER_TIMES)}
    return timeline.scan(salted, prior_touch_aggs).drop("_stranger")


def find_device_and_user_prior_touches(sessions: DataFrame) -> DataFrame:
    """Add the device's `donor` and the user's `user_donor` in a single scan.

    This replaces two `find_prior_touches` calls. Each signed-in session gets a narrow copy keyed by
    user id, whose result is merged back into the original row. Anonymous sessions are not copied,
    so they add no cost to the user lookback.
    """
    is_copy = col("_twin")
    merge_keys = [*SESSION, "event_date"]
    copy_flags = when(isnotnull("user_id"), lit([False, True])).otherwise(lit([False]))
    shared_cols = {*merge_keys, "start_second", "last_touch"}
    exploded = sessions.withColumn("_twin", explode(copy_flags)).select(
        *(
            c if c in shared_cols else when(~is_copy, col(c)).alias(c)
            for c in sessions.columns
        ),
        is_copy,
        when(is_copy, col("user_id")).otherwise(col(DEVICE)).alias("_identity"),
    )
    candidate = when(isnotnull("last_touch"), struct("start_second", "last_touch"))
    timeline = Timeline(["_identity", "_twin"], "start_second", SESSION)
    scanned = timeline.scan(
        exploded, {"donor": running_max(candidate, WindowFrame.EARLIER_TIMES)}
    )
    user_prior_touch = F.max(when(is_copy, col("donor"))).over(
        Window.partitionBy(merge_keys)
    )
    # The tasks that sort sessions with their copies also hold the caller's downstream aggregates.
    repartitioned = repartition_by_key(
        scanned, estimate_sort_partitions(sessions), *merge_keys
    )
    return (
        repartitioned.withColumn("user_donor", user_prior_touch)
        .filter(~is_copy)
        .drop("_twin", "_identity")
    )


def attribute_last_click(
    lookback_days: Column | int = LOOKBACK_DAYS, prior_touch_col: str = "donor"
) -> Attribution:
    """Build the attribution expressions for sessions returned by `find_prior_touches`."""
    start = col("start_second")
    prior_start = col(f"{prior_touch_col}.start_second")
    has_entry_touch = isnotnull("entry_touch")
    within_lookback = start - prior_start <= lookback_days * SECONDS_PER_DAY

    def select_by_basis(
        entry_value: Column | str, inherited_value: Column | str
    ) -> Column:
        return when(has_entry_touch, entry_value).when(within_lookback, inherited_value)

    return Attribution(
        touch=select_by_basis(col("entry_touch"), col(f"{prior_touch_col}.last_touch")),
        basis=select_by_basis("entry", "inherited").otherwise("default"),
        second=select_by_basis(start, prior_start),
    )


def device_last_click(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add device-level last-click attribution: `session_attribution`, `basis` and the timestamp."""
    by_device = attribute_last_click(lookback_days).columns()
    return find_prior_touches(sessions, DEVICE).select(*sessions.columns, *by_device)


def user_last_click(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add the signed-in user's cross-device last click, in columns suffixed with `_user_id`."""
    by_user = attribute_last_click(lookback_days).columns("_user_id")
    return find_prior_touches(sessions, "user_id").select(*sessions.columns, *by_user)


def both_last_clicks(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Combine `device_last_click` and `user_last_click`, using four shuffles instead of six."""
    by_device = attribute_last_click(lookback_days).columns()
    by_user = attribute_last_click(lookback_days, "user_donor").columns("_user_id")
    return find_device_and_user_prior_touches(sessions).select(
        *sessions.columns, *by_device, *by_user
    )


def cut_at_hyphen(sessions: DataFrame, *label_cols: str) -> DataFrame:
    """Shorten labels to the text before their first hyphen: `my-blog / referral` becomes `my`."""
    return sessions.withColumns(
        {name: substring_index(name, "-", 1) for name in label_cols}
    )


def blend_identities(sessions: DataFrame) -> DataFrame:
    """Add `attr_w_user_id`: the user's last click, unless the device's is newer and not direct."""
    by_device = col("session_attribution")
    by_user = col("session_attribution_user_id")
    device_is_newer = col("session_attribution_date") > zeroifnull(
        "session_attribution_date_user_id"
    )
    blended = when(device_is_newer & (by_device != DIRECT), by_device).otherwise(
        by_user
    )
    return sessions.withColumn("attr_w_user_id", blended)


def reconcile_native_label(
    df: DataFrame, computed: str, weak_labels: Sequence[str] = WEAK_NATIVE_LABELS
) -> DataFrame:
    """Choose between `ga_session_attr` and the label in the column named by `computed`.

    Adds `final_session_attribution` and `rule_number`, the number of the first matching rule.
    """
    native_label = col("ga_session_attr")
    computed_label = col(computed)
    rules = [
        (native_label.isin(*weak_labels), computed_label),
        (is_safeframe(native_label), computed_label),
        (is_safeframe(computed_label), lit(PAID_SEARCH)),
        (native_label.isNull(), computed_label),
        (lit(True), native_label),
    ]
    return df.withColumns(
        {
            "final_session_attribution": coalesce(*(when(*rule) for rule in rules)),
            "rule_number": coalesce(
                *(
                    when(condition, number)
                    for number, (condition, _) in enumerate(rules, 1)
                )
            ),
        }
    )


def chained_last_click(
    sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add last-click `channel` and `hops`, using a lookback window that resets on every visit.

    A touch propagates until the gap between the device's sessions exceeds the lookback window.
    `hops` counts the distinct start seconds since the touch's session; it is null for direct.
    """
    start = col("start_second")
    gap = start - col("previous_start")
    candidate = when(
        isnotnull("last_touch"), struct(start, "last_touch", "visit_number")
    )
    scanned = Timeline([DEVICE], "start_second", ["session_key"]).scan(
        sessions,
        {"previous_start": running_max(start, WindowFrame.EARLIER_ROWS)},
        {
            "visit_number": running_sum(
                (gap > 0).cast("long"), WindowFrame.THROUGH_THIS_ROW
            ),
            "chain_start": running_max(
                when(gap.isNull() | (gap > lookback_days * SECONDS_PER_DAY), start),
                WindowFrame.THROUGH_THIS_ROW,
            ),
        },
        {"donor": running_max(candidate, WindowFrame.EARLIER_TIMES)},
    )
    prior_touch = when(col("donor.start_second") >= col("chain_start"), col("donor"))
    hops = col("visit_number") - prior_touch["visit_number"]
    return scanned.select(
        *sessions.columns,
        coalesce_to_direct(coalesce("entry_touch", prior_touch["last_touch"])).alias(
            "channel"
        ),
        when(isnotnull("entry_touch"), 0).otherwise(hops).alias("hops"),
    )
