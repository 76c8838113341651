"""Test the conversion upload with synthetic orders and click IDs."""

import pytest

from clicktrail import read_stored
from clicktrail.analysis.conversions import build_click_conversions
from clicktrail.analysis.orders import current_orders
from clicktrail.cli import main
from clicktrail.jobs.conversion_upload import write_conversion_upload
from tests.builders import (
    DAY,
    T,
    make_df,
    purchase,
    stopped_at_commit,
    treated,
    values,
    visit,
    write_table,
)

CONSENT_DENIED = {"privacy_info": {"ads_storage": "No"}}


def click(order_id, timestamp=T, gclid="g", **kwargs):
    return visit(timestamp, device=order_id, collected={"gclid": gclid}, **kwargs)


def sale(order_id, timestamp=T + 9, session=T, **kwargs):
    return purchase(timestamp, session, device=order_id, transaction=order_id, **kwargs)


def update(order_id, status="paid", total=5.0, number=0):
    state = {"order_status": status, "order_total": total}
    return {"update_id": number, "transaction_id": order_id} | state


def conversions(spark, events, *updates):
    initial_updates = [
        update(order_id) for order_id in {row["user_pseudo_id"] for row in events}
    ]
    orders_df = current_orders(
        make_df(spark, [*initial_updates, *updates], "order_updates")
    )
    return build_click_conversions(orders_df, treated(spark, events))


def test_attributes_order_to_last_click_within_lookback_of_first_purchase(spark):
    events = [
        *(click("edge"), sale("edge", T + 30 * DAY)),
        *(click("late"), sale("late", T + 30 * DAY + 0.001)),
        *(sale("early"), click("early", T + 10), sale("early", T + 11)),
        *(
            click("tie", gclid="a"),
            click("tie", gclid="b"),
            sale("tie", T),
            sale("tie", T),
        ),
        *(
            click("mail"),
            click("mail", T + 1, ""),
            visit(T + 2, "a / b", device="mail"),
        ),
        sale("mail"),
    ]
    df = conversions(
        spark, events, update("tie", total=None, number=1), update("untracked")
    )
    assert values(
        df, "transaction_id", "gclid", "conversion_value", by="transaction_id"
    ) == [
        ("edge", "g", 5),
        ("mail", "g", 5),
        ("tie", "b", 0),
    ]


def test_consent_denial_applies_only_on_matched_click_purchase_or_their_duplicates(
    spark,
):
    events = [
        *(click("click"), click("click", **CONSENT_DENIED), sale("click")),
        *(click("sale"), sale("sale"), sale("sale", session=None, **CONSENT_DENIED)),
        *(
            click("other click"),
            click("other click", gclid="a", **CONSENT_DENIED),
            sale("other click"),
        ),
        *(
            click("other sale"),
            sale("other sale"),
            sale("other sale", session=T + 1, **CONSENT_DENIED),
        ),
    ]
    refunds = [
        update(order_id, "refunded", number=1) for order_id in ("click", "other click")
    ]
    df = conversions(spark, events, *refunds)
    assert dict(df.select("transaction_id", "action").collect()) == {
        "click": "withhold",
        "sale": "withhold",
        "other click": "retract",
        "other sale": "upload",
    }


@pytest.mark.parametrize("just_after", [False, True])
def test_rerun_after_crash_leaves_each_order_in_at_most_one_partition(
    spark, tmp_path, just_after
):
    def write_actions(**actions):
        df = spark.createDataFrame(
            list(actions.items()), "transaction_id string, action string"
        )
        assert dict(write_conversion_upload(df, str(tmp_path)).collect()) == actions

    write_actions(A="upload", B="upload")
    with stopped_at_commit(just_after=just_after):
        write_actions(A="retract", B="withhold")
    write_actions(A="retract", B="withhold")
    assert spark.read.parquet(str(tmp_path)).collect() == [("A", "retract")]


def test_conversions_command_writes_upload_from_treated_table(spark, tmp_path):
    data_dir = write_table(tmp_path, "raw_events", [click("A"), sale("A")])
    write_table(tmp_path, "order_updates", [update("A")])
    table_args = f"--data {data_dir} --treated {data_dir}/treated"
    main(f"backfill {table_args} --first 2025-12-01 --last 2025-12-01".split())
    main(f"conversions {table_args} --output {data_dir}/out".split())
    assert spark.read.parquet(f"{data_dir}/out/action=upload").first().gclid == "g"

    main(f"conversions {table_args} --output {data_dir}/out --lookback-days 0".split())
    assert read_stored(spark, f"{data_dir}/out").isEmpty()
