import random

from clicktrail.operators import identity
from tests.builders import event, make_df, values


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    nodes = random.Random(3).sample(range(1000), 600)
    chain = nodes[:300]
    hub = nodes[300]
    spokes = nodes[301:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        (hub, hub),
    ] * 2
    calls, real_write = [], identity.write_and_reread
    monkeypatch.setattr(
        identity, "write_and_reread", lambda df: calls.append(1) or real_write(df)
    )

    roots_df = identity.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, min(members))
        for members in (chain, [hub, *spokes])
        for node in sorted(members)[1:]
    )
    assert len(calls) <= 12


def test_identity_resolution_ignores_placeholders_and_separates_user_and_device_ids(
    spark,
):
    sign_ins = [("a", "b"), ("c", "b"), ("c", "x"), (None, "y")]
    sign_ins += [("b", "undefined"), ("c", "undefined")]
    raw_df = make_df(
        spark, [event(device=device, user=user) for device, user in sign_ins]
    )
    identities_df = identity.resolve_identities(raw_df)
    assert values(identities_df, *identities_df.columns, by="user_pseudo_id") == [
        ("a", "a", 2, 2),
        ("b", "b", 1, 0),
        ("c", "a", 2, 2),
    ]
