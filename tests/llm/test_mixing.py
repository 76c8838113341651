import pandas as pd
import pytest
from pyspark.sql.functions import lit

from clicktrail.llm.mixing import mix_sources, plan_mix
from clicktrail.llm.queries import source_mix
from tests.llm.corpus import documents


def brute_force_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while active_weights := {s: w for s, w in weights.items() if s not in targets}:
        allocations = {
            s: remaining_budget * w / sum(active_weights.values())
            for s, w in active_weights.items()
        }
        capped = {s: 2 * sizes[s] for s in allocations if allocations[s] > 2 * sizes[s]}
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


def test_sample_mix_matches_brute_force_targets(spark, sample_dir):
    plan_pdf = source_mix(spark, sample_dir).toPandas()
    plan_pdf = plan_pdf.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), validate="1:1"
    )
    assert plan_pdf["size"].tolist() == [len(text.split()) for text in plan_pdf.text]

    by_source = plan_pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    assert by_source.source_size.max().to_dict() == sizes
    assert by_source.target.max().to_dict() == pytest.approx(
        brute_force_targets(sizes, weights, 1.5)
    )
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert set(plan_pdf.copies) == {0, 1, 2}


def test_sampling_is_exact_monotonic_in_budget_and_partition_independent(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id % 6 = 0, 'small', 'hot') AS source"
    )

    def collect_plan(df, budget):
        plan_pdf = plan_mix(df, {"hot": 1, "small": 1}, budget).toArrow().to_pandas()
        return plan_pdf.set_index("doc_id").sort_index()

    small_plan = collect_plan(docs, 0.25)
    large_plan = collect_plan(docs, 0.9)
    assert small_plan.groupby("source").taken.sum().to_dict() == {
        "hot": 7500,
        "small": 7500,
    }
    assert large_plan.groupby("source").taken.sum().to_dict() == {
        "hot": 34_000,
        "small": 20_000,
    }
    assert (small_plan.copies <= large_plan.copies).all()
    assert small_plan.equals(collect_plan(docs.repartition(5), 0.25))


def test_sources_are_ordered_by_code_point_with_null_last(spark):
    sources = ["B", "a", "￿", "😀", None, "empty"]
    texts = ["w " * 100_000] * 5 + [None]
    rows = plan_mix(
        documents(spark, texts, source=sources), (3, 1, 2), budget=1.8
    ).collect()
    sizes = dict.fromkeys(sources, 100_000) | {"empty": 0}
    weights = {"B": 3, "a": 1, "empty": 2, "￿": 3, "😀": 1, None: 2}
    expected = brute_force_targets(sizes, weights, 1.8)
    assert {row.source: row.target for row in rows} == pytest.approx(expected)


def test_mix_upsamples_by_custom_size_and_excludes_unweighted_sources(spark):
    docs = documents(spark, ["a", "b", "c"], source=["books", None, "spam"])
    mixed_df = mix_sources(
        docs, {"books": 3, None: 1}, budget=4 / 3, max_epochs=3, size=lit(10)
    )
    assert sorted(row.text for row in mixed_df.collect()) == ["a", "a", "a", "b"]
    assert mixed_df.columns == docs.columns
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, [1, -1])
