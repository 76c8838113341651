import duckdb

from clicktrail.llm.exact_duplicates import drop_exact_copies, mark_exact_copies
from clicktrail.llm.queries import exact_duplicates
from clicktrail.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def assert_matches_sql(spark, data_dir, file_pattern="documents.parquet"):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_pattern}'")
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(exact_duplicates(spark, str(data_dir)), expected)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_detects_single_byte_differences_near_chunk_boundaries(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A", "a ", "a\0", *["hot"] * 5000]
    for length in (62, 63, 64, 1086, 1087, 1088, 17_471, 17_472, 400_000):
        texts += ["x" * length + suffix for suffix in ("a", "a", "b", "é", "è", "è")]
    texts += [prefix + "x" * 2000 for prefix in "aabb"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(spark, tmp_path, "documents.parquet/*.parquet")


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "a", "x"),
        (None, "b", "x"),
        (None, "b", "y"),
    ]
    rows += [(1, "c", "x"), (2, "", "x"), (3, None, None)]

    def build_docs(records):
        ids, texts, sources = zip(*records)
        return documents(spark, texts, doc_id=ids, source=sources)

    kept_rows = (
        mark_exact_copies(build_docs(rows))
        .filter("kept")
        .select("keep_id", "group_size")
        .collect()
    )
    assert sorted(map(tuple, kept_rows), key=repr) == [
        (1, 1),
        (1, 3),
        (3, 2),
        (None, 2),
    ]

    deduplicated_df = drop_exact_copies(build_docs(rows))
    assert {row.text for row in deduplicated_df.collect()} == {"a", "b", "c", None}
    assert_same_rows(drop_exact_copies(build_docs(rows[::-1])), deduplicated_df)
