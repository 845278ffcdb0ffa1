import hashlib

from ringlake.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.samples import create_corpus_df, generate_edge_case_rows, texts_of
from tests.support.frames import get_physical_plan, collect_sorted_tuples, values


def test_dedup_results_match_brute_force_on_edge_cases(crowded):
    texts = {
        doc_id: text.lower()
        for doc_id, text in texts_of(generate_edge_case_rows()).items()
    }
    expected = []
    for doc_id, text in texts.items():
        group_ids = [other_id for other_id in texts if texts[other_id] == text]
        expected.append(
            (
                doc_id,
                max(group_ids),
                len(group_ids),
                doc_id == max(group_ids),
                hashlib.sha256(text).digest(),
            )
        )
    assert (
        collect_sorted_tuples(
            DigestIndex(crowded).add(
                create_corpus_df(crowded, generate_edge_case_rows())
            )
        )
        == expected
    )


def test_index_deduplicates_across_batches_and_is_idempotent(spark, target):
    DigestIndex(spark, target, buckets=4).add(
        create_corpus_df(spark, [(1, "old"), (2, "Old")])
    )
    reopened_index = DigestIndex(spark, f"{target}/", buckets=99)
    for _ in range(2):
        result_df = reopened_index.add(
            create_corpus_df(spark, [(7, "OLD"), (8, "new"), (9, "new")])
        )
        assert collect_sorted_tuples(result_df, "doc_id", "keep_id", "kept") == [
            (7, 2, False),
            (8, 9, False),
            (9, 9, True),
        ]
        assert values(spark.read.parquet(target), "keep_id") == [2, 9]

    plan = get_physical_plan(
        reopened_index.unknown(
            spark.range(9).selectExpr("binary(string(id)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (3, ""),
            (4, None),
            (5, "É"),
            (6, "é"),
            (None, "b"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "digest") == [
        (doc_id, text, "digest")
        for doc_id, text in [(2, "A"), (4, None), (5, "É"), (6, "é")]
    ]
