import zlib

from hashmark.llm.training import bounded_sample, is_held_out, sample_labelled_texts
from hashmark.runtime import literal_table
from tests.llm.corpus import create_documents_df
from tests.support.compare import rows_of, collect_values


def test_holdout_fold_is_assigned_by_doc_id_checksum(spark):
    holdout_df = spark.range(-20, 100).toDF("doc_id").filter(is_held_out())
    assert collect_values(holdout_df, "doc_id") == [
        doc_id
        for doc_id in range(-20, 100)
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]


def test_sample_of_skewed_keys_is_full_size_and_independent_of_partitioning(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    first_sample, second_sample = (
        collect_values(
            bounded_sample(skewed_df.repartition(num_partitions), 500, ["key"]), "key"
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(set(first_sample)) == 500


def test_averages_conflicting_labels_and_skips_invalid_labels(spark):
    labels = [(0, 1), (0, 0), (1, 1), (2, 0), (3, None), (4, 1), (None, 1), (99, 1)]
    corpus_df = create_documents_df(
        spark, ["disputed", "copy", "copy", "unlabelled", None]
    )
    sample_df = sample_labelled_texts(
        corpus_df, literal_table(spark, labels, "doc_id bigint, good int"), "good", 100
    )
    assert rows_of(sample_df) == [("", 1.0), ("copy", 0.5), ("disputed", 0.5)]
