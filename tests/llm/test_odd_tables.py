"""Corpus operators on tables without rows or ratings, and with columns named like their own."""

from projectlens.llm import decontamination, quality

RATINGS = "doc_id long, grade int"


def test_quality_without_ratings_keeps_all(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for ratings in ([], [(1, None)], [(9, 1)]):
        model = quality.train_quality(docs, spark.createDataFrame(ratings, RATINGS))
        assert [r.expected for r in quality.quality_scores(docs, model).collect()] == [0.0, 0.0]
        assert quality.drop_poor(docs, model).count() == 2
    assert quality.drop_poor(docs.limit(0), model).count() == 0


def test_decontamination_keeps_a_column_of_its_own_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "mine"), (2, "x a b", "yours"), (3, None, None)],
                                 "doc_id long, text string, benchmark_hits string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for benchmark, kept in ((items, [(2, "x a b", "yours"), (3, None, None)]), (items.limit(0), [tuple(r) for r in docs.collect()])):
        clean = decontamination.drop_contaminated(docs, benchmark)
        assert clean.columns == docs.columns and sorted(map(tuple, clean.collect())) == kept
    assert decontamination.benchmark_hits(docs, items).where("size(benchmark_hits.items) = 1").count() == 1
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
