from collections import Counter

from pyspark.sql import functions as F

from kerbpin.llm.jobs import source_mix
from kerbpin.llm.mixing import SourceMixer, assign_cyclic_weights
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, get_physical_plan


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s in sizes
            if s not in capped and weights[s] * rate > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * rate) for source in sizes
            }
        capped |= newly_capped


def test_targets_are_allocated_by_weight_and_met_within_tolerance(
    spark, corpus_dir, rows
):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)

    result_df = source_mix(spark, corpus_dir)
    assert "Python" not in get_physical_plan(result_df)
    mix_rows = result_df.collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mix_rows], expected)
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in mix_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_refined_thresholds_are_exact_and_smaller_budget_selects_subset(spark):
    source = F.when(F.col("id") % 3 == 0, "rare").otherwise("common")
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("word").alias("text"), source.alias("source")
    )
    mixer = SourceMixer(docs)
    weights_df = spark.sql(
        "VALUES ('rare', 3), ('common', 1), ('absent', 9) AS weights(source, weight)"
    )
    mix_rows = mixer.selection(mixer.plan(weights_df, budgets=(0.1, 0.5))).collect()

    sampled_sizes = Counter()
    for row in mix_rows:
        sampled_sizes[row.budget, row.source] += row.taken
    assert sampled_sizes == {
        (0.1, "rare"): 2250,
        (0.1, "common"): 750,
        (0.5, "rare"): 11_250,
        (0.5, "common"): 3750,
    }
    copies = {(row.budget, row.doc_id): row.copies for row in mix_rows}
    assert all(copies[0.1, doc_id] <= copies[0.5, doc_id] for doc_id in range(30_000))


def test_threshold_splits_large_group_of_duplicate_rows(spark):
    is_duplicate = F.col("id") < 1000
    docs = spark.range(3000).select(
        F.when(~is_duplicate, F.col("id")).alias("doc_id"),
        F.lit("two words").alias("text"),
        F.when(F.col("id") < 1010, "copies").otherwise("varied").alias("source"),
    )
    mixer = SourceMixer(docs)
    plan = mixer.plan(
        spark.sql("VALUES ('copies', 1), ('varied', 1) AS weights(source, weight)")
    )

    assert dict(mixer.selection(plan).groupBy("source").sum("taken").collect()) == {
        "copies": 3000,
        "varied": 3000,
    }
    assert dict(mixer.mixed(plan).groupBy("source").count().collect()) == {
        "copies": 1500,
        "varied": 1500,
    }


def test_mix_replicates_full_rows_regardless_of_partitioning(spark, corpus_dir, docs):
    mixer = SourceMixer(docs.repartition(2))
    mixed_df = mixer.mixed(mixer.plan(assign_cyclic_weights(mixer.sources)))
    assert mixed_df.dtypes == docs.dtypes
    mix_rows = source_mix(spark, corpus_dir).collect()
    expected = [(row.doc_id, "own size") for row in mix_rows for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id", "size"), expected)


def test_empty_corpus_returns_empty_mix(no_docs):
    mixer = SourceMixer(no_docs)
    assert (
        mixer.selection(mixer.plan(assign_cyclic_weights(mixer.sources))).collect()
        == []
    )
