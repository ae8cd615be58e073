import re
from collections import Counter

from kerbpin.llm.jobs import quality_rule_verdicts
from kerbpin.llm.quality_rules import BASE_POLICY, ablate, apply_policy, build_ledger
from tests.llm.corpus import documents, junk, generate_prose, split_words
from tests.support import assert_same_rows, get_physical_plan


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force(spark, corpus_dir, rows):
    results = quality_rule_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows],
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert all(row.kept for row in results if row.doc_id in range(24))


def test_policies_and_ablations_use_precomputed_metrics(spark):
    texts = [generate_prose(0, 50), junk(0), junk(1), junk(2), "too short ###"]
    metrics_df = build_ledger(
        documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    )
    assert {row.doc_id for row in apply_policy(metrics_df).collect() if row.kept} == {0}
    assert {
        row.doc_id
        for row in apply_policy(metrics_df, BASE_POLICY).collect()
        if row.kept
    } == {0, 1, 2}

    ablation = {row.rule: tuple(row[1:]) for row in ablate(metrics_df).collect()}
    assert ablation["many_symbols"] == (2, 1, 60)
    assert ablation["too_few_words"] == (1, 0, 0)
    assert ablation["repeated_lines"] == (0, 0, 0)


def test_metrics_use_single_scan_without_python_udf_or_shuffle(docs):
    plan = get_physical_plan(apply_policy(build_ledger(docs)).filter("kept"))
    assert not re.search("Python|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_empty_input_returns_empty_ablation(no_docs):
    assert ablate(build_ledger(no_docs)).collect() == []
