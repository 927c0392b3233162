from pyspark.sql.functions import col, raise_error, when

from tallyloom.llm import jobs, quality
from tallyloom.llm.corpus import read_documents
from tallyloom.llm.quality import RULES, Rule, Signal, drop_low_quality, order_rules
from tests.comparison import assert_same_rows, sample_dir
from tests.llm.corpora import documents, generate_text, read_table_rows
from tests.test_plans import get_executed_plan, count_shuffles


def test_signals_match_expected_values(spark):
    texts = [
        None,
        "é# |\n \n \né# |",
        "a " * 8,
        "a " * 9,
        "1 2 3 4 5 6 7 8 x\n1 2 3 4 5 6 7 8",
    ]
    report = quality.quality_report(documents(spark, enumerate(texts)), RULES).orderBy(
        "doc_id"
    )
    assert report.select(*quality.REPORTED_SIGNALS).collect() == [
        (0, 0, 0, 0, 0),
        (4, 6, 4, 1, 0),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (17, 17, 0, 0, 16),
    ]


def test_filter_result_is_independent_of_rule_order(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    forward_df, reversed_df = (
        drop_low_quality(docs, rules) for rules in (RULES, RULES[::-1])
    )
    assert forward_df.schema == docs.schema
    assert_same_rows(forward_df.collect(), reversed_df.collect())
    reported_ids_df = (
        quality.quality_report(docs, RULES).filter("kept").select("doc_id")
    )
    assert_same_rows(forward_df.select("doc_id").collect(), reported_ids_df.collect())


def test_rejected_document_skips_later_signals(spark, monkeypatch):
    failing_signal = Signal(
        lambda: when(col("text") == "short", raise_error("reached")).otherwise(0)
    )
    monkeypatch.setitem(quality.SIGNALS, "trap", failing_signal)
    docs = documents(spark, [(1, "short"), (2, generate_text(30, 1))])
    filtered_df = drop_low_quality(
        docs, [RULES[0], Rule("trapped", "trap > 0", ("trap",))]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    too_short, repetitive, symbols, shouting, _, repeated_lines, _ = RULES
    costs = dict.fromkeys(quality.SIGNALS, 0.0)
    costs |= {
        "words": 1.0,
        "n_repeat_words": 9.0,
        "n_symbols": 1.0,
        "n_shouted": 1.0,
        "lines": 1.5,
    }
    failure_counts = {
        frozenset({"too_short", "shouting"}): 50,
        frozenset({"repetitive"}): 30,
        frozenset({"symbols"}): 10,
        frozenset({"repeated_lines"}): 10,
    }
    expected = [too_short, symbols, repeated_lines, repetitive, shouting]
    assert order_rules(expected[::-1], costs, failure_counts) == expected


def test_cascade_starts_with_rule_that_rejects_sample(spark):
    uppercase_docs = documents(
        spark, ((n, generate_text(40, n).upper()) for n in range(30))
    )
    assert quality.plan_cascade(uppercase_docs)[0].name == "shouting"


def test_cascade_tokenizes_once_without_shuffles_or_python_udfs(spark, odd_dir):
    filtered_df = drop_low_quality(read_documents(spark, odd_dir), RULES)
    assert count_shuffles(filtered_df) == 0 and "Python" not in get_executed_plan(
        filtered_df
    )
    assert get_executed_plan(filtered_df).count(r"[^\x20\x09-\x0D]+") == 1


def test_signal_filter_does_not_retokenize_per_window(spark, odd_dir):
    report = quality.quality_report(read_documents(spark, odd_dir), RULES)
    assert "slice(regexp_extract_all" not in get_executed_plan(
        report.filter("n_repeat_words > 0")
    )


def test_quality_predictions_match_labels(spark):
    input_dir = sample_dir("sf0.1")
    labels = dict(read_table_rows(input_dir, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in jobs.document_quality(spark, input_dir).collect()
        if row.doc_id in labels
    ]
    good_passed = [
        row.kept for row in labelled_rows if labels[row.doc_id] and not row.base_failed
    ]
    bad_passed = [row.kept for row in labelled_rows if not labels[row.doc_id]]
    assert sum(good_passed) >= 0.995 * len(good_passed) and sum(
        bad_passed
    ) <= 0.01 * len(bad_passed)
