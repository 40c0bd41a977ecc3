"""Tests for the text statistics behind the quality rules and the documents each rule rejects."""

from firmrisk.llm import queries, queries_sql
from firmrisk.llm.quality_rules import (
    COUNTS,
    QualityRule,
    filter_by_rules,
    with_quality_verdict,
)
from firmrisk.operators.frames import create_local_df
from tests.llm.support import make_documents, make_edge_case_documents, generate_text
from tests.support import assert_matches_sql, collect_column, physical_plan


def test_query_matches_sql(spark, data_dir):
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts, queries_sql.QUALITY_VERDICTS, data_dir)


def test_edge_case_rows_match_sql(spark, tmp_path):
    make_edge_case_documents(spark).select(
        "doc_id", "text", "lang", "kept"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(verdicts, queries_sql.QUALITY_VERDICTS, str(tmp_path))


def test_computes_expected_counts_for_short_text(spark):
    text = "a b c 🙂\n \n- The #<x> ...\na b c 🙂\n \na b c"
    counts = (
        with_quality_verdict(make_documents(spark, [text]))
        .select(*COUNTS)
        .first()
        .asDict()
    )
    assert counts == {
        "n_words": 15,
        "word_chars": 22,
        "n_symbols": 3,
        "n_stop_words": 4,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
        "n_repeat_words": 11,
    }


def test_each_violation_fails_only_its_corresponding_rule(spark):
    # Synthetic texts with deliberate quality defects.
    lines = [generate_text(seed, 10) for seed in range(8)]
    cases = [
        (generate_text(1, 50), []),
        (generate_text(1, 49), ["length"]),
        (f"{generate_text(2, 20)} {generate_text(3, 40)} {generate_text(2, 20)}", []),
        (
            f"{generate_text(2, 20)} {generate_text(3, 39)} {generate_text(2, 20)}",
            ["repeated_words"],
        ),
        (generate_text(1, 60) + "z" * 500, ["word_length"]),
        (generate_text(1, 60) + "#" * 7, ["symbols"]),
        (" ".join(f"word{number}" for number in range(60)), ["stop_words"]),
        (generate_text(1, 60) + "\nmenu" * 4, ["repeated_lines"]),
        ("\n".join(f"• {line}" for line in lines), ["bullet_lines"]),
        ("\n".join(f"{line}…" for line in lines), ["ellipsis_lines"]),
    ]
    verdicts = with_quality_verdict(make_documents(spark, [text for text, _ in cases]))
    assert collect_column(verdicts, "failed_rules", "doc_id") == [
        failed_rules for _, failed_rules in cases
    ]


def test_skips_stop_word_rule_for_unsupported_language(spark):
    text = " ".join(f"sana{number}" for number in range(60))
    docs = create_local_df(
        spark, [(text, lang) for lang in ("fi", "en", None)], "text string, lang string"
    )
    assert [row.lang for row in filter_by_rules(docs).collect()] == ["fi"]


def test_filter_accepts_custom_rules_and_preserves_conflicting_columns(spark):
    docs = make_edge_case_documents(spark)
    filtered = filter_by_rules(docs, [QualityRule("short", "n_words", least=1, most=2)])
    assert (
        filtered.schema == docs.schema
        and collect_column(filtered, "kept", "doc_id") == ["kept"] * 3
    )
    assert with_quality_verdict(make_documents(spark, [])).isEmpty()


def test_plan_extracts_words_and_symbols_once_without_python_udfs_or_shuffle(
    spark, data_dir
):
    plan = physical_plan(queries.quality_verdicts(spark, data_dir))
    assert plan.count("regexp_extract_all(coalesce(text") == 2
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
