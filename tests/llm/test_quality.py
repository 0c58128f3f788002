import re
from collections import Counter

import duckdb
from pyspark.sql.functions import (
    array_contains,
    lit,
    raise_error,
    sequence,
    sha2,
    transform,
)

from ludolake.llm import queries, sql
from ludolake.llm.quality import (
    Rule,
    RuleProfile,
    evaluate_quality,
    profile_rules,
    run_cascade,
)
from ludolake.llm.text_statistics import STATISTICS
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_stats(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines),
        num_duplicate_lines,
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n \n \na b\na b \n<#>",
        generate_text(0, 150_000),
    ]
    texts += [
        generate_text(seed, 3 * seed, 9).replace("ne ", "\n") for seed in range(40)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    result = evaluate_quality(documents(spark, rows))
    assert Counter(collect_sorted_rows(result, "doc_id", *STATISTICS)) == Counter(
        (doc_id, *brute_force_quality_stats(text)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(result, ("kept", "n_words"))
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_each_rule_rejects_matching_documents(spark):
    # The low-quality and abusive texts are synthetic test data.
    clean_text = generate_text(0, 200)
    cases = {
        None: clean_text,
        "base": generate_text(0, 49),
        "symbols": clean_text.replace(" ", "$ "),
        "duplicate_lines": clean_text + "\nagain" * 5,
        "short_words": " ".join(chr(0x4E00 + offset) for offset in range(60)),
        "long_words": clean_text.replace(" ", "andsoonandon "),
        "shouting": clean_text.upper(),
        "digits": " ".join(map(str, range(1_000, 1_060))),
        "abuse": clean_text + " You IDIOT.",
    }
    result = evaluate_quality(
        documents(spark, enumerate([*cases.values(), clean_text + " idiotypic"]))
    )
    expected = [
        (doc_id, rule_name, rule_name is None)
        for doc_id, rule_name in enumerate([*cases, None])
    ]
    assert collect_sorted_rows(result, "doc_id", "rejected_by", "kept") == expected


def test_rules_are_ordered_by_new_rejections_per_second():
    seconds = {"idle": 0.1, "slow": 100, "twin": 2, "cheap": 1, "other": 4}
    verdicts = {("cheap", "twin", "slow"): 50, ("other",): 10, ("slow",): 30, (): 900}
    profile = RuleProfile(
        seconds, {frozenset(names): n for names, n in verdicts.items()}
    )
    assert profile.order() == ["cheap", "other", "slow", "idle", "twin"]


def test_profile_measures_selectivity_and_cost(spark):
    def expensive_predicate(text, _):
        digests = transform(sequence(lit(1), lit(9_000)), lambda _: sha2(text, 512))
        return array_contains(digests, "")

    rules = [
        Rule("slow", expensive_predicate),
        Rule("long", lambda _, stats: stats.n_words >= 90),
    ]
    docs = documents(
        spark,
        [(num_words, generate_text(num_words, num_words)) for num_words in range(100)],
    )
    profile = profile_rules(docs, rules)
    assert profile.verdicts == {frozenset(): 40, frozenset({"long"}): 10}
    assert profile.seconds["slow"] > profile.seconds["long"]


def test_cascade_short_circuits_on_first_rejection(spark):
    first_rule = Rule("first", lambda _, stats: stats.n_words > 0)
    unreachable_rule = Rule("second", lambda text, _: raise_error(text).isNull())
    result = run_cascade(
        documents(spark, [(1, generate_text(0, 80)), (2, "")]),
        [first_rule, unreachable_rule],
    )
    assert collect_sorted_rows(result, "rejected_by") == [("base",), ("first",)]


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_labels(spark, sample_folder):
    verdicts = queries.quality_verdicts(spark, sample_folder)
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        assert collect_sorted_rows(verdicts) == sorted(
            connection.sql(sql.QUALITY_VERDICTS).fetchall()
        )
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet")
    labelled_df = verdicts.filter("n_words >= 50").join(labels, "doc_id")
    assert (
        labelled_df.selectExpr("avg(int(kept = (quality = 1 AND toxic = 0)))").first()[
            0
        ]
        > 0.97
    )
