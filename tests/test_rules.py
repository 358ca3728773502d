"""Rule matching on hand-worked rows, and large rule tables against small ones."""

import pytest
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.functions import rules as rule_functions
from hirescope.functions.rules import required_runs
from hirescope.operators import conform, matching
from hirescope.operators.ids import dense_ids
from hirescope.sources.tables import RuleSet, read_raw, read_rules


@pytest.mark.parametrize("pattern, runs", [
    (r"(?iu)(?<![A-Za-z0-9_])(?:front[\s-]?end|ui|UX)(?![A-Za-z0-9_])", ["front", "ui", "ux"]),
    (r"(?i)data[\s-]?engineers?", ["engineer"]), (r"(?!x)x", ["x"]), (r"(?:software)?architects?", ["architect"]),
    (r"ab+cd", ["ab"]), (r"ab*cd", ["cd"]), (r"ab{2}cde", ["cde"]), (r"ab{0,12}", ["a"]), (r"(ab|c)?", [""]), (r"a|", [""]),
    (r"\Qab\E", [""]), (r"[a-c]+", [""]), (r"a\.net|b", ["b", "net"]), (r"(?x) a b", [""]), (r"(a", [""]), (r"konsulent|chef", ["chef", "konsulent"]),
    (r"[]a]bc[^]]", ["bc"]), (r"(?<name>abc)\d", ["abc"]), (r"x(?:abc)*y", ["x"]), (r"[a-z&&[^b]]qq", [""]),
])
def test_required_runs(pattern, runs):
    assert required_runs(pattern) == runs


def rule_set(spark, roles, skills) -> RuleSet:
    empty = {name: spark.createDataFrame([], f"{name} string, pattern string") for name in ("language_name", "framework_name", "db_name")}
    return RuleSet(spark.createDataFrame(roles, "role_id long, role_name string, pattern string"),
                   spark.createDataFrame([], "level_id long, level_name string, pattern string"), *empty.values(),
                   spark.createDataFrame(skills, "skill_name string, pattern string"))


def test_matches_of_hand_worked_rows(spark):
    listings = spark.createDataFrame([("a", "test lead", "docker and docker"), (None, None, "tester"), ("c", "chef", None)],
                                     "job_id string, title string, description string")
    rules = rule_set(spark, [(2, "qa", "test"), (3, "lead", "lead|docker")], [("docker", "dock"), ("none", "zzz")])
    assert {tuple(r) for r in matching.match_rules(listings, rules).collect()} == {
        ("a", "role", "title", "qa"), ("a", "role", "title", "lead"), ("a", "role", "description", "lead"),
        ("a", "skill", "description", "docker"), (None, "role", "description", "qa")}
    assert {tuple(r) for r in matching.best_rule_match(listings, rules.roles, rules.levels).collect()} == {
        ("a", "role", "title", 2, "qa"), ("a", "role", "description", 3, "lead"), (None, "role", "description", 2, "qa")}


def test_indexed_rules_equal_folded_rules(spark, sf0001, monkeypatch):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    latest = workspace.stored(conform.latest_per_job(conform.conformed_listings(raw.feed, raw.search)), "latest")

    def results():
        tables = [matching.match_rules(latest, rules), matching.best_rule_match(latest, rules.roles, rules.levels),
                  matching.classify_role(latest, rules.roles), matching.tag_languages(latest, rules.languages)]
        return [sorted(map(str, t.collect())) for t in tables]

    folded = results()
    monkeypatch.setattr(rule_functions.collect_rules, "__defaults__", (None, 3))
    assert results() == folded


def test_fifty_thousand_rules(spark):
    names = [f"tool{i * 7919 % 100_000}" for i in range(50_000)]
    listings = spark.createDataFrame([("a", "t", f"we use {names[5].upper()} and {names[49_999]}s"), ("b", "t", "nothing")],
                                     "job_id string, title string, description string")
    rules = rule_set(spark, [], [(n, f"(?iu)(?<![a-z0-9]){n}(?![a-z0-9])") for n in names])
    found = matching.match_rules(listings, rules)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("a", "skill", "description", names[5])]


def test_word_lists_settle_rules_as_their_patterns_do(spark):
    """Rules decided by words agree with the regular expression, also beside odd letters and marks."""
    patterns = [r"(?iu)(?<![A-Za-z0-9_])(?:sql|my\s?kit|c\+\+|node.js|a+b|tech lead)(?![A-Za-z0-9_])",
                r"(?iu)(?<![A-Za-z0-9])(?:sql|c#)(?![A-Za-z0-9])", r"(?<=[A-Za-z])\.net", r"(?iu)(?:kit){1}"]
    words = ["sql", "\u017fQL", "my kit", "my\u212aIt", "m\u0131kit", "c++", "C#", "nodexjs", "aaab", "tech lead", "asp.net"]
    edges = ["", "_", "a", "\u00e9", " ", "\u017f", "\u0130", "\u0131", "9", "-"]
    texts = spark.createDataFrame([(a + w + b,) for w in words for a in edges for b in edges] + [(None,)], "text string")
    spelled = texts.withColumn("words", rule_functions.spelled(F.col("text"), patterns))
    for pattern in patterns:
        settled = rule_functions.matches(F.col("text"), pattern, F.col("words"))
        assert spelled.filter(~settled.eqNullSafe(F.col("text").rlike(pattern))).collect() == []
    # Plain words need no regular expression at all.
    assert rule_functions.word_tests(r"(?iu)(?<![A-Za-z0-9_])(?:go|golang)(?![A-Za-z0-9_])") == ([" go ", " golang "], [])


def test_numbering_runs_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    names = spark.createDataFrame([("b",), ("a",)], "name string").mapInPandas(counted, "name string")
    assert sorted(map(tuple, dense_ids(names, ["name"], "id").collect())) == [("a", 1), ("b", 2)]
    assert seen.value == 2


def test_few_texts_are_left_to_regular_expressions(spark):
    """Marks, and words apart from each other, are settled together with the words."""
    patterns = [r"(?iu)(?<![A-Za-z0-9])(?:c#)(?![A-Za-z0-9])", r"(?iu)(?<![A-Za-z0-9_])(?:big\s?query)(?![A-Za-z0-9_])",
                r"(?iu)(?<=[A-Za-z0-9_])\.net(?![A-Za-z0-9_])", "(?!x)x"]
    texts = spark.createDataFrame([("C++ and big plans on the internet, x",), ("C# with Big Query on asp.NET",)], "text string")
    found = texts.select(rule_functions.spelled(F.col("text"), patterns).alias("w")).select("w.*").collect()
    assert [(set(r["sure"]), r["open"]) for r in found] == [(set(), []), (set(patterns[:2]), [patterns[2]])]


@pytest.mark.parametrize("pattern, parts", [
    (r"(?iu)(?:big\s?Query|c\+\+)(?!x)", [[b"big", b"query"], [b"c++"]]), (r"ab{0}c+d.e\.f", [[b"a", b"c", b"d", b"e.f"]]),
    (r"a\Qb[c\E", [[]]), (r"\x41b", [[]]), ("a[b|c]d", [[]]), ("a[b[c]]d", [[]]), ("(?x)a b", [[]]), ("a|", [[b"a"], []]), ("(a(b)?)", [[]])])
def test_literal_parts(pattern, parts):
    assert rule_functions.literal_parts(pattern) == parts
