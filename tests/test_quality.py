from collections import Counter

import pytest
from coldtrail.quality import checks, rules
from tests.support import to_multiset, make_df, to_dict


def test_declared_rule_counts_by_type():
    rule_counts = Counter(rule.name for rule in checks.RULES)
    assert [
        rule_counts[name]
        for name in ("unique", "not_null", "accepted_values", "relationships")
    ] == [14, 40, 8, 9]


def test_each_rule_type_detects_violations(spark):
    relations = {
        "child": make_df(
            spark,
            "v string",
            [(v,) for v in ("a", "a", "it's", "", "B", "B", None, None, None)],
        ),
        "parent": make_df(
            spark, "w string", [("a",), ("a",), ("it's",), ("b",), ("unused",), (None,)]
        ),
        "never_built": None,
    }
    declared_rules = [
        rules.unique("child", "v"),
        *rules.not_null("child", "v"),
        rules.accepted_values("child", "v", ["a", "b", "it's"]),
        rules.relationship("child", "v", "parent", "w"),
        rules.accepted_values_from("parent", "w", "never_built"),
        rules.unique("never_built", "v"),
    ]
    assert to_multiset(
        rules.count_failures(relations, declared_rules).drop("column_name")
    ) == to_multiset(
        (rule.relation, rule.name, failures)
        for rule, failures in zip(declared_rules, [2, 3, 2, 3, 4, 0], strict=True)
    )
    assert to_dict(
        rules.find_violations(relations, declared_rules[3:4]), "value", "occurrences"
    ) == {"": 1, "B": 2}


def test_flags_only_leads_with_multiple_current_versions(spark):
    versions = [
        ("twice", True),
        ("twice", True),
        ("once", True),
        ("once", False),
        ("gone", False),
        ("gone", False),
    ]
    dim_lead = make_df(spark, "slug string, is_current boolean", versions)
    assert checks.leads_with_multiple_current_versions(dim_lead).collect() == [
        ("twice", 2)
    ]


def test_flags_only_negative_days_to_reply(spark):
    replies_df = make_df(
        spark,
        "reply_id string, days_to_reply bigint",
        [("a", -1), ("b", 0), ("c", None)],
    )
    assert checks.replies_before_send(replies_df).collect() == [("a", -1)]


@pytest.mark.parametrize(
    ("weeks", "expected"), [([(2, 1)], []), ([(2, 0)], [(2, 2, 0, 1)]), ([], [])]
)
def test_non_empty_funnel_must_reconcile_with_fact_tables(spark, weeks, expected):
    funnel_df = make_df(spark, "emails_sent bigint, human_replies bigint", weeks)
    replies_df = make_df(spark, "is_human_reply boolean", [(True,), (False,)])
    assert (
        checks.funnel_drift(funnel_df, spark.range(2), replies_df).collect() == expected
    )
