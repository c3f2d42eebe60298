import random
import re

import pytest

from coldtrail.llm import queries
from coldtrail.llm.urls import judge_urls, parse_rules
from tests.llm.corpus import write_tables
from tests.support import to_multiset, make_df, to_dict

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs mapped to their expected host, path, rule and verdict.
CASES = {
    "https://example.com/en/a?x=/#y": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://A.WWW.Example.COM/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://É.net/fr/a\nb://c.com/": ("É.net", "/fr/a\nb://c.com/", "net/fr/", "block"),
    "://net/es/" + "a/" * 50_000: ("net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    pages = [
        {"page_id": index or None, "url": url} for index, url in enumerate(CASES)
    ] * 2
    verdicts_df = queries.url_verdicts(spark, write_tables(tmp_path, pages=pages))
    assert to_multiset(verdicts_df) == to_multiset(
        (page["page_id"], *CASES[page["url"]]) for page in pages
    )


@pytest.mark.parametrize("trie_characters", [10_000, 200])
def test_trie_lookup_matches_brute_force(spark, trie_characters):
    rng = random.Random(3)

    def random_host_and_path():
        path = "".join(rng.choices("ab//", k=rng.randint(0, 4)))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))),
            path and f"/{path}",
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(80)
    ]
    host_path_pairs = [random_host_and_path() for _ in range(600)]

    def expected_row(host, path):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if re.search(rf"(^|\.){re.escape(domain)}$", host)
            and path.startswith(path_prefix)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "block", None))[2:]

    pages_df = make_df(
        spark,
        "url string",
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
    )
    verdicts_df = judge_urls(
        pages_df,
        make_df(spark, RULES_SCHEMA, rules),
        default="block",
        trie_characters=trie_characters,
    )
    assert to_multiset(
        verdicts_df.select("host", "path", "verdict", "rule")
    ) == to_multiset(expected_row(*pair) for pair in host_path_pairs)


def test_block_wins_ties_and_incomplete_rules_are_ignored(spark):
    rules = [
        ("allow", "a.org", None),
        ("block", "A.org", ""),
        (None, "b.org", ""),
        ("block", None, "/"),
    ]
    pages_df = make_df(spark, "url string", [("http://a.org",), ("http://b.org/",)])
    verdicts_df = judge_urls(pages_df, make_df(spark, RULES_SCHEMA, rules))
    assert to_dict(verdicts_df, "host", "verdict") == {
        "a.org": "block",
        "b.org": "allow",
    }
    assert to_multiset(
        judge_urls(pages_df, make_df(spark, RULES_SCHEMA, [])).select("rule", "verdict")
    ) == {(None, "allow"): 2}


def test_parse_rules_skips_comments_and_rejects_invalid_lines(spark):
    lines = [
        (" block  ads.example.com/x \r",),
        ("# a comment",),
        ("",),
        (None,),
        ("allow org",),
    ]
    rules_df = parse_rules(make_df(spark, "value string", lines))
    assert to_multiset(rules_df) == to_multiset(
        [("block", "ads.example.com", "/x"), ("allow", "org", "")]
    )
    with pytest.raises(Exception, match="not a URL rule: deny org"):
        parse_rules(make_df(spark, "value string", [("deny org",)])).collect()
