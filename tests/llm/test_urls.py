"""Test site rules against hand-written cases and SQL, and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from corater.llm import SiteRule, jobs, jobs_sql, judge_urls, mine_block_rules, urls
from corater.llm.corpus import CORPUS_COLUMNS
from tests.comparison import assert_same_rows, rows, run_sql
from tests.llm.corpora import random_text, has_python_operator, with_conflicting_columns


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        spark.createDataFrame(list(pages), "page_id bigint, url string")
    )


def run_mine_block_rules(spark, labelled_urls, **options):
    return mine_block_rules(
        with_conflicting_columns(
            spark.createDataFrame(labelled_urls, "url string, blocked boolean")
        ),
        **options,
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://Example.ORG": ("example.org", "", None, "allow"),
        "http://a.example.org/en/17?x=/es/": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.net?u=http://b.com/de/": ("a.net", "", None, "allow"),
        "http://a.com/fr/\n"
        + "x" * 100_000: ("a.com", "/fr/\n" + "x" * 100_000, "com/fr/", "allow"),
    }
    verdicts_df = judge_urls(
        make_pages_df(spark, enumerate(cases)),
        jobs.SITE_RULES,
        run_mine_block_rules(spark, []),
    )
    assert [row[1:5] for row in rows(verdicts_df)] == list(cases.values())


def test_mined_rules_are_minimal_high_confidence_itemsets(either_spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdefghijkl", 4)) for _ in range(600)]
    labels = [
        ("a" in basket or {"b", "c"} <= set(basket)) != (rng.random() < 0.04)
        for basket in baskets
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for basket, label in zip(baskets, labels):
        subsets = [
            frozenset(subset)
            for size in range(1, 5)
            for subset in combinations(basket, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * label)
    confident = {
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 10 and (n + 1) / (total_counts[tokens] + 2) >= 0.9
    }
    expected = {
        tokens: blocked_counts[tokens]
        for tokens in confident
        if not any(other < tokens for other in confident)
    }

    labelled_urls = [
        (f":///{'/'.join(basket)}/{n}", label)
        for n, (basket, label) in enumerate(zip(baskets, labels))
    ]
    rules_df = run_mine_block_rules(
        either_spark,
        [*labelled_urls, *labelled_urls[:50], (None, True), (":///a", None)],
        min_count=10,
    )
    assert {
        frozenset(token[-1] for token in rule.tokens): rule.support
        for rule in rules_df.collect()
    } == expected
    assert {frozenset("a"), frozenset("bc")} <= expected.keys()


def test_falls_back_to_mined_rules_when_no_site_rule_matches(either_spark):
    site_labels = {"free-bets": True, "free-books": False, "no-bets": False}
    rules_df = run_mine_block_rules(
        either_spark,
        [
            (f"http://{site}.net/{n}", site_labels[site])
            for site in site_labels
            for n in range(18)
        ],
    )
    pages = [
        (1, "https://bets.FREE.com/"),
        (1, "http://free.net/bets"),
        (2, "http://free-bets.org/"),
        (3, None),
    ]
    verdicts_df = judge_urls(
        make_pages_df(either_spark, [*pages, pages[0], (None, pages[0][1])]),
        jobs.SITE_RULES,
        rules_df,
    )
    assert rows(verdicts_df, "page_id", "verdict", "confidence") == [
        *[
            (None, "block", 0.95),
            (1, "allow", None),
            (1, "block", 0.95),
            (1, "block", 0.95),
        ],
        *[(2, "allow", 0.95), (3, "allow", None)],
    ]
    assert (
        verdicts_df.filter("page_id = 2").first().mined_rule == "host:bets & host:free"
    )
    assert not has_python_operator(verdicts_df)


def test_long_recurring_url_avoids_combinatorial_explosion(spark):
    long_path = random_text(0, 60).replace(" ", "/")
    rules_df = run_mine_block_rules(
        spark,
        [(f"http://a.net/{long_path * (n % 2)}/{n}", n % 2 == 1) for n in range(40)],
    )
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * len(
        set(long_path.split("/"))
    )


@pytest.mark.parametrize("letters", ["abcdefghijkl", "abcdefghijklmnop"])
def test_mines_all_rules_from_urls_with_many_tokens(either_spark, letters):
    rng = random.Random(0)
    baskets = [set(rng.sample(letters, len(letters) - 3)) for _ in range(60)]
    baskets += [set(rng.sample(letters, 3)) for _ in range(60)]
    cases = [
        (basket, set("ab") <= basket or set("cde") <= basket) for basket in baskets
    ]
    cases += [({"z", *letters}, True)] * 20
    expected = {}
    for size in range(1, len(letters) + 2):
        for tokens in map(frozenset, combinations(f"{letters}z", size)):
            labels = [label for basket, label in cases if tokens <= basket]
            support = sum(labels)
            confidence = (sum(labels) + 1) / (len(labels) + 2)
            if (
                support >= 20
                and confidence >= 0.9
                and not any(other < tokens for other in expected)
            ):
                expected[tokens] = (support, confidence)

    labelled_urls = [
        (f":///{'/'.join(sorted(basket))}/{n}", label)
        for n, (basket, label) in enumerate(cases)
    ]
    rules = run_mine_block_rules(either_spark, labelled_urls, min_count=20).collect()
    assert {
        frozenset(token[-1] for token in rule.tokens): rule[1:] for rule in rules
    } == expected
    assert (
        len(rules) == len(expected)
        and {frozenset("z"), frozenset("ab")} <= expected.keys()
    )


def test_long_template_of_low_confidence_tokens_yields_all_pairs(spark):
    words = sorted(set(random_text(0, 40).split()))
    blocked_urls = [(f":///{'/'.join(words)}/{n}", True) for n in range(10)]
    rules_df = run_mine_block_rules(
        spark, [*blocked_urls, *((f":///{word}", False) for word in words)]
    )
    expected = [[f"path:{word}" for word in pair] for pair in combinations(words, 2)]
    assert sorted(rule.tokens for rule in rules_df.collect()) == expected
    pages = [(1, f":///{words[0]}/{words[1]}"), (2, f":///{words[0]}")]
    assert rows(
        judge_urls(make_pages_df(spark, pages), [], rules_df), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


def test_token_combinations_are_derived_from_frequent_itemsets(spark, monkeypatch):
    original_frequent_itemsets = urls._frequent_itemsets
    monkeypatch.setattr(
        urls,
        "_frequent_itemsets",
        lambda *args: original_frequent_itemsets(*args).filter("size(items) = 1"),
    )
    path_labels = {
        "a/b": True,
        "a/c": True,
        "x/y": True,
        **dict.fromkeys("abcxy", False),
    }
    rules_df = run_mine_block_rules(
        spark,
        [
            (f":///{path}/{n}", path_labels[path])
            for path in path_labels
            for n in range(10)
        ],
    )
    assert rows(rules_df, "tokens") == [(["path:x", "path:y"],)]


def test_raises_when_max_itemsets_is_exceeded(spark):
    blocked_urls = [
        (f":///{'/'.join(tokens)}/{n}", True)
        for tokens in combinations("abcdefghijkl", 11)
        for n in range(5)
    ]
    with pytest.raises(PySparkException, match="over 500 frequent itemsets"):
        run_mine_block_rules(
            spark,
            [*blocked_urls, *((f"{url}/0", False) for url, _ in blocked_urls)],
            max_itemsets=500,
        )


def test_breaks_ties_between_matching_rules(spark):
    rule_rows = [
        (["path:a"], 9, 0.9),
        (["path:b"], 9, 0.9),
        (["path:c"], 8, 0.9),
        (["path:d"], 1, 0.95),
    ]
    rules_df = spark.createDataFrame(
        rule_rows, "tokens array<string>, support bigint, confidence double"
    )
    site_rules = [SiteRule("allow", "net", "/a/"), SiteRule("block", "x.net", "/")]
    verdicts_df = judge_urls(
        make_pages_df(spark, enumerate([":///a/b/c", ":///a/c", "://x.net/a/d"])),
        site_rules,
        rules_df,
    )
    expected = [(0, "path:b", None), (1, "path:a", None), (2, "path:d", "net/a/")]
    assert rows(verdicts_df, "page_id", "mined_rule", "rule") == expected


def test_empty_input_returns_no_verdicts(spark):
    assert (
        rows(judge_urls(make_pages_df(spark, []), [], run_mine_block_rules(spark, [])))
        == []
    )


def test_url_verdicts_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    expected = run_sql(jobs_sql.URL_SITE_RULES, data_dir, CORPUS_COLUMNS)
    assert_same_rows(verdicts_df.select(*expected.column_names).toArrow(), expected)
    # These pages' labels are independent of their URLs, so any mined rule would be a false positive.
    assert verdicts_df.filter("mined_rule IS NOT NULL").isEmpty()
