"""All hosts and list entries in these tests are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ludolake.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def make_rules_df(spark, rows):
    """Build rules from (rule, action, listed[, expires]) tuples, with times in epoch seconds."""
    padded_rows = ((*row, None)[:4] for row in rows)
    rules_df = literal_rows(
        spark, padded_rows, "rule string, action string, listed long, expires long"
    )
    return rules_df.withColumns(
        {
            "category": F.lit("spam"),
            "listed_at": F.timestamp_seconds("listed"),
            "expires_at": F.timestamp_seconds("expires"),
        }
    )


def make_captures_df(spark, rows):
    captures_df = literal_rows(spark, rows, "url string, second long")
    return captures_df.withColumn("fetched_at", F.timestamp_seconds("second"))


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries = [
        ("Spam.example", "block", 10),
        ("https://spam.example:443/", "BLOCK", 10),
        ("spam.example", "remove", 20),
        ("spam.example", "allow", 30, 35),
        ("spam.example", "remove", 40),
        ("spam.example", "block", 40),
        ("lapsed.example", "block", 9, 9),
        (None, "block", 1),
        ("", "block", 1),
        ("undated.example", "block", None),
        ("odd.example", "frown", 1),
    ]
    intervals_df = build_validity_intervals(make_rules_df(spark, entries))
    epoch_cols = [
        F.unix_seconds(name).alias(name) for name in ("valid_from", "valid_to")
    ]
    assert collect_sorted_tuples(
        intervals_df.select("rule", *epoch_cols, "action")
    ) == [
        ("spam.example", 10, 20, "block"),
        ("spam.example", 30, 35, "allow"),
        ("spam.example", 40, None, "block"),
    ]


def test_block_flags_match_brute_force_with_host_skew(spark, as_if_large):
    rng = random.Random(1)
    rules = ["a.example", "a.example/x", "b.a.example", "b.a.example/x/y", "c.example"]
    rules_by_url = {
        "http://a.example/": rules[:1],
        "http://a.example/xy": rules[:1],
        "http://b.a.example/x?q": rules[:3],
        "http://w.b.a.example/x/y/z": rules[:4],
        "http://ba.example/x": [],
        "http://c.example": rules[4:],
    }
    entries = [
        (rule, rng.choice(ACTIONS), listed_at, rng.choice([None, listed_at + 7]))
        for rule, num_changes in zip(rules, [150, 9, 9, 9, 2], strict=True)
        for listed_at in sorted(rng.sample(range(1_000), num_changes))
    ]
    captures = [
        (url, rng.randrange(1_050)) for url in rng.choices(list(rules_by_url), k=1_500)
    ]

    def compute_expected_row(url: str, fetched_at: int) -> tuple:
        for rule in reversed(rules_by_url[url]):
            *_, (_, action, _, expires_at) = [(rule, "remove", 0, None)] + [
                entry
                for entry in entries
                if entry[0] == rule and entry[2] <= fetched_at
            ]
            if action != "remove" and (expires_at is None or fetched_at < expires_at):
                return url, fetched_at, action == "block", rule
        return url, fetched_at, False, None

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_rules_df(spark, entries)
    )
    actual = collect_sorted_tuples(
        flagged_df.select("url", "second", "blocked", "rule")
    )
    assert Counter(actual) == Counter(
        compute_expected_row(*capture) for capture in captures
    )


def test_drop_blocked_handles_edge_case_captures(spark):
    rules_df = make_rules_df(
        spark, [(rule, "block", 0) for rule in ("bad.example", "2.1", "[::1]")]
    )
    blocked_urls = [
        " HTTPS://user:pw@WWW.Bad.Example.:8080/a#b",
        "bad.example",
        "http://[::1]:80/",
        f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}",
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "http://bad.example@good.example/",
        "http://192.0.2.1/",
    ] * 2
    captures = [
        *((url, 5) for url in blocked_urls + allowed_urls),
        ("http://bad.example", None),
    ]
    captures_df = with_conflicting_columns(make_captures_df(spark, captures))
    allowed_rows = collect_records(drop_blocked(captures_df, rules_df))
    assert_conflicting_columns_preserved(allowed_rows)
    assert Counter(row["url"] for row in allowed_rows) == Counter(
        [*allowed_urls, "http://bad.example"]
    )


def test_equivalent_urls_match_the_same_rule(spark):
    rules = [
        "bad.example",
        "a.example/adult",
        "a.example/café",
        "a.example/c++",
        "a.example/m%E4r",
    ]
    blocked_urls = [
        "http://%62ad%2Eexample/",
        "http://bad.example\\@good.example/",
        "http://bad.exa\tmple/",
        "http://a.example/%41dult/100%",
        "http://a.example/./news/x/../../adult",
        "http://a.example/../news/%2e%2E/adult/",
        "http://a.example/CAF%C3%89",
        "http://a.example/%63+%2B",
        "http://a.example/%6D%e4r",
        f"http://a.example{'/x' * 20_000}{'/..' * 20_000}/adult",
    ]
    allowed_urls = [
        "http://good.example\\@bad.example/",
        "http://a.example/adult/../news",
        "http://a.example/adult/..",
        "http://a.example/adult%2Fnews",
        "http://a.example/%2561dult",
        "http://a.example/c%20%20",
        "http://a.example/m%F6r",
    ]
    rules_df = make_rules_df(spark, [(rule, "block", 0) for rule in rules])
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [(url, 5) for url in blocked_urls + allowed_urls]),
        rules_df,
    )
    blocked_by_url = dict(collect_sorted_tuples(flagged_df.select("url", "blocked")))
    assert blocked_by_url == {
        url: url in blocked_urls for url in blocked_urls + allowed_urls
    }


def test_handles_empty_inputs_and_existing_blocked_column(spark):
    captures_df = make_captures_df(spark, [("http://a.example", 1)]).withColumn(
        "Blocked", F.lit("stale")
    )
    assert collect_sorted_tuples(
        flag_blocked_captures(captures_df, make_rules_df(spark, [])).select("blocked")
    ) == [(False,)]
    assert (
        collect_records(
            flag_blocked_captures(
                make_captures_df(spark, []), make_rules_df(spark, [("a", "block", 0)])
            )
        )
        == []
    )
