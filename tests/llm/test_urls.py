"""Tests for matching URL rules stored in a sorted hash index."""

import re
from random import Random

import pyarrow as pa

from factorpanel.llm import urls
from factorpanel.llm.settings import URL_RULE_SCHEMA, URL_RULES
from factorpanel.llm.urls import build_index, find_entries, apply_url_rules
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import make_table


def test_rules_match_whole_domain_labels_and_path_prefixes(spark):
    expected = [
        (
            "https://M.Example.ORG/en/17?x",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://spam.com/fr/#a://b", "spam.com", "/fr/", "com/fr/", "allow"),
        ("http://É.spam.com/", "É.spam.com", "/", None, "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "com/de/",
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = make_table(
        spark, [(row[0], "mine") for row in expected], "url string, host string"
    )
    rules, blocklist = (
        build_index(make_table(spark, rows, URL_RULE_SCHEMA))
        for rows in (URL_RULES, [("SPAM.com", None, "block"), (None, "/", "block")])
    )
    assert_same_rows(apply_url_rules(pages, rules, blocklist), expected)
    assert "Exchange" not in get_physical_plan(apply_url_rules(pages, rules))
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    empty_index = build_index(make_table(spark, [], URL_RULE_SCHEMA))
    assert apply_url_rules(pages, empty_index).filter("verdict <> 'allow'").isEmpty()


def test_multi_file_index_matches_brute_force_search(spark):
    rng = Random(2)

    def random_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return host, ("/" + "".join(rng.choices("xé/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (random_host_and_path(5) for _ in range(1_000)):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if re.search(rf"(^|\.){re.escape(domain)}$", host)
            and path.startswith(prefix)
        ]
        best_match = max(matches, default=(0, 0, None, "allow"))
        expected.append((f"x://{host}{path}", host, path, *best_match[2:]))
    index = build_index(make_table(spark, rules, URL_RULE_SCHEMA), entries_per_file=50)
    assert len(index.files) > 1
    pages = make_table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(apply_url_rules(pages, index), expected)


def test_handles_empty_domain_labels_and_batches_without_matches(spark):
    rules = [("a..b", "/x", "block"), ("b.", "", "block"), ("b", "/long/path", "block")]
    index = build_index(make_table(spark, rules, URL_RULE_SCHEMA))
    expected = [
        ("x://c.a..b/xy", "c.a..b", "/xy", "a..b/x", "block"),
        ("x://.b./", ".b.", "/", "b.", "block"),
        ("x://a.b/long", "a.b", "/long", None, "allow"),
        ("x://.../x", "...", "/x", None, "allow"),
    ]
    for rows in (expected, expected[2:3], expected[3:]):
        pages = make_table(spark, [row[:1] for row in rows], "url string")
        assert_same_rows(apply_url_rules(pages, index), rows)


def test_hash_collisions_are_resolved_by_string_comparison(monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda encoded, _: len(encoded))
    index_batch = pa.record_batch(
        {"key": [1, 2, 2, 2], "entry": ["a", "bb", "cc", "dd"]}
    )
    matches = find_entries(
        [index_batch], pa.array(["dd", "zz", "bb", "z", "long", "dd"])
    ).sort_by("place")
    assert matches.select(["place", "entry"]).to_pydict() == {
        "place": [0, 2, 5],
        "entry": ["dd", "bb", "dd"],
    }
