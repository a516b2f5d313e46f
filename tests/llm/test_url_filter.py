from __future__ import annotations

import random
import re

import pytest

from outlay.llm.queries import URL_RULES
from outlay.llm.url_filter import judge_urls
from tests.llm.corpora import table
from tests.support import assert_same_rows


def judged(spark, pages, rules, **options):
    pages = table(spark, pages, "page_id bigint, url string")
    rules = table(spark, rules, "host string, path string, verdict string")
    return judge_urls(pages, rules, **options).collect()


def brute_force_url_filter(pages, rules):
    for page_id, url in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
        host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield page_id, host, path, rule, verdict


def test_matches_hosts_and_paths_and_handles_malformed_urls(spark):
    cases = {
        "https://A.Example.NET/en/1?/de#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://example.com?u=http://x.net/": ("example.com", "", None, "allow"),
        "x://É.org/fr/\né": ("É.org", "/fr/\né", "org/fr/", "allow"),
        "://net/" + "a" * 200_000: ("net", "/" + "a" * 200_000, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url) for url in cases] + [(1, url) for url in cases] * 2
    expected = [(page_id, *cases[url]) for page_id, url in pages]
    assert_same_rows(judged(spark, pages, URL_RULES), expected)


def test_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(6)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 4)))

    rules = [
        (random_host(), rng.choice(["", random_path()]), verdict)
        for verdict in ["allow", "block"] * 75
    ]
    rules += [("a", random_path(), "block") for _ in range(50)] + rules[:10]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1500)] + [
        "http://b.a/x"
    ] * 800
    pages = list(enumerate(urls))
    assert_same_rows(judged(spark, pages, rules), brute_force_url_filter(pages, rules))


def test_invalid_rules_fall_back_to_default_verdict(spark):
    rules = [
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("net", "/", None),
        ("net", "/", "maybe"),
    ]
    result = judged(spark, [(1, "http://a.net/")], rules, default="block")
    assert_same_rows(result, [(1, "a.net", "/", None, "block")])
    with pytest.raises(ValueError, match="verdict"):
        judged(spark, [], [], default="maybe")


def test_empty_input_returns_no_rows(spark):
    assert judged(spark, [], [("NET", None, "block")]) == []
