import random
import re

from forecourt.llm.jobs import URL_RULES
from forecourt.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from forecourt.runtime import small_table
from tests.llm.corpus import to_multiset, documents, lower

PAGE_SCHEMA = "page_id bigint, url string, verdict int"

# Synthetic URLs, many of them deliberately malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        "http://com",
        "http://com/",
        "http://a.com?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://É.net/es/",
    ),
    *(
        "http://example.com:80/en/",
        "http://example.com./en/",
        "http://..net/fr/#a/b",
        "http://a.net/es",
    ),
    *(
        "a?b=http://example.com/en/",
        "http://a.org/http://example.com/en/",
        "http://a\n.net/es/\nb\n",
    ),
    "http://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000,
]


def reference_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(host_and_path.partition("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(suffix + prefix), verdict == BLOCK, len(suffix), suffix + prefix, verdict)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        (host, path, *max(matching_rules)[3:])
        if matching_rules
        else (host, path, None, ALLOW)
    )


def collect_verdicts(spark, urls, rules, **options):
    pages_df = documents(spark, [(None, url, 0) for url in urls], PAGE_SCHEMA)
    result_df = apply_url_rules(
        pages_df, small_table(spark, rules, RULE_SCHEMA), **options
    )
    assert result_df.columns == [*pages_df.columns, "host", "path", "rule"]
    return to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    )


def test_crawl_rules_match_reference_on_edge_case_urls(spark):
    assert collect_verdicts(spark, EDGE_CASE_URLS * 2, URL_RULES) == to_multiset(
        (url, *reference_verdict(url, URL_RULES)) for url in EDGE_CASE_URLS * 2
    )


def test_full_digests_resolve_hash_prefix_collisions(shuffling_spark):
    rng = random.Random(5)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(2)) for _ in range(400)
    ]
    urls = ["https://" + "".join(generate_host_and_path(1)) for _ in range(600)]
    assert collect_verdicts(
        shuffling_spark, urls, rules, prefix_bytes=1
    ) == to_multiset((url, *reference_verdict(url, rules)) for url in urls)


def test_incomplete_rules(spark):
    rules = [
        (BLOCK, None, "/"),
        (None, "a.org", "/x"),
        (BLOCK, "", ""),
        (BLOCK, "ORG", None),
    ]
    expected = [
        ("s://a.org/x", "a.org", "/x", "org", BLOCK),
        (None, "", "", None, ALLOW),
    ]
    assert collect_verdicts(spark, ["s://a.org/x", None], rules) == to_multiset(
        expected
    )


def test_empty_tables(spark):
    assert collect_verdicts(spark, [], URL_RULES) == {}
    assert collect_verdicts(spark, ["s://a/b"], [], default=BLOCK) == {
        ("s://a/b", "a", "/b", None, BLOCK): 1
    }
