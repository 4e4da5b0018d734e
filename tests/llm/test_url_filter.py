"""Tests for URL rules and blocklists against a linear-scan reference. All URLs are synthetic."""

import itertools
import re

import pytest
from pyspark.sql.functions import array, avg

from halfstar.llm import jobs
from halfstar.llm.bloom import build_filter
from halfstar.llm.url_filter import build_url_filter, load_url_filter, save_url_filter
from halfstar.llm.urls import normalize_url
from halfstar.sources.scratch import scratch_scope
from tests.llm.support import sort_nulls_first, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
RULES = [
    ("test", "/", "allow"),
    ("a.test", "/x/", "block"),
    ("A.test", "/x/1", "allow"),
    ("b.a.test", "/x", "allow"),
    ("b.a.test", "/x", "block"),
    ("test", "/y/1", "allow"),
    ("a.test", "/y", "block"),
    ("a.invalid", None, "block"),
    ("exam", "ple", "block"),
    ("a.example/x", "/", "block"),
    (None, "/", "block"),
]
HOSTS = ["test", "a.test", "B.A.test", "ba.test", "a.test:81"]
HOSTS += ["É.a.invalid", "example", "a.example"]
PATHS = [
    "",
    "/",
    "/x",
    "/x/",
    "/x/12",
    "/X/1",
    "/y/1",
    "/é",
    "?to=http://a.test/x/",
    "#/x/",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "a.test/x/", "://", URLS[13], f"http://a.test/x/{'y/' * 5_000}"]
URL_VARIANTS = {
    "a.example": [
        "HTTP://me:pw@WWW.A.example.:80",
        "a.example/",
        " //a.example/index.html?#x ",
    ],
    "a.example:81/b/é+": [
        "https://a.example:81//x/../b/./%c3%A9+/",
        "a.example:81/../%62/é%2B",
    ],
    "a.example/b%2Fc?p=1&q=2": ["http://a.example/b%2Fc?q=2&utm_source=x&&p=1&ref=y"],
    "a.example/%E9": ["a.example/%E9"],
    "a.example/100%/B": ["a.example/100%/B?gclid"],
    "": ["", " "],
    None: [None],
}


def reference_verdict(url, is_blocklisted):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    rules = [
        (domain.lower(), prefix or "", verdict)
        for domain, prefix, verdict in RULES
        if domain
    ]
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict, is_blocklisted


@pytest.mark.parametrize(
    ("bits_per_key", "is_huge"), [(16, False), (16, True), (0.01, True)]
)
def test_verdicts_are_exact_despite_bloom_false_positives(
    spark, request, bits_per_key, is_huge
):
    blocklist = ["http://WWW.a.example/x?utm_id=1", "test/y/1", "test/y/1", None, ""]
    blocklist += [f"a.example/{i}" for i in range(2_000)]
    blocklisted_urls = {
        "https://a.example/x",
        "https://a.example/x/",
        "https://test/y/1",
    }
    tables = make_dataframe(spark, zip(blocklist), "url STRING"), make_dataframe(
        spark, RULES, RULES_SCHEMA
    )
    pages = with_conflicting_columns(
        make_dataframe(spark, enumerate(URLS), PAGES_SCHEMA),
        "row",
        "verdict",
        "fitting",
    )
    if is_huge:
        request.getfixturevalue("as_if_huge")
    url_filter = build_url_filter(*tables, bits_per_key)
    verdicts = [
        (i, url, *reference_verdict(url, url in blocklisted_urls))
        for i, url in enumerate(URLS)
    ]
    assert (
        collect_sorted_rows(url_filter.judge(pages).drop("row", "fitting")) == verdicts
    )
    allowed = [
        (*row[:2], "row", "verdict", "fitting") for row in verdicts if row[5] == "allow"
    ]
    assert collect_sorted_rows(url_filter.drop_blocked(pages)) == allowed


def test_saved_filter_works_without_source_tables(spark, tmp_path):
    blocklist = make_dataframe(spark, [("test/y/1",)], "url STRING")
    with scratch_scope(spark):
        original = build_url_filter(
            blocklist, make_dataframe(spark, RULES, RULES_SCHEMA), bits_per_key=2e5
        )
        save_url_filter(spark, original, str(tmp_path))
    loaded = load_url_filter(spark, str(tmp_path))
    assert (loaded.bloom.blocks.value == original.bloom.blocks.value).all()
    expected = [
        (url, *reference_verdict(url, url == "https://test/y/1")) for url in URLS
    ]
    assert collect_sorted_rows(
        loaded.judge(make_dataframe(spark, zip(URLS), "url STRING"))
    ) == sort_nulls_first(expected)


def test_path_prefixes_are_checked_only_for_hosts_with_rules(spark):
    rules = [
        ("a.test", "/" + "x" * n, "allow" if n % 2 else "block") for n in range(200)
    ]
    tables = make_dataframe(spark, [], "url STRING"), make_dataframe(
        spark, rules, RULES_SCHEMA
    )
    hosts = ["w.a.test", *(f"w.{n}.test" for n in range(300))]
    pages = make_dataframe(
        spark, [(f"http://{host}/{'x' * 150}y",) for host in hosts], "url STRING"
    )
    url_filter = build_url_filter(*tables)
    assert url_filter.with_rule_keys(pages).filter("size(rule_keys) > 0").count() <= 4
    blocked = url_filter.judge(pages).filter("verdict = 'block'").select("host", "rule")
    assert collect_sorted_rows(blocked) == [("w.a.test", f"a.test/{'x' * 150}")]


def test_url_variants_normalize_to_same_canonical_url(spark):
    expected = [
        (url, canonical) for canonical, urls in URL_VARIANTS.items() for url in urls
    ]
    urls = make_dataframe(spark, [(url,) for url, _ in expected], "url STRING")
    assert collect_sorted_rows(
        urls.selectExpr("url", normalize_url("url"))
    ) == sort_nulls_first(expected)


def test_bloom_filter_has_no_false_negatives_and_bounded_error_and_size(spark):
    keys = spark.range(120_000).selectExpr("id < 20000 AS listed", "string(id) AS key")
    for max_bytes, max_false_positive_rate in [(1 << 20, 0.003), (20_000, 0.05)]:
        bloom = build_filter(keys.filter("listed"), 20_000, max_bytes=max_bytes)
        hit_rate = avg(bloom.may_hold(array("key"))[0].cast("int"))
        hit_rates = dict(keys.groupBy("listed").agg(hit_rate).collect())
        assert hit_rates[True] == 1 and 0 < hit_rates[False] < max_false_positive_rate
        assert bloom.blocks.value.nbytes <= max_bytes


def test_job_reads_rules_and_blocklist_from_tables(spark, tmp_path):
    pages = [
        (1, "http://a.test/x/"),
        (2, "http://a.example/"),
        (3, "http://b.example/"),
    ]
    tables = {
        "pages": (pages, PAGES_SCHEMA),
        "url_rules": (RULES, RULES_SCHEMA),
        "blocked_urls": ([("a.example",)], "url STRING"),
    }
    for name, table in tables.items():
        make_dataframe(spark, *table).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = jobs.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict"
    )
    assert collect_sorted_rows(verdicts) == [
        (1, "a.test/x/", "block"),
        (2, None, "block"),
        (3, None, "allow"),
    ]


def test_handles_empty_inputs(spark):
    url_filter = build_url_filter(make_dataframe(spark, [], "url STRING"))
    assert url_filter.judge(make_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()
    assert url_filter.drop_blocked(
        make_dataframe(spark, enumerate(URLS), PAGES_SCHEMA)
    ).count() == len(URLS)


def test_unknown_verdict_raises(spark):
    rules = make_dataframe(spark, [("test", "/", "deny")], RULES_SCHEMA)
    with pytest.raises(Exception, match="verdict must be"):
        build_url_filter(make_dataframe(spark, [], "url STRING"), rules)
