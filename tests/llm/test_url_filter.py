"""Test that token-indexed URL filtering matches evaluating every rule against every URL."""

import random
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.url_filter import index_rules, classify_urls, build_site_rules
from tests.comparison import assert_rows_equal
from tests.tables import create_dataframe

SITES_SCHEMA = "verdict string, host string, path string"


def test_classifies_example_urls(spark, tmp_path):
    # Synthetic URLs.
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/\n#x": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://a.com/x.example.com/de/": (
            "a.com",
            "/x.example.com/de/",
            None,
            "allow",
        ),
        "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
        "a://casino.org/fr/b://net/": (
            "casino.org",
            "/fr/b://net/",
            "org/fr/",
            "allow",
        ),
        "http://big-casino.org/en/": ("big-casino.org", "/en/", None, "block"),
        "http://roads.org/casino": ("roads.org", "/casino", None, "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = pa.table(
        {"page_id": range(len(cases)), "url": list(cases), "host": list(cases)}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    result = queries.url_verdicts(spark, str(tmp_path)).drop("host_word")
    assert_rows_equal(
        result,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_wildcard_rule_verdicts_match_brute_force(spark, as_if_huge):
    rng = random.Random(0)

    def join_random_parts(separator: str, parts: list[str], max_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    literals = ["a", "ab", "b", "b-c", "x+y"]
    patterns = [*literals, *literals, "*", "a*", "*b"]
    sites = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(".", patterns, 3),
            "/" + join_random_parts("/", [*patterns, "Ab"], 2),
        )
        for _ in range(150)
    ]
    host_path_pairs = [
        (
            join_random_parts(".", literals, 3),
            "/" + join_random_parts("/", [*literals, "Ab"], 3),
        )
        for _ in range(400)
    ]
    host_path_pairs += [host_path_pairs[0]] * 200 + [("b" * 5000, "/a" * 5000)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(site + prefix), verdict, site + prefix)
            for verdict, site, prefix in sites
            if fnmatchcase(f".{host}", f"*.{site}") and fnmatchcase(path, f"{prefix}*")
        ]
        priority, verdict, rule = max(matching_rules, default=(None, "review", None))
        return None, host, path, rule, priority, verdict

    urls = [(None, f"http://{host}{path}") for host, path in host_path_pairs]
    rules = build_site_rules(
        create_dataframe(
            spark, SITES_SCHEMA, [*sites, sites[0], ("block", None, "/"), (None, "a")]
        )
    )
    result = classify_urls(
        create_dataframe(spark, "page_id bigint, url string", urls),
        rules,
        default="review",
    )
    assert_rows_equal(result, [classify_brute_force(*pair) for pair in host_path_pairs])


def test_rule_is_indexed_by_rarest_complete_token(spark):
    sites = [
        ("block", "shop.com", "/en/"),
        ("block", "com", "/rare"),
        ("block", "*z", None),
    ]
    tokens = spark.range(1).select(
        F.explode(F.lit(["com"] * 3 + ["shop"] * 2 + ["en"]))
    )
    index = index_rules(
        build_site_rules(create_dataframe(spark, SITES_SCHEMA, sites)),
        tokens.toDF("token"),
    )
    expected = [("shop.com/en/", "en"), ("com/rare", "com"), ("*z", "")]
    assert_rows_equal(index.select("rule", "token"), expected)
