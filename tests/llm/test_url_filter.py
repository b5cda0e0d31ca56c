import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfleet.llm import url_filter
from tallyfleet.llm.queries import URL_RULES, classify_page_urls
from tallyfleet.llm.url_filter import (
    candidate_rules,
    classify_urls,
    read_rules,
    create_rule_table,
)
from tests.llm.corpora import ascii_lower, get_executed_plan, with_clashing_columns

RULE_SCHEMA = "rule string, action string, kind string"


def matches_rule(rule, kind, host, path, query):
    if kind == "site":
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{ascii_lower(domain)}") and path.startswith(
            slash + path_prefix
        )
    start, body, end = re.fullmatch(
        r"(?s)(\|\||\^|)(.*?)(\|?)", ascii_lower(rule)
    ).groups()
    wildcards = {"*": ".*", "^": r"([^a-z0-9]|\Z)"}
    start_regex = {"||": r"^([^/?]*\.)?", "^": "(?<![a-z0-9])", "": ""}[start]
    pattern = (
        start_regex
        + "".join(wildcards.get(c, re.escape(c)) for c in body)
        + r"\Z" * len(end)
    )
    return re.search(pattern, ascii_lower(host + path + query), re.DOTALL)


def brute_force_url_filter(pages, rules):
    for page_id, url in pages:
        address = (url or "").partition("://")[2]
        host, path, query = re.match(r"([^/?#]*)([^?#]*)([^#]*)", address).groups()
        host, best_matches = ascii_lower(host), {}
        for rule, action, kind in sorted(
            rules, key=lambda rule: (len(rule[0]), rule[1], rule[0])
        ):
            if matches_rule(rule, kind, host, path, query):
                best_matches[kind] = rule, action
        site, pattern = (
            best_matches.get(kind, (None, None)) for kind in ("site", "pattern")
        )
        yield page_id, host, path, site[0], site[1] or pattern[1] or "allow", pattern[0]


def assert_matches_brute_force(spark, pages, rules):
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([*rules, (None,) * 3], RULE_SCHEMA)
    )
    actual = classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_url_filter(pages, rules))


def test_classify_page_urls_matches_brute_force_without_python_udfs(spark, snapshot):
    pages = (
        spark.read.parquet(f"{snapshot}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    classified_df = classify_page_urls(spark, snapshot)
    assert Counter(map(tuple, classified_df.collect())) == Counter(
        brute_force_url_filter(pages, URL_RULES)
    )
    assert not re.search(
        "Python|Arrow|Pandas|html|Cartesian|NestedLoop",
        get_executed_plan(classified_df),
    )


def test_handles_edge_case_urls_and_null_or_duplicate_ids(spark):
    urls = [None, "", "example.net/en/", "://", "x://net/", "x://a.net", "x://a.net?b/"]
    urls += [
        "http://WWW.Example.NET/en/x#y",
        "http://example.net/EN/",
        "http://myexample.net/en/",
    ]
    urls += [
        "http://example.net:80/en/",
        "http://É.org/fr/?u=http://a.net/",
        "http://a.net\n/",
    ]
    urls += [
        "http://casino.org/fr/",
        "http://casino.org/de/",
        "http://a.org/wiki/Casino",
    ]
    urls += [
        "http://alphabets.com/",
        "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
    ]
    pages = [
        *enumerate(urls),
        (None, urls[4]),
        (None, urls[4]),
        (4, urls[4]),
        (4, urls[7]),
    ]
    assert_matches_brute_force(spark, pages, URL_RULES)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_token_index_has_no_false_negatives(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)

    def generate_text(parts, min_parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randrange(min_parts, max_parts)))

    parts = ["a", "b", "B", "ab", "1", ".", ".", "/", "/", "?", "(", "\\"]
    pages = [(n, "http://" + generate_text(parts, 1, 12)) for n in range(500)]
    patterns = [
        rng.choice(["", "||", "^", "*"])
        + generate_text([*parts, "*", "^"], 3, 7)
        + rng.choice(["", "|"])
        for _ in range(150)
    ]
    rules = [(rule, rng.choice(["allow", "block"]), "pattern") for rule in patterns]
    rules += [
        (generate_text(parts, 1, 5), rng.choice(["allow", "block"]), "site")
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, pages, rules)


def test_candidate_rules_are_selected_by_rare_tokens(spark):
    site = F.format_string("site%d.example.com/en/", "id")
    columns = {"rule": site, "action": F.lit("block"), "kind": F.lit("site")}
    rules_df = spark.range(2000).withColumns(columns)
    addresses_df = spark.range(1000, 4000).select(site.alias("address"))
    assert candidate_rules(addresses_df, rules_df).count() == 1000


def test_read_rules_parses_actions_and_skips_comments(spark, tmp_path):
    (tmp_path / "list.txt").write_text("! a comment\n||ads.\n @@/wiki/ \n")
    actual = read_rules(spark, str(tmp_path / "list.txt"), "pattern").collect()
    assert actual == [("||ads.", "block", "pattern"), ("/wiki/", "allow", "pattern")]


def test_handles_empty_inputs_and_rejects_unknown_action(spark):
    assert_matches_brute_force(spark, [], URL_RULES)
    pages_df = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert (
        classify_urls(pages_df, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(Exception, match="Unknown action"):
        classify_urls(pages_df, create_rule_table(spark, [("net/", "deny", "site")]))
