"""URL filtering with allow and block rules, using only built-in DataFrame functions.

Each rule is indexed by its literal token that is least frequent among the URLs. Joining a URL's
tokens to this index yields a few candidate rules, and only their regexes are evaluated, so the
cost per URL barely grows with the number of rules.

Rules have the columns `rule`, `action` (allow or block) and `kind`:

- A `site` rule is a host and a path, such as `example.net/en/`. It matches that host and its
  subdomains if the URL's path starts with the rule's. Without a path it matches every path.
- A `pattern` rule is matched against the host, path and query, ignoring ASCII case. As in
  ad-blocking lists, `*` matches any text and `^` matches the end or any character other than an
  ASCII letter or digit. A leading `||` anchors to the start of a host label, a leading `^` also
  matches the start of the host, and a trailing `|` anchors to the end.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm.support.rows import join_results, lower_ascii, alias_columns
from tallyfleet.operators.joins import lookup
from tallyfleet.sources.scratch import Scratch

# Rule lists larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 8 * 2**20
# Salt identical URLs across this many buckets so that a hot key cannot overload one task.
SALT_BUCKETS = 4096
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
LABEL_START = r"^(?:[^/?]*?\.)??"
# Catch-all token added to every URL. Rules with no complete literal token are indexed by it.
ANY_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (rule, action, kind) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<rule: string, action: string, kind: string>>"))
    )


def read_rules(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read text files with one block rule per line. `@@` starts an allow rule, `!` a comment."""
    line = F.trim("value")
    return (
        spark.read.text(path)
        .filter(~line.startswith("!"))
        .select(
            F.regexp_replace(line, "^@@", "").alias("rule"),
            F.when(line.startswith("@@"), "allow").otherwise("block").alias("action"),
            F.lit(kind).alias("kind"),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `pattern` and `verdict` to rows with `page_id` and `url`.

    `rule` and `pattern` hold the longest matching rule of each kind, or null. The site rule takes
    precedence, then the pattern, then `default`. Block rules win ties on length.

    The host follows the first `://` and has its ASCII letters lowercased. A null URL or one
    without `://` has an empty host and path. Null and empty rules are ignored. Null ids, duplicate
    rows and URLs of any length are classified normally, empty input returns no rows, and other
    columns pass through.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (F.regexp_extract(url, URL_PARTS, group) for group in (1, 2, 3))
    join_keys = {
        "address": F.concat(lower_ascii(host), path, query),
        "salt": F.pmod(F.xxhash64("page_id"), F.lit(SALT_BUCKETS)),
    }
    matches = candidate_rules(pages.select(*alias_columns(join_keys)), rules).filter(
        F.regexp_like("address", F.col("regex"))
    )
    priority = F.struct(F.length("rule"), "action", "rule")
    is_site = F.col("kind") == "site"
    site = F.max(F.when(is_site, priority))
    pattern = F.max(F.when(~is_site, priority))
    best_matches = matches.groupBy(*join_keys).agg(
        site["rule"].alias("rule"),
        pattern["rule"].alias("pattern"),
        F.coalesce(site["action"], pattern["action"]).alias("verdict"),
    )
    classified = join_results(
        pages.withColumns({"host": lower_ascii(host), "path": path}),
        best_matches,
        join_keys,
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `address` (host, path and query) to its candidate rules by token."""
    scratch = Scratch(addresses.sparkSession)
    compiled, metrics = scratch.keep_and_measure(
        _compile_rules(rules),
        size=F.sum(F.octet_length("rule") + F.octet_length("regex")),
    )
    maybe_broadcast = (
        F.broadcast if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else lambda df: df
    )
    token_array = F.regexp_extract_all(
        lower_ascii(F.col("address")), F.lit("[a-z0-9]+"), 0
    )
    url_tokens = addresses.withColumn(
        "token", F.explode(F.array_union(token_array, F.array(F.lit(ANY_TOKEN))))
    )
    rule_tokens = compiled.withColumn("token", F.explode("tokens"))
    rule_counts = rule_tokens.groupBy("token").agg(F.count("*").alias("rules"))
    url_counts = (
        lookup(
            url_tokens.select("token"),
            maybe_broadcast(rule_counts),
            ["token"],
            "left_semi",
        )
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    frequency_key = F.struct(
        F.coalesce("urls", F.lit(0)), "rules", -F.length("token"), "token"
    )
    rule_index = scratch.keep(
        lookup(rule_tokens, rule_counts.join(url_counts, "token", "left"), ["token"])
        .groupBy("rule", "action", "kind", "regex")
        .agg(F.min(frequency_key)["token"].alias("token"))
    )
    return url_tokens.join(maybe_broadcast(rule_index), "token")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a `regex` and the `tokens` that any matching address must contain."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    # A token can only be indexed if the rule delimits it on both sides.
    delimited_site = F.concat(
        F.lit("."), rule, F.when(rule.contains("/"), "").otherwise("/")
    )
    literal = lower_ascii(F.when(is_site, delimited_site).otherwise(rule))
    token_pattern = F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    tokens = F.array_distinct(F.regexp_extract_all(literal, token_pattern, 0))
    is_valid = F.col("action").isin("allow", "block") & F.col("kind").isin(
        "site", "pattern"
    )
    validation_error = F.raise_error(
        F.concat(F.lit("Unknown action or kind in the URL rule "), rule)
    )
    regex = F.when(is_site, _site_regex(rule)).otherwise(_pattern_regex(rule))
    can_match = (rule != "") & ~(is_site & rule.contains("?"))
    return rules.filter(can_match).select(
        "rule",
        "action",
        "kind",
        F.when(is_valid, regex).otherwise(validation_error).alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(ANY_TOKEN)))
        .alias("tokens"),
    )


def _site_regex(rule: Column) -> Column:
    host, path = (F.regexp_extract(rule, "(?s)([^/]*)(.*)", group) for group in (1, 2))
    literal = F.regexp_replace(F.concat(lower_ascii(host), path), r"\p{Punct}", r"\\$0")
    return F.concat(
        F.lit(LABEL_START), literal, F.when(path == "", "(?![^/?])").otherwise("")
    )


def _pattern_regex(rule: Column) -> Column:
    body = F.regexp_replace(rule, r"^(\|\||\^|\*+)|(\||\*+)\z", "")
    body = F.regexp_replace(body, r"\p{Punct}", r"\\$0")
    body = F.replace(body, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)"))
    start = (
        F.when(rule.startswith("||"), LABEL_START)
        .when(rule.startswith("^"), "(?<![a-z0-9])")
        .otherwise("")
    )
    end = F.when(rule.endswith("|"), r"\z").otherwise("")
    # The first match after a wildcard is sufficient, so use atomic groups to avoid backtracking.
    segments = F.replace(F.concat(start, body, end), F.lit(r"\*"), F.lit(")(?>.*?"))
    return F.concat(F.lit(r"(?is)\A(?>.*?"), segments, F.lit(")"))
