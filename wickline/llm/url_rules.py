"""Allow or block pages using host and path rules. Runs entirely in Spark SQL and supports any number of rules.

Hosts are keyed by their reversed labels (`com.example.www.`), so that a domain and its subdomains share a prefix.
One prefix sweep matches each host to the domains that have rules, and a second matches its path against those rules.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.expressions import text_or_empty
from wickline.llm.prefix_sweep import with_prefix_stack
from wickline.storage import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.sql("SELECT 1").select(
        F.inline(
            rule_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` (host and path, or null) and `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#` and is ASCII-lowercased; the path runs from there up to `?`
    or `#`. A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the page's.
    The longest match wins, with ties going to the longer host and then to a block. Unmatched pages get `default`.

    A null URL, or one without `://`, has an empty host and path. Pages without a host are blocked. Ids may be null,
    and duplicate pages are preserved. A null rule path is treated as empty and matches every path; rules with an invalid
    host or verdict are ignored. Either input may be empty, and long URLs are not truncated.
    """
    rules = _normalize_rules(rules)
    url = text_or_empty("url")
    parsed = pages.select(
        F.monotonically_increasing_id().alias("number"),
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    domain_prefixes = rules.selectExpr("domain AS prefix", "domain AS value").distinct()
    host_matches = with_prefix_stack(
        materialize(parsed, "urls"), _host_key("host"), F.col("number"), domain_prefixes
    )
    host_matches = materialize(host_matches, "url-domains")

    page_domains = host_matches.select(
        *parsed.columns, F.explode("stack").alias("domain")
    )
    path_prefixes = rules.groupBy(_path_key().alias("prefix")).agg(
        F.max("rank").alias("value")
    )
    path_matches = with_prefix_stack(
        page_domains, _path_key(), F.col("number"), path_prefixes
    )
    best_matches = path_matches.groupBy(*parsed.columns).agg(
        F.max(F.array_max("stack")).alias("winner")
    )
    all_pages = best_matches.unionByName(
        host_matches.filter("size(stack) = 0").drop("stack"), allowMissingColumns=True
    )
    verdict = F.coalesce(
        "winner.verdict", F.when(F.col("host") == "", BLOCK).otherwise(default)
    )
    return all_pages.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules as `domain` key, `path` and `rank`. The highest rank takes precedence."""
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/?#]+\z")
    )
    normalized = valid_rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rank_expr = "struct(length(host || path) AS length, length(host) AS host_length, verdict, host || path AS rule) AS rank"
    return normalized.select(
        _host_key("host").alias("domain"), "path", F.expr(rank_expr)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host_col: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    return F.concat_ws("/", "domain", "path")
