"""Apply URL allow and block rules, propagating blocks to a page's aliases.

Redirects and canonical links indicate that two URLs serve the same page. Each connected component
of these links is a set of aliases, and blocking one URL blocks its whole component. An explicitly
allowed URL stays allowed. Allow verdicts do not propagate, because any page could then bypass a
block by declaring an allowed page as its canonical URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.components import connected_components
from assayline.operators.skew import join_materialized_lookup, join_lookup
from assayline.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_[^=]*|gclid|fbclid)(?:=|$)|^$"
_MIRROR_PREFIX_PATTERN = r"^(?:www|m|amp)\.(?=[^/?]*\.)"

# Tags inside comments and scripts are ignored. Attributes may appear in any order.
_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,\s]url\s*=\s*["']?([^"'\s>]+)"""


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A table of rules from pairs such as ``("block", "example.com/en/")``."""
    rule_structs = [F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules]
    rules_array = F.array(*rule_structs).cast(
        "array<struct<verdict: string, rule: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``rules`` (``verdict``, ``rule``) to each page (``page_id``, ``url``, ``html``).

    A rule is a host and a path prefix. It matches URLs on that host or its subdomains whose path
    starts with the prefix. The longest rule takes precedence, and ``allow`` wins ties. A page with
    no matching rule is blocked if a rule blocks any of its aliases, crawled or not, and is allowed
    otherwise.

    Aliases come from canonical links and meta refresh tags in the HTML, from ``redirects`` (two
    URL columns), and from the convention that ``www.``, ``m.`` and ``amp.`` hosts mirror the bare
    domain. URLs that differ only in scheme, fragment or tracking parameters are treated as equal.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict``, and ``blocked_alias`` (the minimum blocked URL, if the block was inherited). A URL
    that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML has no links,
    and duplicate rows get the same verdict. Null rules and unknown verdicts are ignored.
    """
    pages = materialize(
        pages.select(
            "page_id",
            _extract_host(F.col("url")).alias("host"),
            _extract_url_part(F.col("url"), 2).alias("path"),
            _normalize_url(F.col("url")).alias("address"),
            _extract_alias_urls(F.col("url"), F.col("html")).alias("aliases"),
        ),
        "addresses",
    )
    edges = pages.select("address", F.explode("aliases").alias("alias"))
    if redirects is not None:
        redirect_edges = redirects.toDF("source", "target")
        edges = edges.union(
            redirect_edges.select(
                _normalize_url(F.col("source")), _normalize_url(F.col("target"))
            )
        )
    edges = edges.filter((F.col("address") != "") & (F.col("alias") != ""))

    nodes = pages.select("address").union(
        edges.select(F.explode(F.array("address", "alias")))
    )
    mirror_edges = nodes.withColumn(
        "alias", F.regexp_replace("address", _MIRROR_PREFIX_PATTERN, "")
    )
    components = connected_components(edges.union(mirror_edges)).withColumnRenamed(
        "node", "address"
    )
    addresses = pages.select("address").union(components.select("address"))
    rule_matches = materialize(_match_best_rules(addresses, rules), "ruled")

    blocked_components = (
        components.join(rule_matches.filter(F.col("verdict") == "block"), "address")
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    inherited_blocks = join_materialized_lookup(
        components, blocked_components, ["component"]
    )
    verdicts = rule_matches.join(inherited_blocks, "address", "full").select(
        "address",
        "rule",
        F.coalesce("verdict", F.lit("block")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )
    page_verdicts = join_materialized_lookup(
        pages.drop("aliases"), verdicts, ["address"], "left"
    )
    page_verdicts = page_verdicts.fillna({"verdict": "allow"})
    return page_verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched address."""
    rule_url = F.concat(F.lit("://"), "rule")
    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (_extract_host(rule_url) != "")
    ).select(
        "verdict",
        "rule",
        _extract_host(rule_url).alias("domain"),
        _extract_url_part(rule_url, 2).alias("prefix"),
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    url = F.concat(F.lit("://"), "address")
    labels = F.col("labels")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
    domains = F.transform(
        depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )
    candidates = addresses.withColumn(
        "labels", F.split(_extract_url_part(url, 1), r"\.")
    ).select(
        "address",
        _extract_url_part(url, 2).alias("path"),
        F.explode(domains).alias("domain"),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "allow", "rule", "verdict"
    )
    return (
        join_lookup(candidates, rules, ["domain"])
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group_index), F.lit("")
    )


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def _normalize_url(url: Column) -> Column:
    """Reduce a URL to its host, path and non-tracking parameters. Non-URLs become empty strings."""
    content_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(content_params, "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat(_extract_host(url), _extract_url_part(url, 2)), query
    )


def _extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the normalized URLs from a page's first canonical link and first meta refresh tag."""
    visible_html = F.regexp_replace(html, _HIDDEN_MARKUP_PATTERN, "")
    targets = [
        F.when(
            html.rlike(tag_pattern),
            F.regexp_extract(
                F.regexp_extract(visible_html, tag_pattern, 0), target_pattern, 1
            ),
        )
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN),
            (_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN),
        )
    ]
    return F.transform(
        F.filter(F.array(*targets), lambda target: target != ""),
        lambda target: _normalize_url(
            _resolve(url, F.replace(target, F.lit("&amp;"), F.lit("&")))
        ),
    )


def _resolve(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``, leaving the scheme empty if the link has none."""
    origin = F.concat(F.lit("://"), _extract_url_part(base_url, 1))
    path = _extract_url_part(base_url, 2)
    dot_segments = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    segments = F.split(path, "/")
    depth = F.greatest(
        F.size(segments) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\./")), F.lit(1)
    )
    directory = F.array_join(F.slice(segments, 1, depth), "/")
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            F.concat(
                origin,
                directory,
                F.lit("/"),
                F.substr(link, F.length(dot_segments) + 1),
            )
        )
    )
