import pytest

from assayline.llm import queries
from assayline.llm.url_filter import apply_url_rules, create_rules_df
from tests.helpers import collect_rows
from tests.llm.corpus import table, with_conflicting_columns


def run_url_filter(spark, pages, rules, redirects_df=None):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    pages = with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )
    return [
        row[1:]
        for row in collect_rows(
            apply_url_rules(pages, create_rules_df(spark, rules), redirects_df)
        )
    ]


def make_canonical_link_html(target_url):
    return f'<head><LINK href="{target_url}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence_and_ties_resolve_to_allow(spark):
    rules = [*queries.URL_RULES, ("block", "tie.test/"), ("allow", "tie.test/")]
    rules += [("maybe", "test/"), ("block", None)]
    cases = {
        "https://B.EXAMPLE.com/en/1?a#b": (
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/1": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://É.example.net/fr/\n://y": (
            "É.example.net",
            "/fr/\n://y",
            "net/fr/",
            "block",
        ),
        f"http://{'a.' * 5000}net/es/": (
            f"{'a.' * 5000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = run_url_filter(spark, [(url, None) for url in cases] * 2, rules)
    assert verdicts == [(*expected, None) for expected in cases.values()] * 2


@pytest.mark.usefixtures("skew_paths")
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [("block", "bad.test/"), ("allow", "good.test/")]
    redirect_chain = [
        "http://bad.test/p",
        *[f"http://hop.test/{n}" for n in (3, 1, 4, 2)],
    ]
    redirects_df = table(
        spark,
        "a string, b string",
        [*zip(redirect_chain, redirect_chain[1:]), (None, redirect_chain[0])],
    )
    blocked = [
        ("https://hop.test/2?utm_source=feed#top", None),
        ("http://m.hop.test/1", ""),
        ("http://a.test/x/y/1", make_canonical_link_html("//hop.test/4")),
        ("http://a.test/x/z/2", make_canonical_link_html("../y/1")),
        ("http://a.test/x/z/3?b=1&c=2", make_canonical_link_html("./2")),
        ("http://a.test/x/z/3", make_canonical_link_html("?b=1&amp;c=2")),
        (
            "http://a.test/4",
            "<meta content='0; URL=/x/y/1' http-equiv='Refresh'>" + "x" * 10**6,
        ),
        ("http://b.test/", make_canonical_link_html("https://good.test/copy")),
    ]
    allowed = [
        ("http://good.test/copy", make_canonical_link_html("http://bad.test/p")),
        ("http://hop.test/2?page=2", None),
        ("http://c.test/", f"<!-- {make_canonical_link_html('http://bad.test/p')} -->"),
        (
            "http://d.test/",
            '<a href="http://bad.test/p">' + make_canonical_link_html("#top"),
        ),
        (None, make_canonical_link_html("http://bad.test/p")),
    ]
    verdicts = [
        row[3:] for row in run_url_filter(spark, blocked + allowed, rules, redirects_df)
    ]
    assert verdicts == [("block", "bad.test/p")] * len(blocked) + [
        ("allow", None)
    ] * len(allowed)
