"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    generate_text,
    count_column_values,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.queries import URL_RULES
from tillbook.llm.url_filter import ALLOW, UrlRule, filter_urls

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/1",
        "://",
        "http://",
        "http://COM/",
        "http://com",
        "http://notcom/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://a.www.example.com/en/",
        "http://wwww.example.com/en/x",
    ),
    *(
        "http://example.com/EN/1",
        "http://example.com/en",
        "http://myexample.com/en/1",
        "ftp://Ñ.net/es/",
    ),
    *(
        "http://a.net?x=/es/",
        "http://a.net/fr/#/es/",
        "http://a.net:80/es/",
        "http://user@a.net/es/?u=http://b.com/",
    ),
    *(
        "?to=x://a.net/fr/\n/1",
        "http://deep.org" + "/a" * 5000,
        "http://a.org/*/{n}/**",
        "http://a.org//",
    ),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    )


def apply_reference_rules(url):
    """Return ``host, path, rule, verdict`` for the longest matching rule; the last two are None if none matches."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_rules_match_brute_force_and_unlabelled_pages_are_allowed(spark):
    rows = [(n % 20 or None, url, None) for n, url in enumerate(EDGE_CASE_URLS)] * 2
    expected = [
        (
            page_id,
            *apply_reference_rules(url)[:3],
            apply_reference_rules(url)[3] or ALLOW,
        )
        for page_id, url, _ in rows
    ]
    result_df = filter_urls(create_pages_df(spark, rows), URL_RULES)
    assert count_column_values(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(expected)


@pytest.fixture(scope="module")
def judged(spark):
    """Return ``filter_urls`` rows keyed by host and path, for sites where every second page is labelled."""
    slugs = list(dict.fromkeys(generate_text("slugs", 400).split()))
    labels_by_url = {"http://lone.org/post/1": True, "http://shop.org/about": None}
    for n in range(40):
        label_lookup = {True: True, False: False} if n % 2 else {}
        labels_by_url |= {
            f"http://shop.org/{lang}/item/{n}.html": label_lookup.get(n == 1)
            for lang in ("en", "es", "fr")
        }
        labels_by_url[f"http://shop.org/tag/{slugs[n]}/page/{n}"] = label_lookup.get(
            n != 1
        )
        labels_by_url[f"http://blog.org/tag/{slugs[n]}/page/{n}"] = label_lookup.get(
            False
        )
        labels_by_url[f"http://spam.org/{n:x}0f3a9bc2d1"] = label_lookup.get(True)
    rows = [(n, url, bad) for n, (url, bad) in enumerate(labels_by_url.items())]
    results = filter_urls(
        create_pages_df(spark, rows), [UrlRule(ALLOW, "spam.org", "/20")]
    ).collect()
    return {row.host + row.path: row for row in results}


def verdicts_for_prefix(rows_by_url, prefix):
    return {
        (row.template, row.verdict)
        for url, row in rows_by_url.items()
        if url.startswith(prefix)
    }


def test_variable_segments_become_wildcards_and_impure_templates_are_blocked(judged):
    assert verdicts_for_prefix(judged, "shop.org/tag/") == {
        ("/tag/*/page/{n}", "block")
    }
    assert verdicts_for_prefix(judged, "spam.org/1") == {("/{id}", "block")}


def test_branches_with_similar_labels_are_merged(judged):
    assert verdicts_for_prefix(judged, ("shop.org/e", "shop.org/fr")) == {
        ("/{any}/item/{n}.html", "allow")
    }


def test_each_host_has_its_own_tree(judged):
    assert verdicts_for_prefix(judged, "blog.org/") == {("/tag/*/page/{n}", "allow")}


def test_one_bad_label_does_not_block_a_template(judged):
    global_prior = 43 / (121 + 5)
    assert judged["lone.org/post/1"].purity == pytest.approx((1 + 5 * global_prior) / 6)
    assert judged["lone.org/post/1"].verdict == "allow"


def test_rule_overrides_template_verdict(judged):
    assert verdicts_for_prefix(judged, "spam.org/20") == {("/{id}", "allow")}


def build_reference_tree(rows, node, prior):
    """Yield ``page_id, template, node, purity`` for one host's ``page_id, segments, bad`` rows."""
    labels = [bad for *_, bad in rows if bad is not None]
    purity = (sum(labels) + 5 * prior) / (len(labels) + 5)
    support = Counter(
        feature for _, segments, _ in rows for feature in enumerate(segments)
    )
    generalized = [
        [
            *(
                segment if support[pos, segment] >= 5 else "/*"
                for pos, segment in enumerate(row[1])
            ),
            "",
        ]
        for row in rows
    ]
    labels_by_feature = defaultdict(list)
    split_sides = {}
    for (*_, bad), segments in zip(rows, generalized, strict=True):
        for feature in enumerate(segments):
            labels_by_feature[feature] += [] if bad is None else [bad]
    for feature, subset in labels_by_feature.items():
        if 0 < len(subset) < len(labels) and 0 < sum(labels) < len(labels):
            bad_rate = sum(labels) / len(labels)
            n_others = len(labels) - len(subset)
            rate_diff = (
                sum(subset) / len(subset) - (sum(labels) - sum(subset)) / n_others
            )
            if rate_diff**2 >= 9 * bad_rate * (1 - bad_rate) * (
                1 / len(subset) + 1 / n_others
            ):
                split_sides[feature] = "+" if rate_diff > 0 else "-"
    if not split_sides:
        for (page_id, *_), segments in zip(rows, generalized, strict=True):
            values_by_pos = zip(
                *(other for other in generalized if len(other) == len(segments)),
                strict=True,
            )
            yield page_id, "".join(
                values[0] if len(set(values)) == 1 else "/{any}"
                for values in values_by_pos
            ), node, round(purity, 9)
        return
    (split_pos, _), children = min(split_sides), defaultdict(list)
    for row, segments in zip(rows, generalized, strict=True):
        children[
            split_sides.get((split_pos, *segments[split_pos : split_pos + 1]), "=")
        ].append(row)
    for side, subset in children.items():
        yield from build_reference_tree(subset, f"{node}{split_pos + 1}{side}", purity)


def test_tree_matches_reference_splits_at_any_depth_and_merges_similar_siblings(spark):
    rng, deep_path = random.Random(0), "/a" * 300
    bad_rates = {
        "ads.org/ads": 1,
        "ads.org/promo": 1,
        "ads.org/news": 0,
        "ads.org/blog": 0,
        "ads.org/forum": 0.8,
    }
    bad_rates |= {f"deep.org{deep_path}/spam": 1, f"deep.org{deep_path}/news": 0}
    bad_rates |= {
        f"mix.org/{'/'.join(rng.choices('pqrs', k=rng.randint(1, 4)))}": rng.random()
        for _ in range(25)
    }
    rows = [
        (
            1000 * prefix_index + n,
            f"http://{prefix}/{n}",
            rng.random() < bad_rate if n % 9 else None,
        )
        for prefix_index, (prefix, bad_rate) in enumerate(bad_rates.items())
        for n in range(45 if prefix_index < 7 else rng.randint(1, 40))
    ]
    results = filter_urls(create_pages_df(spark, rows)).collect()
    labels = [bad for *_, bad in rows if bad is not None]
    rows_by_host = defaultdict(list)
    for page_id, url, bad in rows:
        rows_by_host[apply_reference_rules(url)[0]].append(
            (
                page_id,
                re.findall(
                    "/[^/]*", re.sub(r"\d+", "{n}", apply_reference_rules(url)[1])
                ),
                bad,
            )
        )
    expected = [
        row
        for host_rows in rows_by_host.values()
        for row in build_reference_tree(host_rows, "", sum(labels) / (len(labels) + 5))
    ]
    assert sorted(
        (row.page_id, row.template, row.node, round(row.purity, 9)) for row in results
    ) == sorted(expected)

    rows_by_url = {row.host + row.path: row for row in results}
    assert verdicts_for_prefix(rows_by_url, ("ads.org/ads", "ads.org/promo")) == {
        ("/{any}/{n}", "block")
    }
    assert verdicts_for_prefix(rows_by_url, "deep.org") == {
        (f"{deep_path}/spam/{{n}}", "block"),
        (f"{deep_path}/news/{{n}}", "allow"),
    }


def test_empty_input_returns_no_rows(spark):
    assert not filter_urls(create_pages_df(spark, [])).collect()


def test_url_verdicts_query_matches_reference_rules(spark, corpus_dir):
    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    }
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert result_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    actual = Counter(
        (*row[:4], row.rule and row.verdict) for row in result_df.collect()
    )
    assert actual == Counter(
        (page_id, *apply_reference_rules(url)) for page_id, url in urls.items()
    )
    assert result_df.filter("purity > 0").count()
