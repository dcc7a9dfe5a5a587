"""Tests for HTML parsing, robots.txt rules and the scrape job. Pages built here are synthetic."""

import math
import random
import time
from collections import Counter, defaultdict
from itertools import pairwise
from urllib.robotparser import RobotFileParser

from pyspark.sql.functions import col, dayofmonth, lit, regexp_replace

from tallyhouse.plans.prices import extraction, locators, monitoring, queries, robots
from tallyhouse.plans.prices.jobs import run_price_scrape
from tallyhouse.plans.prices.planning import crawl_plan
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.awkward import HTML_PAGES, at
from tests.brute_force import read_records
from tests.compare import assert_rows

PAGE_SCHEMA = "page_id bigint, html string"


def build_element_rows(pages):
    fields = ("tag", "class", "property", "name", "content", "text")
    return [
        (page_id, pos, *map(element.get, fields))
        for page_id, html in pages
        for pos, element in enumerate(brute_force.parse_elements(html), 1)
    ]


def load_successful_pages(data_dir):
    return [
        page for page in read_records(data_dir, "price_pages") if page["status"] == 200
    ]


def test_elements_match_stdlib_parser(spark, data_dir):
    pages = [
        (page["page_id"], page["html"])
        for page in read_records(data_dir, "price_pages")
    ]
    assert_rows(queries.page_elements(spark, data_dir), build_element_rows(pages))


def test_elements_match_stdlib_parser_on_malformed_html(frame):
    fragments = [
        *"<div> </div> <p> </P> <span/> <SPAN> </span> <b> </b> <br> </br>".split(),
        *["<?xml?>", "<!DOCTYPE>"],
        *[
            "<p class = 'a>b'>",
            '<meta name=n content="&lt;1">',
            "<div\nclass>",
            "</div >",
            "<p />",
        ],
        *[
            "<script>a<p>b</script>",
            "<style a=b></div></style>",
            "<!-- <p> -->",
            "<script/>",
        ],
        *[
            "$1",
            " 2 ",
            "&nbsp;",
            "&#36;",
            "a < b",
            "\n",
            "é",
            "&amp;lt;",
            "1 > 0",
            "'",
            '"',
        ],
    ]
    rng = random.Random(1)
    pages = [
        (page_id, "".join(rng.choices(fragments, k=25))) for page_id in range(1500)
    ]
    assert_rows(
        extraction.extract_elements(frame(pages, PAGE_SCHEMA)),
        build_element_rows(pages),
    )


def test_price_extraction_tiers_and_fallbacks(frame):
    expected = [
        (1, 1001.5),
        (3, 9.0),
        (None, None),
        (2, 8.005),
        (3, 4.0),
        (None, None),
        (1, 30.0),
    ]
    expected += [(3, 6.0), (3, 25.0), (3, 12.0), (1, 5.0), (None, None), (None, None)]
    prices = extraction.extract_prices(frame(list(enumerate(HTML_PAGES)), PAGE_SCHEMA))
    assert_rows(
        prices,
        [(page_id, *tier_and_price) for page_id, tier_and_price in enumerate(expected)],
    )


def test_extraction_handles_pathological_html(frame):
    payloads = [b"\xff\xfe", b"&#" + b"9" * 5000, b"&#xD800;\0"]
    payloads += [b"</x>" * 50_000, b"<b =" * 50_000 + b">"]
    bodies = [
        (page_id, b"<p>" + payload + b"</p><p>$5</p>")
        for page_id, payload in enumerate(payloads)
    ]
    pages = frame(bodies, "page_id bigint, html binary").selectExpr(
        "page_id", "string(html) html"
    )
    assert_rows(
        extraction.extract_prices(pages), [(page_id, 3, 5.0) for page_id, _ in bodies]
    )


def test_extraction_runs_in_linear_time_on_pathological_html(frame):
    bodies = ['<span class="' + "sc-/sc-.sc-" * 10_000 + '">7</span><p>$5</p>']
    bodies += ["<p>$1" * 15_999 + "<p>$5"]
    bodies += ["<p>" * 8000 + "$1" + "<b>1" * 8000 + "x" + "</p>" * 8000 + "<p>$5"]
    pages = frame(list(enumerate(bodies)), PAGE_SCHEMA).withColumn(
        "url", lit("http://a.example")
    )
    start_time = time.monotonic()
    assert_rows(
        extraction.extract_prices(pages).select("tier", "price"), [(3, 5.0)] * 3
    )
    assert locators.extract_candidate_amounts(pages).count() == 4
    assert time.monotonic() - start_time < 30


def test_decodes_zero_padded_character_references(frame):
    pages = frame([(n, f"<p>&#{'0' * n}36;5</p>") for n in (0, 98, 5000)], PAGE_SCHEMA)
    assert_rows(extraction.extract_prices(pages).select("price"), [(5.0,)] * 3)


def test_tier_three_matches_brute_force_on_amounts_split_across_tags(frame):
    fragments = [*"<p> </p> <span> </span> <b> $ $ 1 23 . , x".split(), " "]
    rng = random.Random(4)
    pages = [
        (page_id, "".join(rng.choices(fragments, k=14))) for page_id in range(2000)
    ]
    expected = [
        (page_id, brute_force.extract_tier_prices(html)[2]) for page_id, html in pages
    ]
    assert_rows(
        extraction.extract_tier_price(frame(pages, PAGE_SCHEMA), "pattern_price"),
        expected,
    )


def test_selectors_can_be_overridden(frame):
    pages = frame(
        [(1, '<div class="priceValue">1</div><div class="cost">2</div>')], PAGE_SCHEMA
    )
    prices = extraction.extract_prices(
        pages, extraction.PriceSelectors(div_class="^cost$")
    )
    assert_rows(prices, [(1, 1, 2.0)])


def test_page_prices(spark, data_dir):
    pages = read_records(data_dir, "price_pages")
    expected = [
        (page["page_id"], *brute_force.extract_tier_and_price(page["html"]))
        for page in pages
    ]
    assert_rows(queries.page_price(spark, data_dir), expected)
    outcomes = queries.price_with_fallback(spark, data_dir).drop(
        "url", "fetched_at", "status"
    )
    assert_rows(outcomes, [(*row, None if row[1] else "no_price") for row in expected])

    tier_prices = {
        page["page_id"]: brute_force.extract_tier_prices(page["html"]) for page in pages
    }
    tier_queries = (
        queries.price_by_class,
        queries.price_by_meta,
        queries.price_by_pattern,
    )
    for index, query in enumerate(tier_queries):
        assert_rows(
            query(spark, data_dir),
            [(page_id, prices[index]) for page_id, prices in tier_prices.items()],
        )


def test_page_tier_prices_and_agreement(spark, data_dir):
    expected = []
    for page in load_successful_pages(data_dir):
        prices = brute_force.extract_tier_prices(page["html"])
        non_null = [price for price in prices if price is not None]
        expected.append(
            (
                page["page_id"],
                *prices,
                len(set(non_null)) == 1 if non_null[1:] else None,
            )
        )
    assert_rows(queries.page_tier_prices(spark, data_dir), expected)


def test_layout_changes(spark, data_dir):
    fetches = sorted(
        (
            page["url"],
            page["fetched_at"],
            page["page_id"],
            brute_force.extract_tier_and_price(page["html"]),
        )
        for page in load_successful_pages(data_dir)
    )
    expected = [
        (page_id, url, fetched_at, tier or 0, previous[2], previous[3][0] or 0)
        for previous, (url, fetched_at, page_id, (tier, _)) in pairwise(fetches)
        if url == previous[0] and tier != previous[3][0]
    ]
    assert_rows(queries.page_layout_changes(spark, data_dir), expected)


def test_robots_rules(spark, data_dir):
    expected = [
        (site["origin"], group_no, agent, rule_no, *rule)
        for site in read_records(data_dir, "robots_files")
        for group_no, (agents, rules) in enumerate(
            brute_force.parse_robots_groups(site), 1
        )
        for agent in agents
        for rule_no, rule in list(enumerate(rules, 1)) or [(0, (None, None))]
    ]
    assert_rows(queries.robots_rules(spark, data_dir), expected)


def test_robots_verdicts(spark, data_dir):
    sites = brute_force.read_robots_by_origin(data_dir)
    expected = [
        (
            page["page_id"],
            page["url"],
            *brute_force.get_robots_verdict(page["url"], sites),
        )
        for page in read_records(data_dir, "price_pages")
    ]
    assert_rows(queries.robots_verdicts(spark, data_dir), expected)
    assert_rows(
        queries.allowed_addresses(spark, data_dir), {row[1:3] for row in expected}
    )


def test_verdicts_match_stdlib_robots_parser(frame):
    lines = [
        "User-agent: *",
        "User-agent: price",
        "User-agent: Other",
        "",
        "Crawl-delay: 1",
    ]
    lines += [
        "Disallow:",
        "Disallow: /",
        "Disallow: /a",
        "Allow: /a/b",
        "Disallow: /%7Ec # note",
    ]
    rng, sites, expected = random.Random(2), [], []
    for site_id in range(300):
        origin, parser = f"https://s{site_id}.example", RobotFileParser()
        parser.parse(body := rng.choices(lines, k=12))
        sites.append((origin, 200, "\n".join(body)))
        urls = [origin + path for path in ("", "/a", "/a/b/c", "/~c", "/d")]
        expected += [(url, parser.can_fetch("PriceBot/2.0", url)) for url in urls]
    policies = robots.build_site_policies(
        frame(sites, SCHEMAS["robots_files"]), "PriceBot/2.0"
    )
    verdicts = robots.with_robots_verdicts(
        frame([row[:1] for row in expected], "url string"), policies
    )
    assert_rows(verdicts.select("url", "allowed"), expected)


def test_first_matching_rule_applies_to_duplicate_urls_with_many_rules(frame):
    rules = [f"{'Allow' if n % 2 else 'Disallow'}: /p/{n}" for n in range(3000, 0, -1)]
    site = ("http://a", 200, "\n".join(["User-agent: *", *rules, "Allow: /p/2"]))
    policies = robots.build_site_policies(frame([site], SCHEMAS["robots_files"]))
    expected = [("http://a/p/2", False), ("http://a/p/2999x", True), (None, True)] * 2
    urls = frame([row[:1] for row in expected], "url string")
    assert_rows(
        robots.with_robots_verdicts(urls, policies).select("url", "allowed"), expected
    )


def test_first_matching_rule_takes_precedence_among_nested_prefixes(frame):
    rng = random.Random(3)

    def random_path(max_length):
        return "/" + "".join(rng.choices("a/é\U0010ffff", k=rng.randint(0, max_length)))

    sites, expected = [], []
    for n_rules in range(60):
        rules = [
            (rng.choice(["Allow", "Disallow"]), random_path(5)) for _ in range(n_rules)
        ]
        rules.sort(key=lambda rule: rng.gauss(-len(rule[1]), 1))
        origin = f"http://site{n_rules}"
        sites.append(
            (origin, 200, "\n".join(["User-agent: *", *map(": ".join, rules)]))
        )
        for target in [random_path(6) for _ in range(30)] + [
            prefix for _, prefix in rules
        ]:
            matching_verdicts = (
                directive == "Allow"
                for directive, prefix in rules
                if target.startswith(prefix)
            )
            expected.append((origin + target, next(matching_verdicts, True)))
    policies = robots.build_site_policies(frame(sites, SCHEMAS["robots_files"]))
    verdicts = robots.with_robots_verdicts(
        frame([row[:1] for row in expected], "url string"), policies
    )
    assert_rows(verdicts.select("url", "allowed"), expected)


def test_crawl_plan(spark, data_dir):
    policies = robots.build_site_policies(read_table(spark, data_dir, "robots_files"))
    delays = dict(policies.select("origin", "crawl_delay").collect())
    priced_at, allowed = defaultdict(list), {}
    for page in filter(
        lambda page: "://" in page["url"], brute_force.compute_scrape_results(data_dir)
    ):
        priced_at[page["url"]] += [] if page["error"] else [page["fetched_at"]]
        allowed[page["url"]] = page["allowed"]
    expected, n_queued = [], Counter()
    for url in sorted(allowed, key=lambda url: (sorted(priced_at[url])[-1:], url)):
        origin = brute_force.get_url_origin(url)
        queue_slot = (None, None)
        if allowed[url]:
            queue_slot = n_queued[origin] + 1, math.ceil(
                n_queued[origin] * (delays.get(origin) or 0)
            )
            n_queued[origin] += 1
        expected.append(
            (url, origin, allowed[url], max(priced_at[url], default=None), *queue_slot)
        )
    assert_rows(queries.crawl_plan_job(spark, data_dir), expected)


def test_crawl_queue_positions_are_sequential_for_skewed_origin(frame):
    fetches = [(f"http://a/{n}é😀", at(n % 7), n % 3 or None) for n in range(3000)]
    site = frame(
        [("http://a", 200, "User-agent: *\nCrawl-delay: 2")], SCHEMAS["robots_files"]
    )
    prices = frame(fetches, "url string, fetched_at timestamp_ntz, price double")
    plan = crawl_plan(prices, robots.build_site_policies(site)).select(
        "url", "position", "start_seconds"
    )
    queue = sorted(
        fetches, key=lambda fetch: ([fetch[1]] if fetch[2] else [], fetch[0])
    )
    assert_rows(plan, [(fetch[0], n + 1, 2 * n) for n, fetch in enumerate(queue)])


def test_scrape_job_and_site_health(spark, data_dir):
    pages = brute_force.compute_scrape_results(data_dir)
    result = queries.price_scrape_job(spark, data_dir)
    columns = ["page_id", "url", "allowed", "tier", "price", "label", "error"]
    assert result.columns == columns
    assert_rows(result, [[page[name] for name in columns] for page in pages])

    counts_by_origin = defaultdict(Counter)
    for page in pages:
        verdict = "allowed" if page["allowed"] else "denied"
        counts = counts_by_origin[brute_force.get_url_origin(page["url"])]
        counts.update(["all", verdict, page["error"] or page["tier"]])
    outcomes = ["all", "denied", "fetch_failed", "http_error", "no_price", 1, 2, 3]
    expected = [
        (origin, *[counts[outcome] for outcome in outcomes])
        for origin, counts in counts_by_origin.items()
    ]
    assert_rows(queries.site_scrape_health(spark, data_dir), expected)


def test_scrape_job_can_enforce_robots_rules(frame):
    pages = frame(
        [(1, "https://a.example/", at(0), 200, "<p>$5</p>")], SCHEMAS["price_pages"]
    )
    sites = frame([("https://a.example", 403, None)], SCHEMAS["robots_files"])
    result = run_price_scrape(pages, sites, enforce_robots=True)
    assert_rows(result, [(1, "https://a.example/", False, None, None, None, "denied")])


def test_crawl_delay_compliance(frame):
    bodies = {
        "a": "User-agent: *\nCrawl-delay: 1\nUser-agent: moz\nCrawl-delay: 1000",
        "b": "User-agent: *\nCrawl-delay: 2.5",
        "c": "User-agent: other\nCrawl-delay: 5\nUser-agent: *\nCrawl-delay: soon",
    }
    fetches = [
        ("a", 0.9),
        ("A", 1.1),
        ("a", 1.1),
        ("a", 5),
        ("b", 1),
        ("c", 1),
        ("c", 1),
        ("d", 1),
    ]
    pages = [
        (n, f"http://{site}/{n}", at(hours)) for n, (site, hours) in enumerate(fetches)
    ]
    sites = [(f"http://{site}", 200, body) for site, body in bodies.items()]
    compliance = monitoring.check_crawl_delay_compliance(
        frame(pages, "page_id bigint, url string, fetched_at timestamp_ntz"),
        robots.build_site_policies(frame(sites, SCHEMAS["robots_files"])),
    )
    assert_rows(
        compliance, [("http://a", 1000.0, 4, 2, 0.0), ("http://b", 2.5, 1, 0, None)]
    )


def test_locators_recover_prices_after_redesign_and_ignore_promotions(frame):
    promotion = '<div class="promo">Bonus <span>$25</span></div>'
    old_layout = '<meta property="og:price:amount" content="{0}"><script>{{"id": 7, "last": {0}}}</script>'
    bodies = [promotion + old_layout.format(price) for price in (10.5, 11.5, 12.5)]
    bodies += ['<script>{"id": 7, "last": 13.5}</script>', promotion, None]
    pages = [
        (page_id, "https://a.example/x", html) for page_id, html in enumerate(bodies)
    ]
    result = locators.learn_and_predict_prices(
        frame(pages, "page_id bigint, url string, html string")
    )
    prices = result.select("page_id", "selector_price", "learned_price", "recovered")
    assert_rows(
        prices.filter("page_id >= 2"),
        [
            (2, 12.5, 12.5, False),
            (3, None, 13.5, True),
            (4, 25.0, None, False),
            (5, None, None, False),
        ],
    )


def test_locators_predict_held_out_prices_after_redesign(spark, sample_dir):
    pages = read_table(spark, sample_dir, "price_pages").filter("status = 200")
    is_training = dayofmonth("fetched_at") <= 14
    locator_stats = locators.compute_locator_stats(
        locators.extract_candidate_amounts(pages.filter(is_training))
    )

    # A meta tag alone is often stale, so use only confirmed prices as ground truth.
    holdout = locators.extract_candidate_amounts(pages.filter(~is_training)).filter(
        "is_confirmed"
    )
    ground_truth = holdout.select(
        "page_id", col("selector_price").alias("price")
    ).distinct()
    html_without_meta = regexp_replace("html", "(?i)<meta[^>]*>", "")
    redesigned_html = regexp_replace(html_without_meta, "priceValue|/sc-", "quote")
    redesigned_pages = pages.withColumn("html", redesigned_html)
    predictions = locators.predict_prices(
        locators.extract_candidate_amounts(redesigned_pages), locator_stats
    )

    rows = predictions.join(ground_truth, "page_id").collect()
    predicted_rows = [row for row in rows if row.learned_price is not None]
    n_correct = sum(row.learned_price == row.price for row in predicted_rows)
    assert len(predicted_rows) > 0.8 * len(rows) > 100
    assert n_correct > 0.9 * len(predicted_rows)
    assert n_correct > 1.5 * sum(row.selector_price == row.price for row in rows)


def test_locator_learning_returns_one_row_per_scraped_page(spark, data_dir):
    result = queries.price_locator_learning(spark, data_dir).select(
        "page_id", "selector_price"
    )
    scraped = [
        page
        for page in brute_force.compute_scrape_results(data_dir)
        if page["error"] in (None, "no_price")
    ]
    assert_rows(result, [(page["page_id"], page["price"]) for page in scraped])
