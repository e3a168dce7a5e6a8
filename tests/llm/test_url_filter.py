"""Test URL rules on hand-written cases, and the character n-gram models against brute force and held-out data."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from liftwatch.llm import url_model
from liftwatch.llm.jobs import URL_RULES
from liftwatch.llm.url_filter import Rule, classify_urls
from liftwatch.llm.url_model import fit_url_model
from tests.llm.support import row_counts, with_clashing_columns
from tests.support import AS_IF_LARGE, settings

CASES = [
    (
        "https://Shop.EXAMPLE.com/en/1?x=/a#b",
        "shop.example.com",
        "/en/1",
        "example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com/en", "example.com", "/en", "com/"),
    ("://net/es/x://y.com/", "net", "/es/x://y.com/", "net/es/"),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?to=/en/", "example.com", "", None),
    ("http://É.com:80/\n", "É.com:80", "/\n", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
    ("http://long.org/" + "x" * 200_000, "long.org", "/" + "x" * 200_000, None),
]
WORDS = {
    False: "library garden science museum recipes".split(),
    True: "casino pills jackpot betting cheap".split(),
}


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_url(rng, blocked, host):
    words = WORDS[blocked]
    return f"https://{'-'.join(rng.sample(words, 2))}.{host}/{rng.choice(words)}/{rng.randrange(999)}"


def test_parses_and_matches_rules_for_typical_and_edge_case_urls(spark):
    input_pages = with_clashing_columns(pages(spark, [case[0] for case in CASES]))
    classified = classify_urls(
        input_pages.selectExpr(
            "*", "1 AS host", "2 AS verdict", "3 AS padded", "4 AS ratio"
        ),
        URL_RULES,
    )
    assert row_counts(classified, "url", "host", "path", "rule") == Counter(CASES)
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES} | {
        None: {"allow", "block"}
    }
    assert all(
        row.verdict in verdicts[row.rule] and 0 <= row.block_chance <= 1
        for row in classified.collect()
    )


def test_unmatched_urls_are_classified_by_model(spark):
    rng = random.Random(0)
    rules = [Rule("allow", "a.test"), Rule("block", "b.test")]
    matched_urls = [
        make_url(rng, blocked, "b.test" if blocked else "a.test")
        for blocked in [False, False, True] * 200
    ]
    unmatched_urls = {
        make_url(rng, blocked, "c.example"): blocked for blocked in [False, True] * 50
    }
    classified = classify_urls(
        pages(spark, [*matched_urls, *unmatched_urls]), rules
    ).where("rule IS NULL")
    assert {
        row.url: row.verdict == "block" for row in classified.collect()
    } == unmatched_urls


@pytest.fixture(scope="module")
def noisy_examples(spark):
    """Return training examples with 20% label noise."""
    rng = random.Random(1)
    rows = [
        (make_url(rng, blocked, "test"), blocked != (rng.random() < 0.2))
        for blocked in [False, True] * 2000
    ]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def witten_bell_ratios(examples, urls, order):
    def ngrams(url):
        padded = "\x02" * order + (url or "").lower() + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    def prob(blocked, context, char):
        backoff = prob(blocked, context[1:], char) if context else 1 / 256
        counts = ngram_counts[blocked, context]
        return (
            (counts[char] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    ngram_counts = defaultdict(Counter)
    for url, blocked in examples:
        for context, char in ngrams(url):
            for offset in range(order + 1):
                ngram_counts[blocked, context[offset:]][char] += 1
    return {
        url: fmean(
            math.log(prob(True, *ngram) / prob(False, *ngram)) for ngram in ngrams(url)
        )
        for url in urls
    }


@pytest.mark.parametrize("order", [0, 2])
def test_log_ratio_matches_witten_bell_reference(spark, noisy_examples, order):
    urls = [
        "http://Cheap-gärden.test/7",
        "😀\n",
        "",
        None,
        *["https://pills.test/"] * 300,
    ]
    scored = fit_url_model(noisy_examples, order).score(pages(spark, urls)).collect()
    expected = witten_bell_ratios(noisy_examples.collect(), urls, order)
    assert Counter(row.url for row in scored) == Counter(urls)
    assert {row.url: row.log_ratio for row in scored} == pytest.approx(
        expected, abs=1e-7
    )


def test_local_scoring_avoids_shuffle_and_matches_sharded_scoring(
    noisy_examples, monkeypatch, capsys
):
    model = fit_url_model(noisy_examples)
    urls = noisy_examples.select("url").union(
        pages(noisy_examples.sparkSession, [case[0] for case in CASES])
    )
    local_scores = model.score(with_clashing_columns(urls))
    local_scores.explain()
    assert "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(url_model, "LOCAL_ENTRIES", 0)
    monkeypatch.setattr(url_model, "BLOCK_BYTES", 20_000)
    assert row_counts(model.score(with_clashing_columns(urls))) == row_counts(
        local_scores
    )
    assert model.score(urls.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "telling", [0.5, 0.8], ids=["only the host tells", "words tell too"]
)
def test_probabilities_are_calibrated_on_unseen_hosts(spark, telling):
    """Labels are assigned per host, so a host seen in training leaks the label of all its URLs."""
    rng, rows = random.Random(3), []
    for host_index in range(1500):
        host, blocked = f"{rng.randbytes(5).hex()}.test", host_index % 2 == 0
        words = WORDS[blocked == (rng.random() < telling)]
        paths = ("/tag/".join(rng.choices(words, k=12)) for _ in range(6))
        rows += [
            (f"https://{host}/{path}", blocked, host_index < 1000) for path in paths
        ]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean, known boolean")
    scored = (
        fit_url_model(labelled.where("known"), order=3)
        .score(labelled.where("NOT known"))
        .toPandas()
    )
    bin_means = scored.groupby(scored.block_chance > scored.block_chance.median())[
        ["block_chance", "blocked"]
    ].mean()
    assert bin_means.block_chance.tolist() == pytest.approx(
        bin_means.blocked.tolist(), abs=0.08
    )
    assert ((scored.block_chance - scored.blocked) ** 2).mean() < telling * (
        1 - telling
    ) + 0.025


def test_probabilities_are_calibrated(noisy_examples):
    scored = (
        fit_url_model(noisy_examples, order=2)
        .score(noisy_examples)
        .selectExpr("block_chance AS chance")
    )
    means = scored.selectExpr(
        "avg(chance) FILTER (WHERE chance < 0.5)",
        "avg(chance) FILTER (WHERE chance > 0.5)",
    )
    assert tuple(means.first()) == pytest.approx((0.2, 0.8), abs=0.05)


def test_large_model_retains_singleton_ngrams(spark):
    rng = random.Random(2)
    examples = [
        (f"https://{rng.randbytes(64).hex()}.test/", blocked)
        for blocked in [False, True] * 1000
    ]
    urls = [url for url, _ in examples[:200]]
    with settings(spark, AS_IF_LARGE):
        model = fit_url_model(
            spark.createDataFrame(examples, "url string, blocked boolean")
        )
        ratios = dict(
            model.score(pages(spark, urls)).select("url", "log_ratio").collect()
        )
    assert model.counts.count() > 250_000
    assert ratios == pytest.approx(
        witten_bell_ratios(examples, urls, model.order), abs=1e-7
    )


@pytest.mark.parametrize(
    "urls",
    [[], ["http://a.com/", "http://b.org/"]],
    ids=["no pages", "nothing blocked"],
)
def test_model_blocks_nothing_when_a_class_is_missing(spark, urls):
    classified = classify_urls(pages(spark, urls), URL_RULES)
    assert row_counts(classified, "verdict", "block_chance") == Counter(
        [("allow", 0.5)] * len(urls)
    )
