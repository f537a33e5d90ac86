"""URL filter: host and path rules, and boosted trees for what no rule covers.

The trees see only the form of a URL: lengths, depth, shares of digits, entropy,
parameters, and how often hosts with the same suffix were blocked in training.
They are trained in numpy on URLs that the rules label.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import map_rows, read_whole

#: Host and path prefix of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled URLs used for training.
TRAINING_URLS = 20_000
TREES, DEPTH, RATE, BINS, LEAST_IN_LEAF = 40, 3, 0.3, 32, 20
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null or without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.  A rule fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: str | None, suffix_rates: dict[str, float]) -> list[float]:
    url = url or ""
    host, _, rest = url.partition("://")[2].partition("/")
    host = re.split(r"[?#]", host)[0].lower()
    path, _, query = rest.partition("?")
    counts = Counter(url)
    labels = host.split(".")
    return [
        len(url), len(host), len(path), len(labels), path.count("/"),
        sum(map(str.isdigit, url)) / max(len(url), 1), sum(map(str.isdigit, host)) / max(len(host), 1),
        -sum(n / len(url) * math.log2(n / len(url)) for n in counts.values()),
        len(query.split("&")) if query else 0, url.count("-") + url.count("_"), float("#" in url), float(url.startswith("https")),
        suffix_rates.get(labels[-1], suffix_rates[""]), suffix_rates.get(".".join(labels[-2:]), suffix_rates[""]),
    ]


class UrlModel(NamedTuple):
    suffix_rates: dict[str, float]  # share of blocked URLs by host suffix, under "" overall
    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # feature, limit and leaf values of complete trees


def _grow(bins: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, weight: np.ndarray):
    """One complete tree by Newton gain; a node without a useful split sends all rows left."""
    feature, limit = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
    node = np.zeros(len(bins), int)
    for at in range(2**DEPTH - 1):
        rows = np.flatnonzero(node == at)
        best = 1e-6
        total, mass = slope[rows].sum(), weight[rows].sum()
        for f, cuts in enumerate(edges):
            left = np.cumsum(np.bincount(bins[rows, f], slope[rows], len(cuts) + 1))[:-1]
            left_mass = np.cumsum(np.bincount(bins[rows, f], weight[rows], len(cuts) + 1))[:-1]
            n = np.cumsum(np.bincount(bins[rows, f], minlength=len(cuts) + 1))[:-1]
            gain = left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1) - total**2 / (mass + 1)
            gain[(n < LEAST_IN_LEAF) | (len(rows) - n < LEAST_IN_LEAF)] = 0
            if len(gain) and gain.max() > best:
                best, feature[at], limit[at] = gain.max(), f, cuts[gain.argmax()]
        right = bins[rows, feature[at]] > np.searchsorted(edges[feature[at]], limit[at])
        node[rows] = 2 * at + 1 + right
    leaf = node - (2**DEPTH - 1)
    size = 2**DEPTH
    values = -np.bincount(leaf, slope, size) / (np.bincount(leaf, weight, size) + 1)
    return (feature, limit, RATE * values), RATE * values[leaf]


def train_url_model(urls: list[str], blocked: np.ndarray) -> UrlModel:
    """Boost trees on the logistic loss; without examples every URL scores one half."""
    seen, hits = defaultdict(int), defaultdict(int)
    for url, block in zip(urls, blocked.tolist(), strict=True):
        labels = re.split(r"[/?#]", url.partition("://")[2])[0].lower().split(".")
        for suffix in {"", labels[-1], ".".join(labels[-2:])}:
            seen[suffix] += 1
            hits[suffix] += block
    overall = (hits[""] + 1) / (seen[""] + 2)
    rates = {s: (hits[s] + 10 * overall) / (n + 10) for s, n in seen.items()} | {"": overall}
    start = math.log(overall / (1 - overall))
    if not urls:
        return UrlModel(rates, start, [])
    table = np.array([lexical_features(u, rates) for u in urls])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in table.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, table.T, strict=True)], axis=1)
    score, trees = np.full(len(urls), start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        tree, step = _grow(bins, edges, chance - blocked, chance * (1 - chance))
        trees.append(tree)
        score += step
    return UrlModel(rates, start, trees)


def block_probability(model: UrlModel, urls: list[str | None]) -> np.ndarray:
    table = np.array([lexical_features(u, model.suffix_rates) for u in urls]).reshape(len(urls), -1)
    score = np.full(len(urls), model.start)
    rows = np.arange(len(urls))
    for feature, limit, values in model.trees:
        node = np.zeros(len(urls), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (table[rows, feature[node]] > limit[node])
        score += values[node - (2**DEPTH - 1)]
    return 1 / (1 + np.exp(-score))


def fit_url_model(labelled: DataFrame, url: str = "url", limit: int = TRAINING_URLS) -> UrlModel:
    """Train on at most ``limit`` distinct rows (``url``, ``blocked`` 0 or 1), in the order of a hash of the URL."""
    usable = labelled.where(F.col(url).isNotNull() & F.col("blocked").isin(0, 1)).select(F.col(url).alias("u"), "blocked")
    rows = usable.distinct().orderBy(F.xxhash64("u"), "u", "blocked").limit(limit).collect()
    return train_url_model([r.u for r in rows], np.array([r.blocked for r in rows], dtype=float))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, host, path, rule, verdict and the model's block_score.

    The longest fitting rule decides; where none fits, trees trained on the URLs
    that the rules decide do.  Null URLs have an empty host and path.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule = matching_rule(host, path, rules)
    ruled = F.coalesce(*(F.when(rule == r, F.lit(v)) for r, v in rules.items()))
    model = fit_url_model(pages.select(url, (ruled == "block").cast("int").alias("blocked")), url)
    key_type = pages.schema[key].dataType.simpleString()

    def process(columns):
        keys, urls, hosts, paths, fitting, verdicts = columns
        scores = block_probability(model, urls).tolist()
        for *row, verdict, score in zip(keys, hosts, paths, fitting, verdicts, scores, strict=True):
            yield *row, verdict or ("block" if score >= 0.5 else "allow"), score

    rows = pages.select(key, url, host.alias("host"), path.alias("path"), rule.alias("rule"), ruled.alias("verdict"))
    return map_rows(rows, process, f"`{key}` {key_type}, host string, path string, rule string, verdict string, block_score double", 4096)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page of ``pages``."""
    return judge_urls(read_whole(spark, tables_dir, "pages").select("page_id", "url"), RULES)
