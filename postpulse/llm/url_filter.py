"""Block or allow pages by their address: rules first, then a small learned model."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
#: Log odds of an address without any known part: an unknown site is allowed.
BIAS = -2.0
#: Invented addresses with the verdict a reviewer would give; the model learns from these alone.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")


def host_and_path(url: str) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = url.partition("://")[2]
    address = rest.partition("#")[0].partition("?")[0]
    host, slash, path = address.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def _buckets(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of five and six characters of the host's and the path's words, edges marked."""
    found = {crc32(f"{part}{marked[k : k + width]}".encode("utf-8", "replace")) % BUCKETS
             for part, text in (("h", host), ("p", path.lower()))
             for word in re.split(r"[\W_\d]+", text) if word
             for marked in (f"^{word}$",) for width in (5, 6) for k in range(max(1, len(marked) - width + 1))}
    return np.array(sorted(found) or [0])


def train_url_model(path: Path = LABELLED_URLS, epochs: int = 60) -> np.ndarray:
    """Weights of a logistic regression on the labelled addresses."""
    with open(path, newline="", encoding="utf-8") as file:
        rows = [(_buckets(*host_and_path(r["url"])), r["verdict"] == "block") for r in csv.DictReader(file)]
    weights, rng = np.zeros(BUCKETS), np.random.default_rng(3)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            buckets, block = rows[k]
            scale = len(buckets) ** -0.5
            error = 1 / (1 + np.exp(-(weights[buckets].sum() * scale + BIAS))) - block
            weights[buckets] -= 0.5 * error * scale
        weights *= 0.97
    return weights


def _fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``verdict, rule``; null if none does."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        match = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits = F.when(match, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id_column, host, path, rule, verdict`` for every page.

    ``rules`` are pairs of a verdict (allow or block) and a host with path, such
    as ``("block", "example.com/ads/")``.  A rule fits its host and all
    subdomains, where the path starts with the rule's; the longest that fits
    decides.  Other addresses go by the model.  A null address is an empty one.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    address = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.translate(F.substring_index(address, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.substring(address, F.length(F.substring_index(address, "/", 1)) + 1, F.length(address))
    weights = train_url_model()

    @F.pandas_udf("boolean")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        found = (_buckets(h, p) for h, p in zip(hosts, paths, strict=True))
        return pd.Series([weights[b].sum() * len(b) ** -0.5 + BIAS > 0 for b in found], dtype=bool)

    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("fits", _fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("bad", blocked("host", "path"))
    return judged.select(id_column, "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
