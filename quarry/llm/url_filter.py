"""URL filtering by rules and, where no rule fits, by two character language models.

One smoothed variable-order Markov model learns from URLs that the rules
accept, one from those they reject.  A URL without a rule is judged by the
difference of its log-likelihoods per character, against a threshold that is
calibrated on labelled URLs the models have not seen.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Longest context of the models, in characters.
ORDER = 5
#: Labelled URLs of each class that the models learn from, chosen by hash; longer URLs teach nothing.
SAMPLE_ROWS = 5_000
SAMPLE_CHARS = 1_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null; of equally long ones, that with the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class CharModel:
    """Interpolated Markov model: each order is mixed with the next shorter one by how many successors it has seen."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.total: dict[str, int] = {}
        self.kinds: dict[str, int] = {}
        for gram, n in counts.items():
            self.total[gram[:-1]] = self.total.get(gram[:-1], 0) + n
            self.kinds[gram[:-1]] = self.kinds.get(gram[:-1], 0) + 1

    def per_char(self, url: str) -> float:
        """Mean natural log-probability of a character."""
        text, total = "\x02" * ORDER + url, 0.0
        for end in range(ORDER, len(text)):
            p = 1 / 0x110000
            for start in range(end, end - ORDER - 1, -1):
                context = text[start:end]
                seen = self.total.get(context)
                if not seen:
                    break
                kinds = self.kinds[context]
                p = (self.counts.get(text[start:end + 1], 0) + kinds * p) / (seen + kinds)
            total += math.log(p)
        return total / max(1, len(url))


def _sample(labelled: DataFrame) -> DataFrame:
    """The first :data:`SAMPLE_ROWS` URLs of each verdict by hash; every task passes on no more than its own first ones."""
    allowed, blocked = (labelled.where(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(SAMPLE_ROWS) for v in ("allow", "block"))
    return allowed.union(blocked)


def _gram_counts(urls: DataFrame) -> dict[str, dict[str, int]]:
    """Occurrences of all groups of up to ORDER + 1 characters, by verdict; bounded by the sample."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col("url"))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(ORDER + 1), F.length("padded")),
        lambda end: F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.substring(F.col("padded"), end - n + 1, n)),
    ))
    rows = urls.where(F.length("url") > 0).withColumn("padded", padded).select("verdict", F.explode(grams).alias("gram"))
    counts: dict[str, dict[str, int]] = {"allow": {}, "block": {}}
    for verdict, gram, n in rows.groupBy("verdict", "gram").count().collect():
        counts[verdict][gram] = n
    return counts


def _threshold(accepted: list[float], rejected: list[float]) -> float:
    """The least score to accept: fewest errors as a share of each class, in the middle of the best range."""
    if not accepted or not rejected:
        return 0.0
    marks = np.unique([*accepted, *rejected])
    cuts = np.concatenate([[marks[0] - 1], (marks[1:] + marks[:-1]) / 2, [marks[-1] + 1]])
    lost = np.searchsorted(np.sort(accepted), cuts) / len(accepted)
    passed = 1 - np.searchsorted(np.sort(rejected), cuts) / len(rejected)
    best = np.flatnonzero(lost + passed == (lost + passed).min())
    return float(cuts[best[len(best) // 2]])


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``score`` is accepted minus rejected log-likelihood per character, null
    where a rule decides.  The models learn from at most :data:`SAMPLE_ROWS`
    distinct URLs of each class.  URLs that are null or empty, and all URLs if
    the rules leave one class without examples, are allowed unless a rule fits.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host, "path": path})
    rows = rows.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))

    labelled = rows.where(F.col("_rule").isNotNull() & (F.length("url") <= SAMPLE_CHARS))
    labelled = labelled.select("url", F.col("_rule.verdict").alias("verdict")).distinct()
    sample = stored(_sample(labelled), "url-sample")
    unseen = F.pmod(F.crc32("url"), F.lit(5)) == 0
    checked = [(r.url, r.verdict) for r in sample.where(unseen).collect()]
    counts = _gram_counts(sample.where(~unseen))
    accept, reject = CharModel(counts["allow"]), CharModel(counts["block"])
    usable = bool(counts["allow"] and counts["block"])
    ratio = lambda url: accept.per_char(url) - reject.per_char(url)
    scored = {v: [ratio(url) for url, own in checked if own == v] if usable else [] for v in ("allow", "block")}
    least = _threshold(scored["allow"], scored["block"])

    @F.pandas_udf("double")
    def judge(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: ratio(url) if url else None).astype(float)

    score = F.when(F.col("_rule").isNull(), judge("url")) if usable else F.lit(None).cast("double")
    fallback = F.when(F.col("score") < least, "block").otherwise("allow")
    return rows.withColumn("score", score).select(
        F.col("id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), fallback).alias("verdict"), "score",
    )
