"""Allowing and blocking pages by url: fixed rules first, then what url templates have in common.

Paths are turned into templates per host: segments that vary become wildcards.
The templates of a host form a tree with one level per segment. A template is
blocked when rules block more than half of all pages under it, smoothed by the
share of the branch above. Pages that no rule decides count as not blocked, so
what rules say of one branch does not spread to its neighbours.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.spread import join_per_key
from orderlake.session import materialize

#: So many pages count as much as the branch above a template.
SMOOTHING = 4.0
#: Branches whose shares differ by less than so many standard errors are one.
SIMILAR_ERRORS = 2.0


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of ``url``; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``; null if none fits."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        here = (host == rule.host) | host.endswith(f".{rule.host}")
        verdict = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(here & path.startswith(rule.path), verdict))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def template_branches(host: Column, path: Column) -> Column:
    """A key for each branch from the host's root to the template of ``path``; segments that hold digits are alike.

    Keys have a fixed length, so their total size grows only with the number of segments.
    """
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    fixed = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.aggregate(fixed, F.array(F.md5(host)), lambda above, s: F.concat(above, F.array(F.md5(F.concat_ws("/", F.element_at(above, -1), s)))))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    The longest fitting rule decides, and elsewhere the template tree of the
    host. Null urls and urls without a scheme have an empty host and path.
    Repeated rows are judged alike; extra columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    branches = template_branches(F.col("host"), F.col("path"))
    shares = _template_shares(judged.withColumn("branches", branches))
    out = join_per_key(judged.withColumn("template", F.element_at(branches, -1)), shares, ["template"])
    learned = F.when(F.col("share") > 0.5, "block").otherwise("allow")
    return out.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"))


def _template_shares(judged: DataFrame) -> DataFrame:
    """``(template, share)``: the smoothed share of blocked pages of each template, from the host's root down."""
    blocked = F.count_if(F.coalesce(F.col("fit.verdict") == "block", F.lit(False)))
    templates = materialize(judged.groupBy("branches").agg(F.count("*").alias("pages"), blocked.alias("blocked")))
    total = F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")
    everywhere = templates.agg(*total).select(F.coalesce(F.col("blocked") / F.col("pages"), F.lit(0.0)).alias("everywhere"))
    under = templates.select("pages", "blocked", F.element_at("branches", -1).alias("template"), F.posexplode("branches").alias("depth", "branch"))
    levels = join_per_key(under.select("template", "depth", "branch"), under.groupBy("branch").agg(*total), ["branch"])
    down = levels.groupBy("template").agg(F.array_sort(F.collect_list(F.struct("depth", "pages", "blocked"))).alias("levels"))
    share = F.aggregate("levels", F.col("everywhere"), lambda above, level: _smoothed(above, level["pages"], level["blocked"]))
    return down.crossJoin(F.broadcast(everywhere)).select("template", share.alias("share"))


def _smoothed(above: Column, pages: Column, blocked: Column) -> Column:
    """A branch's share of blocked pages, or the share ``above`` it where the two are statistically alike."""
    error = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / pages)
    alike = F.abs(blocked / pages - above) <= SIMILAR_ERRORS * error
    return F.when(alike, above).otherwise((blocked + SMOOTHING * above) / (pages + SMOOTHING))
