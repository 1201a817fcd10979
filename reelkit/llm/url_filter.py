"""Captured URLs judged by the block and allow lists in force when they were fetched.

A list is kept as dated entries: from its date on, a rule blocks or allows, until
the next entry for the same rule.  Entries become validity intervals, and every
capture is joined as of its fetch time with the intervals of the rules that fit
its URL.  To join on equality, intervals are cut at fixed borders in time and
captures carry the stretch they fall into, so a rule with many entries, or a
host with very many captures, is neither compared in full nor kept in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 30 * 86_400
#: Host and path of URLs that the strict parser refuses, as for a raw space or an underscore.
LOOSE_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)"
LOOSE_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``action``, ``since`` and ``until`` (exclusive; null if still in force).

    Of entries for one rule at one time, the greatest action counts: "remove",
    then "block", then "allow".  Removals only end intervals.
    """
    times = Window.partitionBy("rule").orderBy("since")
    return (
        entries.where("rule is not null and listed_at is not null")
        .groupBy(F.lower("rule").alias("rule"), F.col("listed_at").alias("since"))
        .agg(
            F.max_by(
                "action", F.array_position(F.array(*map(F.lit, ("allow", "block", "remove"))), F.col("action"))
            ).alias("action")
        )
        .withColumn("until", F.lead("since").over(times))
        .where("action in ('block', 'allow')")
    )


def fitting_rules(url: Column, depth: Column | int) -> Column:
    """Rules that fit ``url``: its host, every parent domain, and paths below the host.

    Paths are cut after each of their first ``depth`` segments.
    """

    def part(name: str, loose: str) -> Column:
        found = F.nullif(F.regexp_extract(url, loose, 1), F.lit(""))
        return F.lower(F.coalesce(F.try_parse_url(url, F.lit(name)), found))

    host = part("HOST", LOOSE_HOST)
    path = F.ltrim(part("PATH", LOOSE_PATH), F.lit("/"))
    parts = F.struct(
        host.alias("host"),
        F.split(host, r"\.").alias("labels"),
        F.coalesce(F.slice(F.split(path, "/"), 1, depth), F.array()).alias("segments"),
    )

    def rules(p: Column) -> Column:
        domains = F.transform(
            p["labels"], lambda _, i: F.array_join(F.slice(p["labels"], i + 1, F.size(p["labels"])), ".")
        )
        below = F.transform(
            p["segments"],
            lambda _, i: F.concat_ws("/", p["host"], F.slice(p["segments"], 1, i + 1)),
        )
        return F.array_distinct(F.concat(domains, below))

    # In a lambda, the parts of the URL are parsed once.
    return F.transform(F.array(parts), rules)[0]


def _stretch(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / STRETCH_SECONDS)


def filter_urls(
    captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at"
) -> DataFrame:
    """``captures`` with ``blocked``, ``rule`` and ``rule_since``.

    ``entries`` has ``rule`` (a host, a domain, or either with a path),
    ``action`` ("block", "allow" or "remove") and ``listed_at``.  The longest
    rule in force at the fetch time decides; without one, or when the URL or
    the time is null or the URL has no host, nothing is blocked and the rule is
    null.  Equal URLs fetched at one time are judged once and repeated rows
    stay.  Columns named like a result are replaced.
    """
    captures = captures.drop("blocked", "rule", "rule_since")
    span = captures.agg(F.min(fetched_at), F.max(fetched_at)).first()
    intervals = validity_intervals(entries)
    deepest = entries.agg(F.max(F.size(F.split("rule", "/")) - 1)).first()[0] or 0
    known = F.greatest("since", F.lit(span[0])), F.least("until", F.lit(span[1]))
    in_force = intervals.where(known[0] <= known[1]).withColumn(
        "stretch", F.explode(F.sequence(_stretch(known[0]), _stretch(known[1])))
    )
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_time")).distinct()
    fitting = asked.select(
        "_url", "_time", F.explode(fitting_rules(F.col("_url"), deepest)).alias("rule")
    ).withColumn("stretch", _stretch(F.col("_time")))
    verdicts = (
        fitting.join(in_force, ["rule", "stretch"])
        .where("_time >= since and (until is null or _time < until)")
        .groupBy("_url", "_time")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "action", "since")).alias("_by"))
    )
    same = (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_time"))
    return (
        captures.join(verdicts, same, "left")
        .withColumns(
            {
                "blocked": F.coalesce(F.col("_by.action") == "block", F.lit(False)),
                "rule": F.col("_by.rule"),
                "rule_since": F.col("_by.since"),
            }
        )
        .drop("_url", "_time", "_by")
    )
