"""How postings, companies and vacancies change over time.

Sightings are reduced to one row per job and day, month or period before any
window runs over them, so a window holds dates, not sightings: a busy company
or a job without an id stays as small as the calendar.
"""

from __future__ import annotations

import datetime as dt
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import text as tx
from hirescope.operators import analytics, conform, star
from hirescope.operators.matching import TAG_SETS, UNKNOWN

VERSIONED = ["title", "company_name", "location", "description"]
# "3 days ago", "for 5 dage siden" and the same in hours.
_AGES = [(r"(?i)^([0-9]{1,9}) days? ago\z", 1), (r"(?i)^([0-9]{1,9}) hours? ago\z", 24),
         (r"(?i)^for ([0-9]{1,9}) dage? siden\z", 1), (r"(?i)^for ([0-9]{1,9}) timer? siden\z", 24)]


def _count() -> Column:
    return F.count(F.lit(1))


def stated_age(text: Column | str) -> Column:
    """Whole days in a stated posting age, or NULL if the text has no known form."""
    said = tx.collapse_space(text)
    return F.coalesce(*[
        F.when(said.rlike(form), F.floor(F.regexp_extract(said, form, 1).cast("bigint") / per_day)) for form, per_day in _AGES])


def posting_age_distribution(search: DataFrame) -> DataFrame:
    """Sightings per source, week (its Monday) and stated age, and their share of the week."""
    ages = (search.groupBy("source", F.trunc("scrapedAt", "week").alias("week"),
                           stated_age("detected_extensions_posted_at").alias("age_days"))
            .agg(_count().alias("sightings")))
    week = F.sum("sightings").over(Window.partitionBy("source", "week"))
    return ages.withColumn("share", F.col("sightings") / week)


def job_versions(listings: DataFrame) -> DataFrame:
    """Every version of each job's texts with the dates between which it held.

    The row of a day is the one that a daily refresh would keep.  A version
    begins where a text differs from that of the day seen before, so a text
    that comes back is a new version.
    """
    in_order = Window.partitionBy("job_id").orderBy("scraped_at")
    same = F.lit(True)
    for c in VERSIONED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    nth = F.row_number().over(in_order)
    seen = (conform.latest_per_job_day(listings).select("job_id", "scraped_at", *VERSIONED)
            .withColumns({"_begins": ~same | (nth == 1), "_nth": nth, "_days": _count().over(Window.partitionBy("job_id"))}))
    return seen.filter("_begins").select(
        "job_id", F.row_number().over(in_order).cast("bigint").alias("version"), F.col("scraped_at").alias("valid_from"),
        F.date_sub(F.lead("scraped_at").over(in_order), 1).alias("valid_to"),
        (F.coalesce(F.lead("_nth").over(in_order), F.col("_days") + 1) - F.col("_nth")).cast("bigint").alias("days_seen"),
        *VERSIONED)


def company_churn(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies that start or stop posting, per month from the second to the last of ``listings``."""
    active = (listings.filter(F.col("company_name") != "")
              .select(star.clean_company("company_name").alias("company_name"), F.trunc("scraped_at", "month").alias("month"))
              .distinct())
    first, last = listings.agg(F.trunc(F.min("scraped_at"), "month"), F.trunc(F.max("scraped_at"), "month")).first()
    in_order = Window.partitionBy("company_name").orderBy("month")
    after = F.add_months("month", 1)
    started = ~F.add_months("month", -1).eqNullSafe(F.lag("month").over(in_order)) & (F.col("month") > F.lit(first))
    stopped = ~after.eqNullSafe(F.lead("month").over(in_order)) & (after <= F.lit(last))
    changes = F.array(F.when(started, F.struct(F.col("month"), F.lit("start").alias("change"))),
                      F.when(stopped, F.struct(after.alias("month"), F.lit("stop").alias("change"))))
    changed = active.select("company_name", changes.alias("changes")).select(
        "company_name", F.explode(F.array_compact("changes")).alias("c"))
    return changed.join(companies, "company_name").select("c.month", "company_id", "company_name", "c.change")


def vacancies(enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Jobs merged into vacancies: same title and company, and periods that share days, directly or by a chain.

    A job without a title or company is a vacancy of its own.
    """
    periods = listings.groupBy(F.col("job_id").alias("_job")).agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"))
    title, company = tx.collapse_space("title"), tx.collapse_space("company_name")
    alone = ~F.coalesce((title != "") & (company != ""), F.lit(False))
    names = F.array_distinct(F.filter(F.transform(F.concat(*[c for _, c in TAG_SETS.values()]), F.lower), lambda x: x != UNKNOWN))
    jobs = enriched.join(periods, F.col("job_id").eqNullSafe(F.col("_job"))).select(
        "job_id", title.alias("title"), company.alias("company_name"), alone.alias("_alone"),
        F.when(alone, F.col("job_id")).alias("_own"), "first_seen", "last_seen", "scraped_from",
        F.posexplode_outer(names).alias("_nth", "technology"))
    # Jobs of one period first: what is left per title and company is bounded by the calendar.
    key = ["title", "company_name", "_alone", "_own"]
    spans = jobs.groupBy(*key, "first_seen", "last_seen").agg(
        F.min("job_id").alias("vacancy_id"), F.count_if(F.coalesce("_nth", F.lit(0)) == 0).alias("postings"),
        F.collect_set("scraped_from").alias("sources"), F.collect_set("technology").alias("technologies"))
    in_order = Window.partitionBy(*key).orderBy("first_seen", "last_seen")
    until = F.max("last_seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("_gap", F.coalesce(F.col("first_seen") > until, F.lit(False)).cast("int"))

    def merged(c: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)

    return (apart.withColumn("_group", F.sum("_gap").over(in_order)).groupBy(*key, "_group")
            .agg(F.min("vacancy_id").alias("vacancy_id"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.sum("postings").alias("postings"),
                 merged("sources"), merged("technologies"))
            .select("vacancy_id", "title", "company_name", "first_seen", "last_seen", "postings", "sources", "technologies"))


def sessions(days: DataFrame, key: list[str], max_gap: int = 7) -> DataFrame:
    """``key``, first_seen, last_seen and sightings of each run of sighting days.

    ``days`` (key, day, sightings) has one row per key and day.  A day more
    than ``max_gap`` days after the one before begins a new session.
    """
    in_order = Window.partitionBy(*key).orderBy("day")
    apart = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > max_gap, F.lit(False)).cast("int")
    return (days.withColumn("_apart", apart).withColumn("_session", F.sum("_apart").over(in_order))
            .groupBy(*key, "_session").agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
                                           F.sum("sightings").alias("sightings")).drop("_session"))


def posting_survival(enriched: DataFrame, listings: DataFrame, open_days: int = 7) -> DataFrame:
    """Product-limit estimate per role of how long postings stay up, those still open counted as such.

    A posting is open if it was last seen at most ``open_days`` before the
    newest sighting of all.  Columns: role_name, days, at_risk, closed and
    survival, for every duration after which a posting of the role closed.
    """
    periods = listings.groupBy(F.col("job_id").alias("_job")).agg(F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"))
    newest = listings.agg(F.max("scraped_at")).first()[0]
    closed = F.date_diff(F.lit(newest).cast("date"), "last") > open_days
    # One row per role and duration: the windows hold days, not jobs.
    durations = (enriched.select("job_id", "role_name").join(periods, F.col("job_id").eqNullSafe(F.col("_job")))
                 .groupBy("role_name", (F.date_diff("last", "first") + 1).cast("bigint").alias("days"))
                 .agg(_count().alias("jobs"), F.count_if(closed).alias("closed")))
    role = Window.partitionBy("role_name")
    return (durations.withColumn("at_risk", F.sum("jobs").over(role.orderBy(F.desc("days")))).filter("closed > 0")
            .select("role_name", "days", "at_risk", "closed",
                    F.product(1 - F.col("closed") / F.col("at_risk")).over(role.orderBy("days")).alias("survival")))


def best_periods(jobs: list[int], totals: list[int]) -> list[tuple[int, int]]:
    """The split of months into periods (from, to; inclusive) within which a share of jobs is steady.

    Each period costs twice its negative log-likelihood at its own share, and
    2 ln of all jobs; the cheapest split wins, then the one with fewer
    periods, then the one that changes earlier.
    """
    price = 2 * log(sum(totals))

    def cost(k: int, n: int) -> float:
        return price - 2 * sum(x * log(x / n) for x in (k, n - k) if x)

    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(totals) + 1):
        choices = [(best[start][0] + cost(sum(jobs[start:end]), sum(totals[start:end])), best[start][1] + 1, [*best[start][2], start])
                   for start in range(end)]
        # Sums in another order differ in their last digits.
        best.append(min(choices, key=lambda c: (round(c[0], 8), *c[1:])))
    starts = best[-1][2]
    return [(a, b - 1) for a, b in zip(starts, [*starts[1:], len(totals)])]


def demand_change_points(enriched: DataFrame) -> DataFrame:
    """Periods between which the share of jobs that name a technology shifted lastingly.

    One row per known technology and period: technology_type, technology,
    from_month, to_month, jobs, all_jobs and share.  A task sees one number
    per month of a technology.
    """
    month = F.trunc("scraped_at", "month")
    by_month = enriched.filter("scraped_at IS NOT NULL").groupBy(month.alias("month")).agg(_count().alias("n")).orderBy("month").collect()
    months: list[dt.date] = [r["month"] for r in by_month]
    totals = [r["n"] for r in by_month]

    def split(found: pd.DataFrame) -> pd.DataFrame:
        of_month = dict(zip(found["month"], found["jobs"]))
        jobs = [int(of_month.get(m, 0)) for m in months]
        rows = [(months[a], months[b], sum(jobs[a:b + 1]), sum(totals[a:b + 1])) for a, b in best_periods(jobs, totals)]
        return pd.DataFrame([(found["technology_type"].iloc[0], found["technology"].iloc[0], *r, r[2] / r[3]) for r in rows])

    return (analytics.technology_demand_by_month(enriched).filter("month IS NOT NULL").groupBy("technology_type", "technology")
            .applyInPandas(split, "technology_type string, technology string, from_month date, to_month date, "
                                  "jobs bigint, all_jobs bigint, share double"))
