"""Reports on fetches: failures that a later run made up for, and pages missing from their middle or end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import DERIVATIVE_FEEDS, DERIVATIVES_RETENTION_MS, FEEDS
from ..functions.timecols import elapsed_ms
from ..operators.fill import FILL_BUCKET_MS, forward_fill
from ..operators.joins import mask_null_keys, unmask_null_keys
from ..sources.pages import SERIES_BATCH, element_maps, is_good_page

SERIES = SERIES_BATCH[:3]


def is_passing_failure():
    """Whether a page failed for a reason that passes: too many requests, or the server's own trouble."""
    return F.col("status").isin(418, 429) | F.col("status").between(500, 599)


def retry_report(pages: DataFrame) -> DataFrame:
    """Per series-batch with passing failures: how many, the latest one, and the next good fetch of the series.

    A failed fetch leaves the mark alone, so the next good fetch asks for the
    same window again. Derivatives are only recovered within the time that
    upstream keeps them. The next good fetch is found in one pass over the
    fetches of a series from the latest to the earliest.
    """
    passing = is_passing_failure()
    latest = F.max(F.when(passing, F.struct(F.col("fetched_at").alias("at"), "page_id", "status"))).alias("last")
    fetches = pages.groupBy(*SERIES_BATCH).agg(
        F.count_distinct(F.when(passing, F.col("page_id"))).alias("failures"), latest,
        F.bool_and(is_good_page()).alias("good"), F.min("fetched_at").alias("first_at"),
    )
    # failures come before good fetches of the same moment, and of those the smallest batch_id last
    good = F.when(F.col("good"), F.struct("batch_id", "first_at"))
    at = F.when(F.col("good"), F.col("first_at")).otherwise(F.col("last.at"))
    events = mask_null_keys(fetches.where("good or failures > 0"), SERIES).select(
        "*", good.alias("fetch"), (-F.unix_micros(at)).alias("back"), (-F.col("batch_id")).alias("last_first")
    )
    found = forward_fill(events, "fetch", "next", "back", partition=SERIES, tiebreak=["good", "last_first"], bucket_ms=1000 * FILL_BUCKET_MS)
    kept_ms = F.when(F.col("endpoint").isin(*[s.endpoint for s in DERIVATIVE_FEEDS]), F.lit(DERIVATIVES_RETENTION_MS))
    late = F.unix_micros("next.first_at") - F.unix_micros("last.at") > 1000 * kept_ms
    recovered = F.col("next").isNotNull() & ~F.coalesce(late, F.lit(False))
    return unmask_null_keys(found.where("failures > 0"), SERIES).select(
        "batch_id", *SERIES, "failures", F.col("last.status").alias("status"), F.col("last.at").alias("failed_at"),
        recovered.alias("recovered"), F.when(recovered, F.col("next.batch_id")).alias("recovered_by"),
        F.when(recovered, elapsed_ms("next.first_at", "last.at")).alias("recovery_ms"),
    )


def chain_audit(pages: DataFrame) -> DataFrame:
    """Per paged fetch without a bad page: how many pages are missing, and the span of time lost with them.

    Pages are numbered from 0 and each but the last is full, so a number
    without a page, or a full page without a successor, means lost rows. Loads
    do not notice, and their mark moves past the hole.
    """
    paged = [s for s in FEEDS if not s.is_derivative]
    limit, key = F.lit(None).cast("int"), F.lit(None).cast("string")
    for s in paged:
        mine = F.col("endpoint") == s.endpoint
        limit, key = F.when(mine, s.page_limit).otherwise(limit), F.when(mine, s.fields[0][1]).otherwise(key)
    times = F.transform(element_maps(F.col("body"), F.col("endpoint")), lambda e: F.try_element_at(e, F.col("key")).try_cast("bigint"))
    facts = pages.where(F.col("endpoint").isin(*[s.endpoint for s in paged])).withColumn("key", key).select(
        *SERIES_BATCH, "page_id", "page_no", is_good_page().alias("good"), F.when(is_good_page(), times).alias("times"), limit.alias("page_limit")
    )
    page = F.struct("page_no", (F.size("times") >= F.col("page_limit")).alias("full"), F.array_min("times").alias("low"), F.array_max("times").alias("high"))
    fetches = facts.groupBy(*SERIES_BATCH).agg(
        F.count_distinct("page_id").alias("pages"), F.bool_and("good").alias("good"), F.array_sort(F.collect_set(page)).alias("chain")
    ).where("good")
    last = F.array_max(F.col("chain.page_no"))
    expected = F.sequence(F.lit(0), last + F.exists("chain", lambda p: p["full"] & (p["page_no"] == last)).cast("int"))
    missing = fetches.withColumn("missing", F.array_except(expected, F.col("chain.page_no")))
    before = F.filter("chain", lambda p: p["page_no"] < F.array_min("missing"))
    after = F.filter("chain", lambda p: p["page_no"] > F.array_max("missing"))
    return missing.select(
        "batch_id", *SERIES, "pages", F.size("missing").cast("bigint").alias("missing_pages"), (F.size("missing") == 0).alias("complete"),
        (F.array_max(F.transform(before, lambda p: p["high"])) + 1).alias("lost_from"),
        (F.array_min(F.transform(after, lambda p: p["low"])) - 1).alias("lost_to"),
    )
