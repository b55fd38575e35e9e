"""Incremental loads of landed pages into the feed store.

A load of one feed, for all symbols at once:

1. screen: a series-batch with any bad page yields nothing;
2. decode the good pages; drop candles still open when fetched;
3. keep rows above their series' current mark (all rows without a mark);
4. keep the last arrival per key, by ``(batch_id, page_no, pos)``;
5. upsert into the store, rewriting only touched years of touched series;
6. only then append a watermark row per series that gained rows: the
   greatest loaded time, never lower than before.

Rerunning a load over the same pages finds nothing above the marks and
writes nothing. A load stopped after its data write but before its marks
repeats the same upsert, which changes nothing, then writes the marks.

Parsed pages are staged once per load (body parsed into element maps), so the
body column is scanned a single time for all seven feeds.

``replay`` applies runs one after another in ``batch_id`` order, each against
the marks the previous run left. Because each step's mark is the running
maximum of the earlier steps' greatest times, all steps are computed in one
pass: a row loads iff its time is above the greatest time of every earlier
batch of its series (and the initial mark).
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..feeds import FEEDS, FeedSpec
from ..functions.timecols import epoch_ms
from ..operators import marks as mk
from ..operators.series import ARRIVAL, keep_last
from ..sources.pages import SERIES_BATCH, decode_elements, element_maps, element_times, error_text, is_good_page
from ..sources.store import FeedStore

SERIES = mk.SERIES

PARSED_COLUMNS = ["page_id", "batch_id", "symbol", "endpoint", "period", "page_no", "status", "fetched_ms",
                  "good", "error", "elements"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with its body parsed: ``good``, ``error`` and ``elements``.

    ``elements`` is the array of field maps of a good page, NULL otherwise.
    """
    good = is_good_page()
    return pages.select(
        "page_id",
        "batch_id",
        "symbol",
        "endpoint",
        "period",
        "page_no",
        "status",
        epoch_ms("fetched_at").alias("fetched_ms"),
        good.alias("good"),
        F.when(~good, error_text()).alias("error"),
        F.when(good, element_maps(F.col("body"), F.col("endpoint"))).alias("elements"),
    )


def stage_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Write parsed pages once to a new folder, partitioned by endpoint, and read them back."""
    parsed.write.mode("errorifexists").partitionBy("endpoint").parquet(path)
    return read_parsed(parsed.sparkSession, path, parsed.schema)


def read_parsed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Staged parsed pages; the schema is given, since a load without pages leaves no files to take it from."""
    return spark.read.schema(schema).parquet(path).select(*PARSED_COLUMNS)


def failed_batches(parsed: DataFrame) -> DataFrame:
    """Series-batches with at least one bad page."""
    return parsed.where(~F.col("good")).select(*SERIES_BATCH).distinct()


def candidates(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decoded rows of one feed that a load may take: good series-batches, closed candles.

    Columns: arrival order, ``endpoint``, ``time`` and the feed's stored columns.
    """
    p = parsed.where(F.col("endpoint") == spec.endpoint)
    elems = p.where("good").select(
        "page_id", "batch_id", "symbol", "endpoint", "period", "page_no", "fetched_ms",
        F.posexplode("elements").alias("pos", "fields"),
    )
    rows = decode_elements(elems, spec)
    cond = mk.series_match("r", "b", SERIES_BATCH[:3] + ["batch_id"])
    bad = failed_batches(p).alias("b")
    rows = rows.withColumn("endpoint", F.lit(spec.endpoint)).alias("r").join(bad, cond, "left_anti")
    if spec.candle:
        rows = rows.where(F.col("close_time") <= F.col("fetched_ms"))
    return rows.withColumn("time", F.col(spec.time_col))


def _wall_ms() -> int:
    return int(time.time() * 1000)


def stamp_after(state: DataFrame, now_ms: int | None) -> int:
    """A state timestamp later than every existing one, so new rows become current."""
    latest = state.agg(F.max("update_time")).first()[0]
    now = now_ms if now_ms is not None else _wall_ms()
    return now if latest is None or now > latest else latest + 1


@dataclass
class FeedLoad:
    """What a load adds to one feed, written down before the feed is touched."""

    spec: FeedSpec
    loaded: DataFrame  # the rows to store, with endpoint, time and arrival order
    marks: DataFrame | None = None  # state rows to append once the data is written

    @property
    def stats(self) -> DataFrame:
        """Per series: rows loaded and the greatest time among them."""
        return self.loaded.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("new_rows"), F.max("time").alias("loaded_max"))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write to a new folder (never replacing one) and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def plan_feed(
    store: FeedStore,
    parsed: DataFrame,
    spec: FeedSpec,
    work: str,
    now_ms: int | None = None,
    write_marks: bool = True,
    replay: bool = False,
) -> FeedLoad:
    """The rows of one feed that a load takes from parsed pages, and its new marks; see the module docstring.

    With ``replay`` every batch is applied against the marks left by the
    earlier batches instead of the marks at the start of the load.
    """
    store.recover(spec)
    state = store.state()
    marks = mk.current_marks(state)
    rows = candidates(parsed, spec)
    if replay:
        rows, step_marks = _replay_filter(rows, marks)
    else:
        rows = mk.after_mark(mk.mark_of(rows, marks))
        step_marks = None
    extra = [] if spec.periodic else ["period"]
    loaded = keep_last(rows.select(*spec.columns, *extra, "endpoint", "time", *ARRIVAL), spec.key_cols)
    # Written once: the counts, the upsert and the marks all read these files,
    # never the lazy plan, which would see the marks this load appends.
    load = FeedLoad(spec, _materialize(loaded, f"{work}/loaded/{spec.table}"))
    if write_marks and not load.loaded.isEmpty():
        stamp = stamp_after(state, now_ms)
        moved = mk.state_rows(step_marks if step_marks is not None else mk.advance(load.stats, marks), stamp)
        load.marks = _materialize(moved, f"{work}/marks/{spec.table}")
    return load


def _replay_filter(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows each replay step would load, and the mark each step leaves.

    A batch's starting mark is the greatest of the initial mark and every
    earlier batch's greatest time in the series. Returns the loadable rows and
    one ``(series, old_mark, new_mark, advanced)`` row per step that moved.
    """
    per_batch = rows.groupBy(*SERIES, "batch_id").agg(F.max("time").alias("batch_max"))
    init = marks.select(*SERIES, F.col("last_start_time").alias("init_mark"))
    pb = per_batch.alias("a").join(init.alias("i"), mk.series_match("a", "i"), "left").select(
        "a.*", "i.init_mark"
    )
    w = Window.partitionBy(*SERIES).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    pb = pb.withColumn("start_mark", F.greatest(F.col("init_mark"), F.max("batch_max").over(w)))
    cond = mk.series_match("r", "s", SERIES) + [F.col("r.batch_id") == F.col("s.batch_id")]
    rows = rows.alias("r").join(pb.alias("s"), cond, "inner").select("r.*", F.col("s.start_mark").alias("mark"))
    loadable = mk.after_mark(rows)
    steps = pb.select(
        *SERIES, F.col("start_mark").alias("old_mark"),
        F.greatest("start_mark", "batch_max").alias("new_mark"),
    ).withColumn("advanced", ~F.col("new_mark").eqNullSafe(F.col("old_mark")))
    return loadable, steps


def plan_loads(
    store: FeedStore,
    pages: DataFrame,
    work: str,
    feeds: tuple[FeedSpec, ...] = FEEDS,
    now_ms: int | None = None,
    write_marks: bool = True,
    replay: bool = False,
) -> list[FeedLoad]:
    """Parse landed pages once and write down, below ``work``, what every listed feed takes from them.

    The feeds are planned as concurrent Spark jobs.
    """
    wanted = pages.where(F.col("endpoint").isin(*[spec.endpoint for spec in feeds]))
    parsed = stage_parsed(parse_pages(wanted), f"{work}/parsed")
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        futures = [pool.submit(plan_feed, store, parsed, spec, work, now_ms, write_marks, replay) for spec in feeds]
        return [f.result() for f in futures]


def apply_loads(store: FeedStore, loads: list[FeedLoad]) -> None:
    """Store planned rows, then note the hours they touch, then append their marks.

    Marks follow in one write after every feed's data is in place, so a load
    that stops early leaves marks behind its data, never ahead of it. Applying
    the same loads again changes nothing.
    """
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = [pool.submit(store.upsert, ld.spec, ld.loaded.select(*ld.spec.columns)) for ld in loads]
        stored = [ld for ld, f in zip(loads, futures) if f.result() is not None]
    if stored:
        store.note_changes([(ld.spec, ld.loaded) for ld in stored])
    owed = [ld.marks for ld in stored if ld.marks is not None]
    if owed:
        store.append_state(reduce(DataFrame.unionByName, owed))


def ingest(
    spark: SparkSession,
    store: FeedStore,
    pages: DataFrame,
    work: str,
    feeds: tuple[FeedSpec, ...] = FEEDS,
    now_ms: int | None = None,
    write_marks: bool = True,
    replay: bool = False,
) -> list[FeedLoad]:
    """Load landed pages into every listed feed; failures stay within their series."""
    loads = plan_loads(store, pages, work, feeds, now_ms, write_marks, replay)
    apply_loads(store, loads)
    return loads


def summarize(store: FeedStore, runs: DataFrame, parsed: DataFrame, loads: list[FeedLoad]) -> DataFrame:
    """One row per series in scope after a load: status, counts, mark and error.

    Series in scope pair every symbol named by any run with the seven feeds,
    at every period of the runs naming it. ``ok`` when the series gained rows,
    else ``failed`` when any of its series-batches failed, else
    ``no_new_data``. ``error`` is the message of the failed page with the
    greatest ``(batch_id, page_no)``.
    """
    scope = mk.run_series(runs).select(*SERIES).distinct()
    stats = loads[0].stats
    for ld in loads[1:]:
        stats = stats.unionByName(ld.stats)
    fails = parsed.where(~F.col("good")).groupBy(*SERIES).agg(
        F.max_by("error", F.struct("batch_id", "page_no", "page_id")).alias("error")
    )
    totals = None
    for spec in FEEDS:
        t = store.scan(spec).groupBy(*spec.series_cols).agg(F.count(F.lit(1)).alias("total_rows"))
        t = t.withColumn("endpoint", F.lit(spec.endpoint))
        if not spec.periodic:
            t = t.withColumn("period", F.lit(None).cast("string"))
        t = t.select(*SERIES, "total_rows")
        totals = t if totals is None else totals.unionByName(t)
    marks = mk.current_marks(store.state()).select(*SERIES, "last_start_time")

    out = scope.alias("s")
    for name, df, cols in (
        ("st", stats, ["new_rows"]),
        ("fl", fails, ["error"]),
        ("tt", totals, ["total_rows"]),
        ("mk", marks, ["last_start_time"]),
    ):
        out = out.join(df.alias(name), mk.series_match("s", name), "left").select(
            "s.*", *[F.col(f"{name}.{c}") for c in cols]
        ).alias("s")
    failed = F.col("error").isNotNull()
    status = F.when(F.coalesce(F.col("new_rows"), F.lit(0)) > 0, F.lit("ok")).when(failed, F.lit("failed")).otherwise(
        F.lit("no_new_data")
    )
    return out.select(
        *SERIES,
        status.alias("status"),
        F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("last_start_time"),
        F.when(status == "failed", F.col("error")).alias("error"),
    )


def fetch_report(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run, symbol and feed: what that run's own fetch delivered, ignoring marks.

    ``skipped`` when the run has no pages for the series (e.g. after an
    unreadable response for the symbol), ``failed`` when a page is bad,
    ``no_new_data`` when no closed rows remain, else ``ok`` with the distinct
    times and the greatest one.
    """
    plan = mk.run_series(runs).select("batch_id", "symbol", "endpoint", "period")
    times = F.when(F.col("closed"), F.col("time"))
    facts = element_times(pages).groupBy(*SERIES, "batch_id").agg(
        F.bool_or(~F.col("good")).alias("failed"), F.count_distinct(times).alias("n_times"), F.max(times).alias("max_time")
    )
    j = plan.alias("p").join(facts.alias("f"), mk.series_match("p", "f", SERIES + ["batch_id"]), "left")
    status = (
        F.when(F.col("f.failed").isNull(), F.lit("skipped"))
        .when(F.col("f.failed"), F.lit("failed"))
        .when(F.coalesce(F.col("f.n_times"), F.lit(0)) == 0, F.lit("no_new_data"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return j.select(
        "p.batch_id", "p.symbol", "p.endpoint",
        status.alias("status"),
        F.when(ok, F.col("f.n_times")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, F.col("f.max_time")).alias("last_time"),
    )
