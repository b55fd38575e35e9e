"""Decode saved API responses into typed feed rows, and screen failed fetches.

A landed page is one HTTP response: ``(page_id, batch_id, symbol, endpoint,
period, page_no, status, fetched_at, body)``. A good page has status 200 and a
body that is a JSON array. Candle bodies are arrays of positional arrays;
every other feed sends arrays of objects.

All feeds decode through one shape: each array element becomes a
``map<string,string>`` keyed by object key, or by position (``'0'``..``'11'``)
for candles. That lets a job parse the body column once for every endpoint,
then pick typed columns per feed with plain map lookups.

Copies of a page share its ``page_id``. Decoded rows keep ``(page_id, pos)``,
and arrival order is ``(batch_id, page_no, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import CANDLE_FEEDS, FEEDS, FeedSpec
from ..functions.numbers import is_decimal_text, is_integer_text
from ..functions.timecols import epoch_ms

SERIES_BATCH = ["symbol", "endpoint", "period", "batch_id"]
CANDLE_ENDPOINTS = tuple(f.endpoint for f in CANDLE_FEEDS)

# Text reported for a bad page whose body is not JSON, or is JSON without msg.
INVALID_BODY = "invalid body"
NO_MESSAGE = "no message"


def is_json_array(body: Column | str = "body") -> Column:
    """True when the whole body is one JSON array (cut-off, empty and HTML bodies are not).

    Set in brackets, the body must be a single element, which text after the
    array prevents.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return F.coalesce(F.json_array_length(b).isNotNull() & alone, F.lit(False))


def is_good_page() -> Column:
    """Status 200 and a JSON-array body."""
    return F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_array("body")


def error_text() -> Column:
    """Error of a page: its JSON ``msg``, ``'no message'`` for JSON without one, ``'invalid body'`` otherwise."""
    is_json = F.get_json_object("body", "$").isNotNull()
    return F.when(~F.coalesce(is_json, F.lit(False)), F.lit(INVALID_BODY)).otherwise(
        F.coalesce(F.get_json_object("body", "$.msg"), F.lit(NO_MESSAGE))
    )


def page_facts(pages: DataFrame) -> DataFrame:
    """Narrow per-page facts without the body: whether it is good, and its error text."""
    return pages.select(
        "page_id",
        "batch_id",
        "symbol",
        "endpoint",
        "period",
        "page_no",
        "status",
        is_good_page().alias("good"),
        F.when(~is_good_page(), error_text()).alias("error"),
    )


def element_maps(body: Column, endpoint: Column) -> Column:
    """Array of ``map<string,string>``, one per element, or NULL when the body is no array.

    An element of another kind than the feed's gives a NULL map; the others on
    its page are kept.
    """
    elements = F.from_json(body, "array<string>")
    arrays = F.coalesce(
        F.from_json(body, "array<array<string>>"), F.transform(elements, lambda e: F.from_json(e, "array<string>"))
    )
    positional = F.transform(arrays, lambda a: F.map_from_arrays(F.transform(a, lambda _, i: i.cast("string")), a))
    keyed = F.coalesce(
        F.from_json(body, "array<map<string,string>>"), F.transform(elements, lambda e: F.from_json(e, "map<string,string>"))
    )
    return F.when(endpoint.isin(*CANDLE_ENDPOINTS), positional).otherwise(keyed)


def page_elements(pages: DataFrame, good_only: bool = True) -> DataFrame:
    """One row per element of every JSON-array page, with its position and field map.

    Columns: page metadata, ``fetched_ms`` (epoch ms of ``fetched_at``), ``pos``
    (0-based element index) and ``fields``. Pages with a non-200 status are
    skipped unless ``good_only`` is False.
    """
    src = pages.where(is_good_page()) if good_only else pages.where(is_json_array("body"))
    return src.select(
        "page_id",
        "batch_id",
        "symbol",
        "endpoint",
        "period",
        "page_no",
        epoch_ms("fetched_at").alias("fetched_ms"),
        F.posexplode(element_maps(F.col("body"), F.col("endpoint"))).alias("pos", "fields"),
    )


def typed_fields(spec: FeedSpec) -> list[Column]:
    """Typed columns of a feed from an element's field map; bad or missing text gives NULL."""
    cols = []
    for name, key, typ in spec.fields:
        text = F.col("fields").getItem(key)
        number = is_decimal_text(text) if typ == "double" else text != ""
        value = F.when(number, text.try_cast(typ)).cast(typ)
        cols.append(value.alias(name))
    return cols


def decode_elements(elements: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows of one feed from :func:`page_elements` output."""
    period = F.col("period") if spec.periodic else F.lit(None).cast("string").alias("period")
    return elements.where(F.col("endpoint") == spec.endpoint).select(
        "page_id",
        "batch_id",
        "page_no",
        "pos",
        "symbol",
        period.alias("period"),
        *typed_fields(spec),
        "fetched_ms",
    )


def element_times(pages: DataFrame) -> DataFrame:
    """Time and close time of every element of every feed, in one pass over the pages.

    Columns: ``page_id, pos``, the series-batch (funding has no period),
    ``good``, ``time``, and ``closed``, which is false for candles that were
    still open when fetched or have no close time. Bad and empty pages have one
    row without a ``pos``. Jobs that only need times read the bodies once this
    way instead of once per feed.
    """
    feed_key, periodic, candle = F.lit(None).cast("string"), F.lit(True), F.col("endpoint").isin(*CANDLE_ENDPOINTS)
    for spec in FEEDS:
        mine = F.col("endpoint") == spec.endpoint
        wire = {name: key for name, key, _ in spec.fields}[spec.time_col]
        feed_key = F.when(mine, F.lit(wire)).otherwise(feed_key)
        periodic = F.when(mine, F.lit(spec.periodic)).otherwise(periodic)
    elements = F.when(is_good_page(), element_maps(F.col("body"), F.col("endpoint")))
    # What holds for a page is worked out before its elements become rows: in
    # the same select, Spark would read the whole body again for every element.
    page = ["page_id", *SERIES_BATCH, "fetched_ms", "good", "key", "candle"]
    parsed = pages.where(F.col("endpoint").isin(*[spec.endpoint for spec in FEEDS])).select(
        "page_id", "batch_id", "symbol", "endpoint", F.when(periodic, F.col("period")).alias("period"),
        epoch_ms("fetched_at").alias("fetched_ms"), is_good_page().alias("good"), feed_key.alias("key"), candle.alias("candle"),
        elements.alias("elements"),
    )
    rows = parsed.select(*page, F.posexplode_outer("elements").alias("pos", "fields"))
    time = F.try_element_at("fields", F.col("key")).try_cast("bigint")
    close = F.try_element_at("fields", F.lit("6")).try_cast("bigint")
    closed = ~F.col("candle") | F.coalesce(close <= F.col("fetched_ms"), F.lit(False))
    return rows.select("page_id", "pos", *SERIES_BATCH, "good", time.alias("time"), closed.alias("closed"))


def decode_feed(pages: DataFrame, spec: FeedSpec, distinct_pages: bool = True) -> DataFrame:
    """Decode one feed's good pages into typed rows keyed by ``(page_id, pos)``.

    Every element is kept, open candles and repeats across pages included.
    With ``distinct_pages`` a repeated ``page_id`` contributes its rows once.
    """
    rows = decode_elements(page_elements(pages.where(F.col("endpoint") == spec.endpoint)), spec)
    if distinct_pages:
        rows = rows.dropDuplicates(["page_id", "pos"])
    return rows


def decoded_columns(spec: FeedSpec) -> list[str]:
    """Column order of :func:`decode_feed` output without the fetch time."""
    return ["page_id", "batch_id", "page_no", "pos", "symbol", "period", *spec.data_cols]


def screen_pages(pages: DataFrame) -> DataFrame:
    """One row per series-batch: its distinct pages, whether it failed, and the first bad page.

    ``bad_page_no`` is the smallest bad ``page_no``; ``status`` and ``error``
    describe that page. All three are NULL for series-batches that did not fail.
    """
    facts = page_facts(pages)
    bad_order = F.when(~F.col("good"), F.struct("page_no", "page_id"))
    first_bad = F.min_by(F.struct("page_no", "status", "error"), bad_order)
    agg = facts.groupBy(*SERIES_BATCH).agg(
        F.count_distinct("page_id").alias("pages"),
        F.bool_or(~F.col("good")).alias("failed"),
        first_bad.alias("bad"),
    )
    return agg.select(
        *SERIES_BATCH[:3],
        "batch_id",
        "pages",
        "failed",
        F.col("bad.page_no").alias("bad_page_no"),
        F.col("bad.status").alias("status"),
        F.col("bad.error").alias("error"),
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Every page that must not be loaded, once per ``page_id``, with the reason.

    ``http_error``: status is not 200. ``invalid_body``: status 200 but the body
    is not a JSON array. ``voided``: the page is good but another page of its
    series-batch is bad. Good pages of good series-batches are absent.
    """
    facts = page_facts(pages).dropDuplicates(["page_id"])
    failed = facts.where(~F.col("good")).select(*SERIES_BATCH).distinct()
    reason = (
        F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), F.lit("http_error"))
        .when(~F.col("good"), F.lit("invalid_body"))
        .otherwise(F.lit("voided"))
    )
    cond = [F.col(f"f.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SERIES_BATCH]
    return (
        facts.alias("f")
        .join(failed.alias("b"), cond, "left_semi")
        .select("page_id", "batch_id", "symbol", "endpoint", "period", "page_no", "status", reason.alias("reason"))
    )


def good_rows(rows: DataFrame, pages: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decoded rows of one feed whose series-batch has no bad page."""
    failed = pages.where((F.col("endpoint") == spec.endpoint) & ~is_good_page()).select(*SERIES_BATCH).distinct()
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SERIES_BATCH if c != "endpoint"]
    return rows.alias("r").join(failed.alias("b"), cond, "left_anti").select("r.*")


def infer_field_types(pages: DataFrame) -> DataFrame:
    """Per series-batch and wire field, the type all its values would coerce to.

    A column becomes numeric only when every value parses, otherwise it stays
    text: ``bigint`` when every counted value is a 64-bit integer, ``double``
    when every one is a decimal number, ``string`` otherwise or when none is
    counted. Empty strings and missing keys do not count. Fields are object
    keys, or array positions as text for candles.
    """
    # Copies of a page are dropped once, on the projected pages: cheaper than a
    # distinct count over every exploded field, and the aggregation below then
    # combines map-side down to one row per series-batch and field.
    keep = ["page_id", *SERIES_BATCH, "page_no", "status", "fetched_at", "body"]
    elems = page_elements(pages.select(*keep).dropDuplicates(["page_id"]))
    kv = elems.select(*SERIES_BATCH, F.explode("fields").alias("field", "value"))
    counted = F.col("value").isNotNull() & (F.col("value") != "")
    agg = kv.groupBy(*SERIES_BATCH, "field").agg(
        F.count(F.when(counted, 1)).alias("values"),
        F.bool_and(F.when(counted, is_integer_text("value"))).alias("all_int"),
        F.bool_and(F.when(counted, is_decimal_text("value"))).alias("all_num"),
    )
    inferred = (
        F.when(F.col("values") == 0, F.lit("string"))
        .when(F.col("all_int"), F.lit("bigint"))
        .when(F.col("all_num"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select(*SERIES_BATCH[:3], "batch_id", "field", inferred.alias("inferred"), "values")
