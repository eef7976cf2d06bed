"""Landed price-API responses: series detection, bar flattening, quarantine and monitoring.

A landed response is one row ``(response_id, symbol, fetched_at, status, body)``. A usable
response has a 2xx/3xx status and a JSON-object body whose first top-level key containing
``Time Series`` (in body order) holds an object; each entry of that object is one bar, keyed
by its exchange-local time. Everything here is per-row JSON work plus one de-duplicating
shuffle on the landing id, so it scales with the number of responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_json_string, may_hide_json, nan_to_null, normalise_symbol, with_computed
from tickwise.sources.tables import merge_into

# Field names of one bar inside the series object, and the stored column each fills.
BAR_FIELDS = [
    ("1. open", "OPEN"),
    ("2. high", "HIGH"),
    ("3. low", "LOW"),
    ("4. close", "CLOSE"),
    ("5. volume", "VOLUME"),
]
SERIES_MARKER = "Time Series"
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_PATTERN = r"^[+-]?\d+$"
# Service messages that a status-200 body may carry instead of data, in order of preference.
MESSAGE_KEYS = ["Note", "Information", "Error Message"]


def distinct_landings(responses: DataFrame) -> DataFrame:
    """One row per response_id. Landings that share an id are exact copies, so a hash
    distinct over the row keeps one and collapses copies map-side before the shuffle."""
    return responses.distinct()


def series_key(body: Column) -> Column:
    """First top-level key of the body, in body order, containing ``Time Series``."""
    return _series_key_of(F.json_object_keys(body))


def _series_key_of(keys: Column) -> Column:
    return F.try_element_at(F.filter(keys, lambda k: k.contains(SERIES_MARKER)), F.lit(1))


def with_series(responses: DataFrame) -> DataFrame:
    """Add ``_is_object``, ``_series_key``, ``_top`` (top-level values as text), ``_series`` (the
    series as text, NULL if it is a string), ``_fields`` (the fields of every entry, NULL unless
    all entries are objects or null) and ``_texts`` (keys of entries that are strings, where a
    string could pass as an object).

    Decoding to text drops the quotes of strings, so a body with a string that may hold an
    object is decoded once more with its types.
    """
    body = F.col("body")
    kinds = F.from_json(body, "map<string,variant>")
    parsed = with_computed(responses, _keys=F.json_object_keys(body), _top=F.from_json(body, "map<string,string>"),
                           _hiding=may_hide_json(body))
    parsed = parsed.select("*", F.col("_keys").isNotNull().alias("_is_object"), _series_key_of(F.col("_keys")).alias("_series_key"))
    series = F.element_at("_top", F.col("_series_key"))
    quoted = F.col("_hiding") & is_json_string(F.element_at(kinds, F.col("_series_key")))
    parsed = with_computed(parsed, _series=F.when(~F.coalesce(quoted, F.lit(False)), series))
    texts = F.map_keys(F.map_filter(F.from_json("_series", "map<string,variant>"), lambda _, v: is_json_string(v)))
    return with_computed(
        parsed,
        _fields=F.from_json("_series", "map<string,map<string,string>>"),
        _texts=F.coalesce(F.when(F.col("_hiding"), texts), F.array().cast("array<string>"))).drop("_keys", "_hiding")


def _ok_status() -> Column:
    return F.col("status").isNotNull() & (F.col("status") < 400)


def price_series_key(responses: DataFrame) -> DataFrame:
    """Per distinct response with a JSON-object body: the series key ingest would read."""
    parsed = responses.where(F.json_object_keys("body").isNotNull())
    return parsed.select("response_id", series_key(F.col("body")).alias("SERIES_KEY")).distinct()


def _entry_json(value: Column, is_text: Column) -> Column:
    """JSON text of an entry value. Objects and other JSON values keep their text; a bare
    string (which the map decoding unquotes) is quoted again."""
    parses = F.try_parse_json(value).isNotNull() & ~is_text
    quoted = F.regexp_extract(F.to_json(F.array(value)), r"^\[(.*)\]$", 1)
    return F.when(value.isNull(), F.lit("null")).when(parses, value).otherwise(quoted)


def series_entries(responses: DataFrame, with_value: bool = True) -> DataFrame:
    """Every entry of every usable distinct response, parsed, with a ``REASON`` for dropped ones.

    Columns: response_id, symbol, fetched_at, ENTRY_KEY, ENTRY_VALUE, TS, OPEN..VOLUME, REASON.
    ``REASON`` is NULL for kept bars and otherwise the first of 'bad_time', 'not_object',
    'null_field' or 'bad_number'. A 'nan' price keeps the bar with NULL in that column.
    Without ``with_value``, ENTRY_VALUE may be missing and bodies are read once less.
    """
    parsed = with_series(distinct_landings(responses))
    # only the status is filtered here: a body that is not an object, or has no series
    # object, has a NULL entry map and explodes to no rows, so the JSON is parsed once,
    # after the de-duplicating shuffle, instead of also in a filter pushed below it
    usable = parsed.where(_ok_status())
    # inline_outer: a plain inline makes the optimiser infer a size(...) > 0 filter on the
    # parsed entries and push that JSON parse below the shuffle
    entries = usable.select("response_id", "symbol", "fetched_at", F.inline_outer(_parsed_entries(with_value)))
    return _judged_entries(entries.where(F.col("key").isNotNull())).select(
        "response_id", "symbol", "fetched_at", F.col("key").alias("ENTRY_KEY"),
        _entry_json(F.col("value"), F.col("is_text")).alias("ENTRY_VALUE"),
        "TS", *[name for _, name in BAR_FIELDS], "REASON")


def _parsed_entries(with_value: bool) -> Column:
    """The entries of a series, with their fields in ``bar`` and, if wanted, their text in
    ``value``; NULL if the series is not an object. Needs the columns of ``with_series``.

    Starting a parser for every entry costs far more than the parsing, so only a series with
    an entry that is not an object has its entries parsed one by one.
    """
    def entry(key: Column, value: Column, is_text: Column, bar: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("value"), is_text.alias("is_text"), bar.alias("bar"))

    def parsed(e: Column) -> Column:
        is_text = F.array_contains("_texts", e["key"])
        return entry(e["key"], e["value"], is_text, F.when(~is_text, F.from_json(e["value"], "map<string,string>")))

    values = F.map_entries(F.from_json("_series", "map<string,string>"))
    if with_value:
        whole = F.zip_with(values, F.map_values("_fields"), lambda e, bar: entry(e["key"], e["value"], F.lit(False), bar))
    else:
        no_value = F.lit(None).cast("string")
        whole = F.transform(F.map_entries("_fields"), lambda e: entry(e["key"], no_value, F.lit(False), e["value"]))
    return F.when(F.col("_fields").isNotNull(), whole).otherwise(F.transform(values, parsed))


def _judged_entries(entries: DataFrame) -> DataFrame:
    """Add the typed bar and the REASON of each parsed entry, given as ``key`` and ``bar``."""
    bar = F.col("bar")
    fields = {f"_{name}": F.element_at(bar, field) for field, name in BAR_FIELDS}
    given = {f"_has_{name}": F.map_contains_key(bar, field) for field, name in BAR_FIELDS}
    ts = F.when(F.col("key").rlike(BAR_TIME_PATTERN), F.col("key").try_cast("timestamp_ntz"))
    read = entries.withColumns({**fields, **given, "_ts": ts})
    null_field = F.lit(False)
    bad_number = F.lit(False)
    values = {}
    for _, name in BAR_FIELDS:
        present, raw = F.col(f"_has_{name}"), F.col(f"_{name}")
        null_field = null_field | (present & raw.isNull())
        if name == "VOLUME":
            ok = raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull()
            value = F.when(~present, F.lit(0).cast("bigint")).otherwise(raw.try_cast("bigint"))
        else:
            ok = raw.rlike(DECIMAL_PATTERN) | (F.lower(raw) == "nan")
            value = F.when(~present, F.lit(0.0)).otherwise(nan_to_null(raw.try_cast("double")))
        bad_number = bad_number | (present & raw.isNotNull() & ~ok)
        values[name] = value

    reason = (F.when(F.col("_ts").isNull(), "bad_time")
              .when(bar.isNull(), "not_object")
              .when(null_field, "null_field")
              .when(bad_number, "bad_number"))
    return with_computed(read, TS=F.col("_ts"), **values, REASON=reason)


def price_bars_flattened(responses: DataFrame) -> DataFrame:
    """All typed bars of every usable response, tagged with the response, watchlist ignored."""
    return (series_entries(responses, with_value=False).where(F.col("REASON").isNull())
            .select("response_id", F.col("symbol").alias("SYMBOL"), "TS",
                    "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"))


def price_bars_rejected(responses: DataFrame) -> DataFrame:
    """Quarantine list: entries dropped from otherwise usable responses, with the reason."""
    return (series_entries(responses).where(F.col("REASON").isNotNull())
            .select("response_id", "symbol", "ENTRY_KEY", "ENTRY_VALUE", "REASON"))


def response_reasons(responses: DataFrame) -> DataFrame:
    """Per distinct response: landings, bars given, and the rejection reason if it gives none.

    Columns: response_id, symbol, fetched_at, status, LANDINGS, BARS, REASON, MESSAGE.
    """
    # bodies are dealt out before they are parsed: a file of many may be read by a single task
    landings = responses.groupBy(*responses.columns).agg(F.count(F.lit(1)).alias("_landings"))
    parsed = with_computed(with_series(landings), _entries=F.when(_ok_status() & F.col("_is_object"), _parsed_entries(with_value=False)))
    ok_bars = F.size(F.filter("_entries", lambda e: _entry_is_good(e["key"], e["bar"]))).cast("bigint")
    # only a string is a message; bodies with bars have none of these keys and aren't decoded again
    kinds = F.from_json(F.col("body"), "map<string,variant>")
    message = F.coalesce(*[F.when(F.element_at("_top", k).isNotNull() & is_json_string(F.element_at(kinds, F.lit(k))), F.element_at("_top", k))
                           for k in MESSAGE_KEYS])
    reason = (F.when(F.col("status").isNull(), "no_response")
              .when(F.col("status") >= 400, "http_error")
              .when(F.col("body").isNull() | ~F.col("_is_object"), "not_json")
              .when(F.col("_series_key").isNull(), "no_series")
              .when(F.col("_entries").isNull(), "series_not_object")
              .when(F.size("_entries") == 0, "empty_series")
              .when(F.col("_bars") == 0, "all_bars_bad"))
    return (with_computed(parsed, _bars=F.when(F.col("_entries").isNotNull(), ok_bars).otherwise(0))
            .select("response_id", "symbol", "fetched_at", "status", F.col("_bars").alias("BARS"),
                    reason.alias("REASON"), F.when(F.col("_is_object"), message).alias("MESSAGE"), "_landings")
            .groupBy("response_id", "symbol", "fetched_at", "status", "BARS", "REASON", "MESSAGE")
            .agg(F.sum("_landings").alias("LANDINGS")))


def _entry_is_good(key: Column, bar: Column) -> Column:
    """Whether one parsed series entry yields a bar; the same rules as ``series_entries``."""
    ok = key.rlike(BAR_TIME_PATTERN) & key.try_cast("timestamp_ntz").isNotNull() & bar.isNotNull()
    for field, name in BAR_FIELDS:
        raw = F.element_at(bar, field)
        present = F.map_contains_key(bar, field)
        if name == "VOLUME":
            good = raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull()
        else:
            good = raw.rlike(DECIMAL_PATTERN) | (F.lower(raw) == "nan")
        ok = ok & (~present | (raw.isNotNull() & good))
    return F.coalesce(ok, F.lit(False))


def price_responses_rejected(responses: DataFrame) -> DataFrame:
    """Quarantine list of distinct responses that yield no bar, with reason and message."""
    return (response_reasons(responses).where(F.col("REASON").isNotNull())
            .select("response_id", "symbol", "fetched_at", "status", "REASON", "MESSAGE"))


def price_response_outcomes(responses: DataFrame) -> DataFrame:
    """Monitoring summary: responses, landings, bars and symbols per outcome."""
    r = response_reasons(responses).withColumn("OUTCOME", F.coalesce("REASON", F.lit("ok")))
    return r.groupBy("OUTCOME").agg(
        F.count(F.lit(1)).alias("RESPONSES"),
        F.sum("LANDINGS").cast("bigint").alias("LANDINGS"),
        F.sum(F.when(F.col("OUTCOME") == "ok", F.col("BARS")).otherwise(0)).cast("bigint").alias("BARS"),
        F.countDistinct("symbol").alias("SYMBOLS"))


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """One row per normalised watchlist symbol with its ingest flag, entry count and company.

    COMPANY comes from the earliest-added row with a company, the smallest text on ties.
    """
    w = watchlist.withColumn("SYMBOL", normalise_symbol("symbol"))
    first_company = F.min(F.when(F.col("company").isNotNull(), F.struct("added_at", "company")))
    return w.groupBy("SYMBOL").agg(
        F.bool_or("active").alias("ACTIVE"),
        F.count(F.lit(1)).alias("ENTRIES"),
        first_company["company"].alias("COMPANY"))


def watchlist_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct landed responses whose normalised symbol is active on the watchlist."""
    active = active_symbols(watchlist).where("ACTIVE").select(F.col("SYMBOL").alias("_sym"))
    keyed = distinct_landings(responses).withColumn("_sym", normalise_symbol("symbol"))
    return keyed.join(active, "_sym", "left_semi").drop("_sym")


def ingest_bars(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Typed bars of usable responses for active watchlist symbols, in stored-table shape."""
    bars = price_bars_flattened(watchlist_responses(responses, watchlist))
    return bars.select("SYMBOL", "TS", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME")


def merge_bars(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert bars keyed by (SYMBOL, TS): the bar from the latest fetch wins, ties going to the
    larger response id. Both inputs carry FETCHED_AT and RESPONSE_ID, so the merge is a
    commutative, idempotent "max by version" and any batch order gives the same table."""
    cols = ["SYMBOL", "TS", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "FETCHED_AT", "RESPONSE_ID"]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    version = F.struct("FETCHED_AT", "RESPONSE_ID")
    best = F.max_by(F.struct(*cols[2:]), version)
    return both.groupBy("SYMBOL", "TS").agg(best.alias("_b")).select("SYMBOL", "TS", "_b.*")


def merge_bars_into(responses: DataFrame, path: str) -> None:
    """Upsert the bars of landed responses into the current-bars table at ``path``, by days."""
    merge_versions_into(bars_with_version(responses), path)


def merge_versions_into(versions: DataFrame, path: str) -> list[int]:
    """Upsert rows of ``bars_with_version``; returns the days replaced, counted from 1970."""
    return merge_into(versions, path, F.unix_date(F.to_date("TS")), merge_bars)


def bars_with_version(responses: DataFrame) -> DataFrame:
    """Flattened bars carrying the fetch time and id of their response, for merging."""
    return (series_entries(responses, with_value=False).where(F.col("REASON").isNull())
            .select(F.col("symbol").alias("SYMBOL"), "TS", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME",
                    F.col("fetched_at").alias("FETCHED_AT"), F.col("response_id").alias("RESPONSE_ID")))


def compare_loads(landed: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """One row per (SYMBOL, TS) that landed or is stored, with its KIND and landed VERSIONS.

    A landed bar is 'matched' if all its landed value tuples are stored, 'missing' if the bar is
    not stored at all, and 'different' otherwise; a bar that only the table has is
    'stored_only'. NULL and NaN are the same value, and repeats make no difference.
    """
    values = [c for _, c in BAR_FIELDS]
    plain = [nan_to_null(c).alias(c) if c != "VOLUME" else F.col(c) for c in values]
    rows = landed.select("SYMBOL", "TS", *plain, F.lit(True).alias("_landed")).unionByName(
        stored_bars.select("SYMBOL", "TS", *plain, F.lit(False).alias("_landed")))
    versions = rows.groupBy("SYMBOL", "TS", *values).agg(F.max("_landed").alias("_landed"), F.max(~F.col("_landed")).alias("_stored"))
    kind = (F.when(~F.col("_any_landed"), "stored_only").when(~F.col("_any_stored"), "missing")
            .when(F.col("_unmatched") > 0, "different").otherwise("matched"))
    return (versions.groupBy("SYMBOL", "TS").agg(
        F.max("_landed").alias("_any_landed"), F.max("_stored").alias("_any_stored"),
        F.count(F.when(F.col("_landed") & ~F.col("_stored"), 1)).alias("_unmatched"),
        F.collect_list(F.when(F.col("_landed"), F.struct(*values))).alias("VERSIONS"))
        .select("SYMBOL", "TS", kind.alias("KIND"), "VERSIONS"))


def load_report(compared: DataFrame) -> DataFrame:
    """Landed bars per (SYMBOL, DAY) by what became of them, and bars that only the table has."""
    count = lambda *kinds: F.count(F.when(F.col("KIND").isin(*kinds), 1))
    return compared.groupBy("SYMBOL", F.to_date("TS").alias("DAY")).agg(
        count("matched", "missing", "different").alias("LANDED"), count("matched").alias("MATCHED"), count("missing").alias("MISSING"),
        count("different").alias("DIFFERENT"), count("stored_only").alias("STORED_ONLY"))
