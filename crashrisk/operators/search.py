"""Searching crash records by locality, driver age, vehicle, weather and road.

Two matching rules are offered:

* the default rule (``search_crashes``): every active criterion is a
  case-sensitive substring match in which '%' and '_' are wildcards and a
  backslash is an ordinary character;
* the corrected rule (``search_exact_match``): whole values, any case,
  surrounding spaces ignored, no wildcards.

A search returns each distinct combination of the 17 search-projection
columns among matching records. Filtering happens before any shuffle, so the
criteria reach the Parquet scan as pushed filters, and only matching rows are
de-duplicated. Filtering raw rows and then taking distinct projections gives
exactly the distinct projections of the matching distinct records, because a
projection of a de-duplicated set, de-duplicated again, equals the
de-duplicated projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.functions.text import clean_vehicle_entry, fold_case, vehicle_entries
from crashrisk.ml.dictionary import look_up
from crashrisk.ml.features import stacked_features
from crashrisk.operators.prepare import distinct_records, drop_unused_columns, row_digest
from crashrisk.schema import CRITERION_COLUMNS, SEARCH_COLUMNS
from crashrisk.workspace import materialize


# --- the default substring rule -------------------------------------------------


def like_contains_pattern(text: str) -> str:
    """A LIKE pattern matching any value that contains ``text``.

    '%' and '_' in the text stay wildcards; a backslash is made literal.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def like_contains_pattern_col(text: Column) -> Column:
    """``like_contains_pattern`` for a column of criterion texts."""
    return F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def substring_match(column: Column, text: str) -> Column:
    """True when the column, read as text, contains ``text``; null never matches."""
    return column.cast("string").like(like_contains_pattern(text))


def substring_filter(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` by the default rule; rows kept as they are."""
    return df.filter(substring_match(F.col(column), text))


def _active(criteria: dict) -> dict:
    out = {}
    for name, value in criteria.items():
        if name not in CRITERION_COLUMNS:
            raise ValueError(f"unknown search criterion {name!r}")
        if value is None:
            continue
        if name == "age":
            if int(value) <= 0:
                continue
            value = int(value)
        out[name] = value
    return out


def criteria_predicate(locality=None, age=None, vehicle=None, weather=None, road=None) -> Column:
    """The conjunction of the default rule's active criteria (True when none is active)."""
    active = _active(dict(locality=locality, age=age, vehicle=vehicle, weather=weather, road=road))
    conds = [substring_match(F.col(CRITERION_COLUMNS[k]), str(v)) for k, v in active.items()]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def search_records(persons: DataFrame, predicate: Column) -> DataFrame:
    """Distinct records that satisfy a predicate."""
    return distinct_records(persons.filter(predicate))


def search_projection(matching_rows: DataFrame) -> DataFrame:
    """Distinct 17-column search projections of matching rows."""
    return matching_rows.select(*SEARCH_COLUMNS).distinct()


def search_crashes(persons: DataFrame, locality=None, age=None, vehicle=None, weather=None, road=None) -> DataFrame:
    """Distinct search projections of records matching the default rule."""
    pred = criteria_predicate(locality, age, vehicle, weather, road)
    return search_projection(drop_unused_columns(persons).filter(pred))


def preview_matches(search_result: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a search result in a repeatable order, ranked from 1.

    Rows are ordered by the 17 columns in their listed order, ascending with
    nulls first (text by code point). A top-n sort keeps only n rows per task.
    """
    order = [F.col(c).asc_nulls_first() for c in SEARCH_COLUMNS]
    top = search_result.orderBy(*order).limit(n)
    # n is a small constant, so numbering the n kept rows in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SEARCH_COLUMNS)


# --- the corrected exact rule ------------------------------------------------------


def _exact_text(column: Column, text: str) -> Column:
    crit = text.strip(" ")
    if crit == "":
        return F.lit(False)
    return fold_case(F.trim(column)) == fold_case(F.lit(crit))


def exact_predicate(locality=None, age=None, vehicle=None, weather=None, road=None) -> Column:
    """The corrected rule: whole values, any case, no wildcards; empty matches nothing."""
    active = _active(dict(locality=locality, age=age, vehicle=vehicle, weather=weather, road=road))
    conds = []
    for k, v in active.items():
        col = F.col(CRITERION_COLUMNS[k])
        if k == "age":
            conds.append(col == F.lit(v))
        elif k == "vehicle":
            crit = str(v).strip(" ")
            if crit == "":
                conds.append(F.lit(False))
            else:
                key = fold_case(F.lit(crit))
                conds.append(F.coalesce(F.exists(vehicle_entries(col), lambda e: fold_case(clean_vehicle_entry(e)) == key), F.lit(False)))
        else:
            conds.append(F.coalesce(_exact_text(col, str(v)), F.lit(False)))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def search_exact_match(persons: DataFrame, locality=None, age=None, vehicle=None, weather=None, road=None) -> DataFrame:
    """Distinct search projections of records matching the corrected rule."""
    pred = exact_predicate(locality, age, vehicle, weather, road)
    return search_projection(drop_unused_columns(persons).filter(pred))


# --- many stored searches at once -----------------------------------------------------

_REQUEST_TO_CRITERION = {
    "LOCALITY": "LCLTY_NAME",
    "VEHICLE": "VEHC_CONFIG_CL",
    "AGE": "DRIVER_AGE",
    "ROAD": "ROAD_SURF_COND_DESCR",
    "WEATHER": "WEATH_COND_DESCR",
}
_SHARED_CRITERIA = ["LCLTY_NAME", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR"]
_GRAM = 3


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with inactive criteria as null and a key shared by equal criteria.

    AGE counts only above 0 and is compared as decimal text.
    """
    age = F.when(F.col("AGE") > 0, F.col("AGE").cast("string"))
    cols = {
        "LOCALITY": F.col("LOCALITY"),
        "VEHICLE": F.col("VEHICLE"),
        "AGE": age,
        "ROAD": F.col("ROAD"),
        "WEATHER": F.col("WEATHER"),
    }
    crit = F.struct(*[v.alias(k) for k, v in cols.items()])
    return requests.select("SEARCH_ID", *[v.alias(k) for k, v in cols.items()], F.to_json(crit).alias("q_key"))


def _criterion_gram(crit: Column) -> Column:
    """The index key of a criterion: a prefix of its longest literal stretch.

    Any value the criterion matches contains that stretch, hence its prefix of
    up to three characters. A criterion with no literal text gets the empty key.
    """
    pieces = F.split(crit, "[%_]")
    longest = F.element_at(F.array_sort(pieces, lambda a, b: F.length(b) - F.length(a)), 1)
    k = F.least(F.length(longest), F.lit(_GRAM))
    return F.struct(k.alias("k"), F.substring(longest, 1, _GRAM).alias("g"))


def _gram_at(value: Column, k: int):
    """A one-argument lambda (position -> k-gram) for ``transform``."""
    return lambda i: F.struct(F.lit(k).alias("k"), F.substring(value, i, F.lit(k)).alias("g"))


def _value_grams(value: Column) -> Column:
    """Every substring of length 1 to 3 of a value, plus the empty key."""
    n = F.length(value)
    arrays = [F.array(F.struct(F.lit(0).alias("k"), F.lit("").alias("g")))]
    for k in range(1, _GRAM + 1):
        arrays.append(
            F.when(
                n >= k,
                F.transform(F.sequence(F.lit(1), n - k + 1), _gram_at(value, k)),
            ).otherwise(F.array().cast("array<struct<k:int,g:string>>"))
        )
    return F.array_distinct(F.flatten(F.array(*arrays)))


def substring_match_pairs(criteria: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (crit, value) where ``value`` contains ``crit`` by the default rule.

    A q-gram index join instead of comparing every criterion with every value:
    values are indexed by their substrings of up to three characters, each
    criterion looks up the prefix of its longest literal stretch, and only
    those candidates are checked with LIKE. Both inputs are distinct texts.
    """
    ck = criteria.select("crit", _criterion_gram(F.col("crit")).alias("key"))
    vk = values.select("value", F.explode(_value_grams(F.col("value"))).alias("key"))
    cand = ck.join(vk, "key")
    return cand.filter(F.like(F.col("value"), like_contains_pattern_col(F.col("crit")))).select("crit", "value")


def totals_by_kinds(records: DataFrame, kinds: list[str]) -> DataFrame:
    """Records (``n``) and search projections (``projections``) of every combination of ``kinds``.

    A projection lacks driver age and vehicle, so records of different kinds
    can share it. ``others`` is null where all records of a projection are of one combination. Elsewhere it
    stands for the set of combinations; projections that agree in it match the same requests, and are counted
    once per set.
    """
    rows = records.select(row_digest(SEARCH_COLUMNS).alias("projection"), *kinds)
    rows = rows.groupBy("projection", *kinds).agg(F.count("*").alias("n"))
    same, own = Window.partitionBy("projection"), row_digest(kinds)
    others = F.struct(F.bit_xor(own["a"]).over(same).alias("a"), F.bit_xor(own["b"]).over(same).alias("b"))
    rows = rows.withColumn("others", F.when(F.count("*").over(same) > 1, others))
    return rows.groupBy(*kinds, "others").agg(F.sum("n").alias("n"), F.count("*").alias("projections"))


def batch_search_counts(persons: DataFrame, requests: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """For every stored request: matching distinct records and distinct projections.

    Plan: equal criteria are searched once. For each criterion column, a q-gram
    join finds the column values each criterion text matches. Values that match the same
    texts are of one kind, and records are totalled once per combination of
    kinds. Each total is then paired with the texts that its kinds match, or with no text,
    one criterion after the other, as far as some request has these criteria together. So only matches
    are paired, however many requests share a common criterion. ``records``, when given,
    are the already de-duplicated records of ``persons``.
    """
    reqs = normalized_requests(requests)
    names, columns = list(_REQUEST_TO_CRITERION), list(_REQUEST_TO_CRITERION.values())
    records = distinct_records(persons) if records is None else records
    q = reqs.drop("SEARCH_ID").distinct()
    criteria = stacked_features(q, names).where("value is not null").distinct()
    criteria = materialize(criteria.withColumn("id", F.monotonically_increasing_id() + 1))  # 0 stands for no criterion
    values = materialize(stacked_features(records, columns).where("value is not null").distinct())
    matches = [
        substring_match_pairs(criteria.where(F.col("slot") == i).select(F.col("value").alias("crit")), values.where(F.col("slot") == i).select("value"))
        .select(F.lit(i).alias("slot"), "crit", "value")
        for i in range(len(names))
    ]
    ids = criteria.select("slot", F.col("value").alias("crit"), "id")
    met = reduce(DataFrame.unionByName, matches).join(ids, ["slot", "crit"]).groupBy("slot", "value").agg(F.sort_array(F.collect_set("id")).alias("met"))
    met = materialize(met)
    kinds = materialize(met.select("slot", "met").distinct().withColumn("kind", F.monotonically_increasing_id()))
    placed = look_up(records, met.join(kinds, ["slot", "met"]), "kind", columns)
    pairs = materialize(totals_by_kinds(placed, [f"{c}_kind" for c in columns]))

    keys = [f"{name}_id" for name in names]
    q = materialize(look_up(q, criteria, "id", names).select("q_key", *(F.coalesce(k, F.lit(0)).alias(k) for k in keys)))
    pairs = pairs.withColumn("others", F.when(F.col("others").isNotNull(), F.struct("others", *(f"{c}_kind" for c in _SHARED_CRITERIA))))
    for i, (key, column) in enumerate(zip(keys, columns)):
        own = kinds.where(F.col("slot") == i).select(F.col("kind").alias(f"{column}_kind"), "met")
        choices = F.concat(F.array(F.lit(0).cast("bigint")), F.coalesce("met", F.array().cast("array<bigint>")))
        pairs = pairs.join(own, f"{column}_kind", "left").withColumn(key, F.explode(choices)).drop("met", f"{column}_kind")
        pairs = pairs.join(q.select(*keys[: i + 1]).distinct(), keys[: i + 1], "left_semi")
    sums = pairs.groupBy(*keys, "others").agg(F.sum("n").alias("n"), F.sum("projections").alias("all"), F.max("projections").alias("once"))
    rows = F.when(F.col("others").isNull(), F.col("all")).otherwise(F.col("once"))
    counted = sums.groupBy(*keys).agg(F.sum("n").alias("matched_records"), F.sum(rows).alias("matched_rows"))
    counted = materialize(q.join(counted, keys).select("q_key", "matched_records", "matched_rows"))
    found = reqs.select("SEARCH_ID", "q_key").join(counted, "q_key", "left")
    return found.select("SEARCH_ID", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched_records", "matched_rows")))


def record_counts(persons: DataFrame, records: DataFrame | None = None, **criteria) -> DataFrame:
    """Raw rows, distinct records, and records and projections matching a search.

    ``records``, when given, are the already de-duplicated records of
    ``persons``. The four counts are one-row aggregates combined by a tagged
    union and a pivot into a single row, without joining them.
    """
    pred = criteria_predicate(**criteria)
    records = distinct_records(persons) if records is None else records
    matching = records.filter(pred)
    parts = [
        persons.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_rows").alias("k"), "n"),
        records.agg(F.count(F.lit(1)).alias("n")).select(F.lit("distinct_records").alias("k"), "n"),
        matching.agg(F.count(F.lit(1)).alias("n")).select(F.lit("search_records").alias("k"), "n"),
        search_projection(matching).agg(F.count(F.lit(1)).alias("n")).select(F.lit("search_rows").alias("k"), "n"),
    ]
    names = ["raw_rows", "distinct_records", "search_records", "search_rows"]
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    return counts.groupBy().pivot("k", names).agg(F.first("n")).select(*[F.col(c).cast("bigint") for c in names])


# --- reference SQL (DuckDB dialect, where LIKE has no escape character) ----------------------

_RECORDS_SQL = (
    "SELECT DISTINCT * EXCLUDE (CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS) "
    "FROM crash_persons"
)
_SEARCH_COLS_SQL = ", ".join(SEARCH_COLUMNS)
_EXAMPLE_PREDICATE_SQL = (
    "LCLTY_NAME LIKE '%HARBORVIEW%' AND CAST(DRIVER_AGE AS VARCHAR) LIKE '%58%' "
    "AND WEATH_COND_DESCR LIKE '%Clear%' AND ROAD_SURF_COND_DESCR LIKE '%Dry%'"
)

SUBSTRING_FILTER_SQL = "SELECT * FROM crash_persons WHERE LCLTY_NAME LIKE '%HARBOR%'"

SEARCH_CRASHES_SQL = f"SELECT DISTINCT {_SEARCH_COLS_SQL} FROM ({_RECORDS_SQL}) WHERE {_EXAMPLE_PREDICATE_SQL}"

PREVIEW_MATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in SEARCH_COLUMNS)})::INT AS rank, *
FROM ({SEARCH_CRASHES_SQL})
ORDER BY rank LIMIT 20
"""

RECORD_COUNTS_SQL = f"""
WITH rec AS ({_RECORDS_SQL}), m AS (SELECT * FROM rec WHERE {_EXAMPLE_PREDICATE_SQL})
SELECT (SELECT count(*) FROM crash_persons)::BIGINT AS raw_rows,
       (SELECT count(*) FROM rec)::BIGINT AS distinct_records,
       (SELECT count(*) FROM m)::BIGINT AS search_records,
       (SELECT count(*) FROM (SELECT DISTINCT {_SEARCH_COLS_SQL} FROM m))::BIGINT AS search_rows
"""

BATCH_SEARCH_COUNTS_SQL = f"""
WITH rec AS ({_RECORDS_SQL}),
req AS (
  SELECT SEARCH_ID, LOCALITY, CASE WHEN AGE > 0 THEN CAST(AGE AS VARCHAR) END AS AGE, VEHICLE, WEATHER, ROAD
  FROM crash_searches
),
m AS (
  SELECT r.SEARCH_ID, c.*
  FROM req r JOIN rec c ON
        (r.LOCALITY IS NULL OR c.LCLTY_NAME LIKE '%' || r.LOCALITY || '%')
    AND (r.AGE IS NULL OR CAST(c.DRIVER_AGE AS VARCHAR) LIKE '%' || r.AGE || '%')
    AND (r.VEHICLE IS NULL OR c.VEHC_CONFIG_CL LIKE '%' || r.VEHICLE || '%')
    AND (r.WEATHER IS NULL OR c.WEATH_COND_DESCR LIKE '%' || r.WEATHER || '%')
    AND (r.ROAD IS NULL OR c.ROAD_SURF_COND_DESCR LIKE '%' || r.ROAD || '%')
),
agg AS (
  SELECT SEARCH_ID, count(*) AS matched_records, count(DISTINCT row({_SEARCH_COLS_SQL})) AS matched_rows
  FROM m GROUP BY SEARCH_ID
)
SELECT r.SEARCH_ID, coalesce(a.matched_records, 0)::BIGINT AS matched_records,
       coalesce(a.matched_rows, 0)::BIGINT AS matched_rows
FROM crash_searches r LEFT JOIN agg a USING (SEARCH_ID)
"""

SEARCH_EXACT_MATCH_SQL = f"""
SELECT DISTINCT {_SEARCH_COLS_SQL} FROM ({_RECORDS_SQL})
WHERE lower(upper(trim(LCLTY_NAME))) = 'harborview' AND DRIVER_AGE = 58
  AND lower(upper(trim(WEATH_COND_DESCR))) = 'clear' AND lower(upper(trim(ROAD_SURF_COND_DESCR))) = 'dry'
"""
