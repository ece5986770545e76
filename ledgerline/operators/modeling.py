"""Gold modeling: current state, combined feeds, dimension lookups and history.

Per-key picks ("the row with the latest change") are ``groupBy`` + ``max`` over
a struct whose leading fields are the ordering, which aggregates partially
before the shuffle. Dimension lookups pre-aggregate the dimension to one row
per member, broadcast it after a size check, and resolve validity ranges with
array functions inside the joined row, so skewed fact keys (one customer may
hold a large share of all lines) never meet a shuffle on that key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import BROADCAST_MAX_ROWS, skew_safe_join

OPEN_END = _dt.date(9999, 12, 31)
DOC_KEY = ("doc_num", "item_num", "fiscal_yr_period")


def no_null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key (rows with a NULL key part dropped): the row greatest by
    ``order`` (compared left to right, NULL lowest), with ``values``."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in values]
    picked = df.filter(no_null_key(keys)).groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values])


# Order that picks a key's current line: latest change, then the greatest
# landing file; copies equal on both are told apart by their amounts (NULL lowest).
CURRENT_LINE_ORDER = ("changed_on", "source_file", "net_sales", "gross_profit")


def current_state(lines: DataFrame, keys: Sequence[str] = DOC_KEY, columns: Sequence[str] | None = None) -> DataFrame:
    """Landed lines reduced to their current state: per document key the line
    with the latest ``changed_on``, ties by the greatest ``source_file``, then
    by the greatest amounts, then by the other columns asked for.

    ``columns`` limits what is read and shuffled besides the key and the order."""
    values = [c for c in columns or lines.columns if c not in keys]
    return latest_per_key(lines, keys, CURRENT_LINE_ORDER, values).select(*(columns or lines.columns))


REPORTING_COLUMNS = ("fisc_yr", "company_code", "profit_center", "net_sales", "gross_profit")


def reporting_aggregate(state: DataFrame, grain: Sequence[str] = ("fisc_yr", "company_code", "profit_center"), measures: Sequence[str] = ("net_sales", "gross_profit")) -> DataFrame:
    """Exact measure sums and a line count per reporting grain (NULL groups kept)."""
    return state.groupBy(*grain).agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).cast("bigint").alias("line_count"))


def combine_feeds(raw: DataFrame, bex: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """One fact row per document key present in either feed.

    Raw side: the latest ``changed_on`` line (ties by greatest ``source_file``),
    with ``src_load_dt_raw`` the latest landing day. Bex side: the latest
    ``src_load_dt`` row, ties by ``request_id``, ``net_sales``, ``gross_profit``.
    Both sides are aggregated by the key, so the full outer join that merges
    them reuses that partitioning instead of shuffling again.
    """
    r = raw.filter(no_null_key(keys)).groupBy(*keys).agg(
        F.max(F.struct("changed_on", "source_file", "net_sales", "gross_profit", "customer_id")).alias("_r"),
        F.to_date(F.max("day")).alias("src_load_dt_raw"),
    )
    b = bex.filter(no_null_key(keys)).groupBy(*keys).agg(
        F.max(F.struct("src_load_dt", "request_id", "net_sales", "gross_profit", "customer_id")).alias("_b")
    )
    j = r.join(b, list(keys), "full_outer")
    return j.select(
        *keys,
        F.col("_r.net_sales").alias("net_sales_raw"),
        F.col("_r.gross_profit").alias("gross_profit_raw"),
        "src_load_dt_raw",
        F.col("_b.net_sales").alias("net_sales_bex"),
        F.col("_b.gross_profit").alias("gross_profit_bex"),
        F.col("_b.src_load_dt").alias("src_load_dt_bex"),
        F.when(F.col("_r").isNotNull(), F.col("_r.customer_id")).otherwise(F.col("_b.customer_id")).alias("_customer_id"),
    )


def current_versions(dim: DataFrame, key: str = "cust_id", flag: str = "curr_flg", version: str = "obj_vrs") -> DataFrame:
    """Per member, the highest version flagged exactly ``'Y'``."""
    return dim.filter(F.col(flag) == "Y").groupBy(F.col(key).alias("_member")).agg(F.max(version).alias("_current"))


def tag_current_version(fact: DataFrame, dim: DataFrame, fact_key: str, out: str = "cust_current_vrs", broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the member's current dimension version (NULL when none)."""
    j = skew_safe_join(fact, current_versions(dim), fact_key, "_member", "left", broadcast_max_rows, bound_by=dim)
    return j.withColumn(out, F.col("_current").cast("int")).drop("_member", "_current")


def lookup_surrogate_keys(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str = "customer_id",
    at: str = "posting_date",
    default_key: str = "#",
    default_version: int = 1,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``cust_key`` and ``cust_obj_vrs``: the dimension version valid at the
    fact's date (``effective_date <= at <= expiration_date``), the highest
    version when several are valid, else the default member.

    The dimension is reduced, in one aggregation, to one row per member holding
    its distinct versions sorted newest first (exact copies collapse in the
    set); the fact keeps its partitioning and every fact row (copies included)
    gets exactly one answer.
    """
    versions = (
        dim.groupBy(F.col("cust_id").alias("_member"))
        .agg(
            F.array_sort(
                F.collect_set(F.struct(F.col("obj_vrs").alias("v"), F.col("effective_date").alias("s"), F.col("expiration_date").alias("e"))),
                lambda x, y: F.when(x.v > y.v, -1).when(x.v < y.v, 1).otherwise(0),
            ).alias("_versions")
        )
    )
    j = skew_safe_join(fact, versions, fact_key, "_member", "left", broadcast_max_rows, bound_by=dim)
    valid = F.filter(F.col("_versions"), lambda x: (x.s <= F.col(at)) & (F.col(at) <= x.e))
    hit = F.try_element_at(valid, F.lit(1))
    return j.withColumn("_hit", hit).withColumns(
        {
            "cust_key": F.when(F.col("_hit").isNotNull(), F.col("_member")).otherwise(F.lit(default_key)),
            "cust_obj_vrs": F.when(F.col("_hit").isNotNull(), F.col("_hit.v")).otherwise(F.lit(default_version)).cast("int"),
        }
    ).drop("_member", "_versions", "_hit")


def unmatched_dimension_keys(fact: DataFrame, dim: DataFrame, fact_key: str = "customer_id", dim_key: str = "cust_id", default_key: str = "#") -> DataFrame:
    """Fact keys (not NULL, not the default member) with no dimension row, and
    how many fact rows carry each. The fact is aggregated per key first, so the
    anti join sees one row per key."""
    counts = (
        fact.filter(F.col(fact_key).isNotNull() & (F.col(fact_key) != default_key))
        .groupBy(fact_key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
    members = dim.select(F.col(dim_key).alias("_member")).distinct()
    return counts.join(members, counts[fact_key] == members["_member"], "left_anti")


def scd2_merge(versions: DataFrame, key: str, order: str, tracked: Sequence[str], start: str = "effective_date", end: str = "expiration_date", flag: str = "curr_flg") -> DataFrame:
    """Dimension history with no redundant versions.

    Exact copies of a row are dropped first. Per member in ``order``: a version
    whose tracked attributes equal the previous one's is dropped (equal to the
    previous kept version, since a dropped version equals the one kept before
    it); each kept version ends the day before the next kept one starts, the
    last ends 9999-12-31 and is the only current one. All windows share one
    partitioning by the member, so the dimension is shuffled once.
    """
    others = [c for c in versions.columns if c not in (key, order)]
    w_copy = Window.partitionBy(key).orderBy(order, *others)
    whole = F.struct(*[F.col(c) for c in versions.columns])
    unique = versions.withColumn("_copy", F.lag(whole).over(w_copy).eqNullSafe(whole)).filter(~F.col("_copy")).drop("_copy")
    w = Window.partitionBy(key).orderBy(order)
    attrs = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(attrs).over(w)
    kept = unique.withColumn("_keep", ~prev.eqNullSafe(attrs)).filter("_keep").drop("_keep")
    nxt = F.lead(start).over(w)
    out = kept.withColumns(
        {
            end: F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)),
            flag: F.when(nxt.isNull(), F.lit("Y")).otherwise(F.lit("N")),
        }
    )
    return out.select(key, order, *tracked, start, end, flag)


def validity_overlaps(versions: DataFrame, key: str = "cust_id", order: str = "obj_vrs", start: str = "effective_date", end: str = "expiration_date") -> DataFrame:
    """Pairs of versions of one member whose closed validity intervals share a
    day; rows with a NULL date, or ending before they start, never overlap.

    A range join by buckets: every interval is listed under each calendar year
    it covers (ends are clipped at the latest start in the data, since no
    overlap can begin later), versions are joined on member and year, and a
    pair is kept only in the year where its overlap begins, so each pair is
    found once and only versions sharing a year are ever compared.
    """
    v = versions.select(key, order, start, end).dropDuplicates().filter(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    )
    latest_start = v.agg(F.max(start)).first()[0]
    if latest_start is None:
        return v.select(F.col(key), F.col(order).alias(f"{order}_a"), F.col(order).alias(f"{order}_b")).limit(0)
    years = F.sequence(F.year(start), F.year(F.least(F.col(end), F.lit(latest_start))))
    listed = v.withColumn("_year", F.explode(years))
    a = listed.select(F.col(key).alias("_k"), F.col("_year").alias("_y"), F.col(order).alias("_va"), F.col(start).alias("_sa"), F.col(end).alias("_ea"))
    b = listed.select(F.col(key).alias("_kb"), F.col("_year").alias("_yb"), F.col(order).alias("_vb"), F.col(start).alias("_sb"), F.col(end).alias("_eb"))
    cond = (
        (F.col("_k") == F.col("_kb"))
        & (F.col("_y") == F.col("_yb"))
        & (F.col("_va") < F.col("_vb"))
        & (F.col("_sa") <= F.col("_eb"))
        & (F.col("_sb") <= F.col("_ea"))
        & (F.col("_y") == F.year(F.greatest(F.col("_sa"), F.col("_sb"))))
    )
    return a.join(b, cond).select(F.col("_k").alias(key), F.col("_va").alias(f"{order}_a"), F.col("_vb").alias(f"{order}_b"))


def landed_late() -> Column:
    """Whether a line landed after its fiscal period's month ended."""
    return F.to_date(F.col("day")) > F.last_day(F.make_date(F.col("fisc_yr"), F.col("accntng_prd"), F.lit(1)))


def late_rows_by_period(lines: DataFrame) -> DataFrame:
    """Per fiscal period: rows, rows landed after the period's month ended, share."""
    return lines.groupBy("fiscal_yr_period").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(landed_late()).cast("bigint").alias("late_rows"),
    ).withColumn("late_share", F.col("late_rows").cast("double") / F.col("total_rows").cast("double"))


def approx_distinct_keys(df: DataFrame, keys: Sequence[str] = DOC_KEY, lg_config_k: int = 16) -> DataFrame:
    """``approx_keys``: HyperLogLog estimate of distinct key tuples among rows
    with no NULL key part.

    Each task builds a DataSketches HLL sketch (one binary buffer, merged
    across tasks), so no rows are shuffled. ``lg_config_k=16`` gives a
    relative standard error of about 0.4%, keeping the estimate well inside 2%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*keys), lg_config_k)
    return df.filter(no_null_key(keys)).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_keys"))


def feed_amount_gaps(fact: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Document keys present in both feeds whose amounts disagree (NULL equals
    NULL), with both amounts and the raw-minus-bex gaps."""
    both = fact.filter(F.col("src_load_dt_raw").isNotNull() & F.col("src_load_dt_bex").isNotNull())
    differ = ~F.col("net_sales_raw").eqNullSafe(F.col("net_sales_bex")) | ~F.col("gross_profit_raw").eqNullSafe(F.col("gross_profit_bex"))
    return both.filter(differ).select(
        *keys,
        "net_sales_raw",
        "net_sales_bex",
        (F.col("net_sales_raw") - F.col("net_sales_bex")).alias("net_sales_gap"),
        "gross_profit_raw",
        "gross_profit_bex",
        (F.col("gross_profit_raw") - F.col("gross_profit_bex")).alias("gross_profit_gap"),
    )
