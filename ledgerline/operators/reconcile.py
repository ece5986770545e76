"""Audit-log analysis and layer reconciliation.

The audit log holds one row per stage run with counts as text. Reconciliation
finds each dataset's latest finished run per layer, compares the counts and
writes a verdict for every dataset in a single plan: the config rows are
expanded into their three lookups, joined once to the latest audit rows and
folded back with a conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def finished(audit: DataFrame) -> DataFrame:
    """Audit rows with a status that is not ``started`` (any case); failures stay."""
    return audit.filter(F.col("execution_status").isNotNull() & (F.lower("execution_status") != "started"))


def latest_audit(audit: DataFrame, group: Sequence[str] = ("source_table", "process_name", "layer"), columns: Sequence[str] | None = None) -> DataFrame:
    """The newest finished audit row per group: latest ``start_time`` (text that
    sorts as time), ties broken by the larger ``id``.

    A ``groupBy`` with ``max`` over ``(start_time, id, ...)`` picks it; unlike a
    window it aggregates partially before the shuffle, so a table with many
    runs does not load one task.
    """
    cols = list(columns or audit.columns)
    rest = [c for c in cols if c not in group and c not in ("start_time", "id")]
    picked = finished(audit).groupBy(*group).agg(F.max(F.struct("start_time", "id", *rest)).alias("_a"))
    return picked.select(*[F.col(g) for g in group], *[F.col(f"_a.{c}").alias(c) for c in ["start_time", "id", *rest]]).select(*cols)


def count_value(text: Column) -> Column:
    """A count stored as text, trimmed and cast to bigint (NULL if not a number)."""
    return F.trim(text).try_cast("bigint")


def layer_counts(config: DataFrame, audit: DataFrame, process: str) -> DataFrame:
    """``dataset_counts`` by the datasets' names alone."""
    return dataset_counts(config, audit, process).drop("id")


def dataset_counts(config: DataFrame, audit: DataFrame, process: str) -> DataFrame:
    """Per active dataset of a process, with its config id: source, landing, bronze and silver counts
    from the latest audit rows, 0 and ``audit_missing`` when a row is missing.

    Landing and bronze rows are found by ``source_table_name``, silver rows by
    ``bronze_table_name``; layers match exactly.
    """
    datasets = config.filter((F.col("process_name") == process) & (F.col("interface_active") == "Y"))
    lookups = datasets.select(
        F.col("id").alias("_id"),
        F.col("landing_target_file_nm").alias("dataset"),
        F.explode(
            F.array(
                F.struct(F.lit("landing").alias("layer"), F.col("source_table_name").alias("table")),
                F.struct(F.lit("bronze").alias("layer"), F.col("source_table_name").alias("table")),
                F.struct(F.lit("silver").alias("layer"), F.col("bronze_table_name").alias("table")),
            )
        ).alias("_l"),
    ).select("_id", "dataset", F.col("_l.layer").alias("_layer"), F.col("_l.table").alias("_table"))
    latest = latest_audit(
        audit.filter((F.col("process_name") == process) & F.col("layer").isin("landing", "bronze", "silver")),
        group=("source_table", "layer"),
        columns=["source_table", "layer", "start_time", "id", "source_table_count", "target_table_count"],
    ).select(
        F.col("source_table").alias("_st"),
        F.col("layer").alias("_al"),
        F.lit(True).alias("_found"),
        count_value(F.col("source_table_count")).alias("_src"),
        count_value(F.col("target_table_count")).alias("_tgt"),
    )
    j = lookups.join(latest, (F.col("_table") == F.col("_st")) & (F.col("_layer") == F.col("_al")), "left")

    def pick(layer: str, c: str) -> Column:
        found = F.max(F.when(F.col("_layer") == layer, F.coalesce(F.col("_found"), F.lit(False))))
        value = F.max(F.when(F.col("_layer") == layer, F.col(c)))
        return F.when(found, value).otherwise(F.lit(0).cast("bigint"))

    agg = j.groupBy("_id", "dataset").agg(
        pick("landing", "_src").alias("source_count"),
        pick("landing", "_tgt").alias("landing_count"),
        pick("bronze", "_tgt").alias("bronze_count"),
        pick("silver", "_tgt").alias("silver_count"),
        (F.count_if(F.col("_found").isNull()) > 0).alias("audit_missing"),
    )
    return agg.select(F.col("_id").alias("id"), "dataset", "source_count", "landing_count", "bronze_count", "silver_count", "audit_missing")


def _passed(a: str, b: str, label: str) -> Column:
    return F.when(F.col(a) == F.col(b), F.lit(f"{label} passed")).otherwise(F.lit(f"{label} failed"))


def verdict_messages(gold_pair: tuple[str, str] | None = None) -> Column:
    """The check messages in order, then ``overall success`` or ``overall
    failed``; ``['incomplete']`` when any layer count is NULL.

    ``gold_pair`` names two more counts to compare, of silver and of gold; rows
    where both are NULL have no gold layer and go without that check."""
    counts = ["source_count", "landing_count", "bronze_count", "silver_count"]
    checks = [
        ("source_count", "landing_count", "source to landing"),
        ("landing_count", "bronze_count", "landing to bronze"),
        ("bronze_count", "silver_count", "bronze to silver"),
    ]
    any_null = F.lit(False)
    for c in counts:
        any_null = any_null | F.col(c).isNull()
    all_pass = F.lit(True)
    for a, b, _ in checks:
        all_pass = all_pass & (F.col(a) == F.col(b))
    msgs = F.array(*[_passed(a, b, label) for a, b, label in checks])
    if gold_pair:
        silver, gold = map(F.col, gold_pair)
        has_gold = silver.isNotNull() | gold.isNotNull()
        msgs = F.when(has_gold, F.array_append(msgs, _passed(*gold_pair, "silver to gold"))).otherwise(msgs)
        all_pass = all_pass & silver.eqNullSafe(gold)
    msgs = F.array_append(msgs, F.when(all_pass, F.lit("overall success")).otherwise(F.lit("overall failed")))
    return F.when(any_null, F.array(F.lit("incomplete"))).otherwise(msgs)


def recon_verdict(counts: DataFrame) -> DataFrame:
    """``dataset, summary, status``: messages per dataset; status is the last."""
    return counts.select("dataset", verdict_messages().alias("summary")).withColumn("status", F.try_element_at("summary", F.lit(-1)))


def recon_status(counts: DataFrame) -> Column:
    """``incomplete`` if any count is NULL, ``success`` if all four are equal, else ``failed``."""
    c = [F.col(x) for x in ("source_count", "landing_count", "bronze_count", "silver_count")]
    any_null = c[0].isNull() | c[1].isNull() | c[2].isNull() | c[3].isNull()
    equal = (c[0] == c[1]) & (c[1] == c[2]) & (c[2] == c[3])
    return F.when(any_null, "incomplete").when(equal, "success").otherwise("failed")


def recon_summary(config: DataFrame, audit: DataFrame, process: str, as_of: str) -> DataFrame:
    """Nested summary per dataset: ``dataset, date_time, count_info, summary``;
    ``count_info`` holds an ``(identifier, count)`` struct per layer."""
    ds = config.filter((F.col("process_name") == process) & (F.col("interface_active") == "Y")).select(
        F.col("id").alias("_id"), "source_table_name", "landing_target_full_path", "bronze_table_name", "silver_table_name"
    )
    counts = dataset_counts(config, audit, process)
    j = counts.join(ds, counts["id"] == ds["_id"], "left")

    def layer(ident: str, c: str) -> Column:
        return F.struct(F.col(ident).alias("identifier"), F.col(c).alias("count"))

    return j.select(
        "dataset",
        F.lit(as_of).alias("date_time"),
        F.struct(
            layer("source_table_name", "source_count").alias("source"),
            layer("landing_target_full_path", "landing_count").alias("landing"),
            layer("bronze_table_name", "bronze_count").alias("bronze"),
            layer("silver_table_name", "silver_count").alias("silver"),
        ).alias("count_info"),
        verdict_messages().alias("summary"),
    )


def recon_report(summary: DataFrame) -> DataFrame:
    """Flatten the nested summary; ``status`` is its last message (NULL if empty)."""
    return summary.select(
        "dataset",
        "date_time",
        F.col("count_info.source.count").alias("source_count"),
        F.col("count_info.landing.count").alias("landing_count"),
        F.col("count_info.bronze.count").alias("bronze_count"),
        F.col("count_info.silver.count").alias("silver_count"),
        F.try_element_at("summary", F.lit(-1)).alias("status"),
    )


def distinct_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of distinct key tuples, NULL parts counting as values."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def compare_counts(silver: DataFrame, gold: DataFrame, silver_key: str, gold_key: str) -> DataFrame:
    """Set two one-row counts (column ``n``) side by side with a match flag."""
    s = silver.select(F.lit(silver_key).alias("silver_key"), F.col("n").alias("silver_count"))
    g = gold.select(F.lit(gold_key).alias("gold_key"), F.col("n").alias("gold_count"))
    return s.crossJoin(g).select("silver_key", "silver_count", "gold_key", "gold_count", (F.col("silver_count") == F.col("gold_count")).alias("matched"))


def recon_dimension_keys(silver: DataFrame, gold: DataFrame, keys: Sequence[str], name: str, flag: str = "curr_flg") -> DataFrame:
    """Distinct key counts of silver and of gold rows not flagged ``'NA'``
    (a NULL flag does not count; expired rows do)."""
    gold_rows = gold.filter(F.col(flag).isNotNull() & (F.col(flag) != "NA"))
    return compare_counts(distinct_count(silver, keys), distinct_count(gold_rows, keys), name, name)


def recon_fact_feed(feed: DataFrame, fact: DataFrame, keys: Sequence[str], marker: str, name: str) -> DataFrame:
    """A feed's distinct keys against those of fact rows carrying its load date."""
    return compare_counts(distinct_count(feed, keys), distinct_count(fact.filter(F.col(marker).isNotNull()), keys), name, name)


def gold_key_counts(feeds: dict[str, tuple[DataFrame, str]], fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``process, silver_keys, gold_keys``: per process, its feed's distinct keys
    (NULL parts count as values) and the fact's rows that carry its load date.

    ``fact`` has one row per key, so one pass over it counts every feed."""
    counts = fact.agg(*[F.count(marker).alias(f"_g{i}") for i, (_, marker) in enumerate(feeds.values())])
    for i, (feed, _) in enumerate(feeds.values()):
        counts = counts.crossJoin(distinct_count(feed, keys).withColumnRenamed("n", f"_s{i}"))
    rows = [F.struct(F.lit(p).alias("process"), F.col(f"_s{i}").alias("silver_keys"), F.col(f"_g{i}").alias("gold_keys")) for i, p in enumerate(feeds)]
    return counts.select(F.inline(F.array(*rows)))


def reconcile_through_gold(config: DataFrame, audit: DataFrame, gold_keys: DataFrame, processes: Sequence[str]) -> DataFrame:
    """Per active dataset of the processes: its layer counts, the key counts of
    silver and gold where the dataset feeds gold, the messages and the verdict."""
    parts = [dataset_counts(config, audit, p).withColumn("process", F.lit(p)) for p in processes]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    feeds_gold = config.select("id", F.coalesce(F.upper("is_gold_enable") == "Y", F.lit(False)).alias("_gold"))
    rows = counts.join(feeds_gold, "id").join(gold_keys, "process", "left").withColumns(
        {c: F.when(F.col("_gold"), F.col(c)) for c in ("silver_keys", "gold_keys")}
    )
    return rows.select(
        "id", "dataset", "source_count", "landing_count", "bronze_count", "silver_count", "silver_keys", "gold_keys",
        verdict_messages(("silver_keys", "gold_keys")).alias("summary"),
    ).withColumn("status", F.try_element_at("summary", F.lit(-1)))


LAYERS = ("landing", "bronze", "silver", "gold")


def trace_load_runs(audit: DataFrame) -> DataFrame:
    """Per load run (orchestrator run and dataset): the rows each layer wrote, the
    furthest layer reached with its status, and the first layer whose count
    differs from the one before it. A layer's latest row counts, ties by id."""
    layer = F.lower("layer")
    row = F.struct("start_time", "id", "source_table_count", "target_table_count", "execution_status")
    runs = audit.filter(F.col("orchestrator_run_id").isNotNull() & layer.isin(*LAYERS)).groupBy("orchestrator_run_id", "control_table_id").agg(
        *[F.max(F.when(layer == name, row)).alias(f"_{name}") for name in LAYERS]
    )
    counted = runs.withColumns(
        {"source_rows": count_value(F.col("_landing.source_table_count"))} | {f"{name}_rows": count_value(F.col(f"_{name}.target_table_count")) for name in LAYERS}
    )
    reached = F.coalesce(*[
        F.when(F.col(f"_{name}").isNotNull(), F.struct(F.lit(name).alias("layer"), F.upper(F.col(f"_{name}.execution_status")).alias("status"))) for name in reversed(LAYERS)
    ])
    steps = zip(("source", *LAYERS), LAYERS)
    gap = F.coalesce(*[F.when(F.col(f"{before}_rows") != F.col(f"{name}_rows"), F.lit(name)) for before, name in steps])
    return counted.select(
        "orchestrator_run_id", "control_table_id", "source_rows", *[f"{name}_rows" for name in LAYERS],
        reached["layer"].alias("last_layer"), reached["status"].alias("last_status"), gap.alias("first_gap"),
    )


def recon_row_count(silver: DataFrame, gold: DataFrame, name: str) -> DataFrame:
    """Plain row counts of two tables."""
    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    return compare_counts(rows(silver), rows(gold), name, name)


def recon_measure_sum(detail: DataFrame, aggregate: DataFrame, measures: dict[str, str], years: Sequence[int], year_col: str = "fisc_yr") -> DataFrame:
    """Per measure: exact totals of the detail and the aggregate over the chosen
    years, and whether they agree. All measures run."""
    def totals(df: DataFrame, tag: str) -> DataFrame:
        return df.filter(F.col(year_col).isin(*years)).agg(
            *[F.sum(c).cast("decimal(38,2)").alias(f"{tag}_{i}") for i, c in enumerate(measures.values())]
        )

    d, a = totals(detail, "d"), totals(aggregate, "a")
    entries = [
        F.struct(F.lit(name).alias("measure"), F.col(f"d_{i}").alias("detail_sum"), F.col(f"a_{i}").alias("aggregate_sum"))
        for i, name in enumerate(measures)
    ]
    return d.crossJoin(a).select(F.explode(F.array(*entries)).alias("e")).select(
        "e.measure", "e.detail_sum", "e.aggregate_sum", (F.col("e.detail_sum") == F.col("e.aggregate_sum")).alias("matched")
    )


def recon_query_pairs(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Run pairs of one-row ``count, col`` queries and set each pair side by side."""
    out = None
    for i, (silver_sql, gold_sql) in enumerate(pairs, start=1):
        s = spark.sql(silver_sql).select(F.col("col").alias("silver_key"), F.col("count").cast("bigint").alias("silver_count"))
        g = spark.sql(gold_sql).select(F.col("col").alias("gold_key"), F.col("count").cast("bigint").alias("gold_count"))
        row = s.crossJoin(g).select(F.lit(i).alias("pair"), "silver_key", "silver_count", "gold_key", "gold_count")
        out = row if out is None else out.unionByName(row)
    return out


def stage_durations(audit: DataFrame) -> DataFrame:
    """Per process and lower-cased layer, over succeeded runs: ``runs``,
    ``rows_written`` (0 when no count is known) and ``copy_seconds``."""
    ok = audit.filter(F.lower("execution_status") == "succeeded")
    return ok.groupBy("process_name", F.lower("layer").alias("layer")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.coalesce(F.sum(count_value(F.col("target_table_count"))), F.lit(0)).cast("bigint").alias("rows_written"),
        F.sum(count_value(F.col("copy_duration_secs"))).cast("bigint").alias("copy_seconds"),
    )


def failed_runs_report(audit: DataFrame) -> DataFrame:
    """Per process, source table and layer: failures, last failure time and the
    error of the latest failed run (ties by larger id)."""
    bad = audit.filter(F.lower("execution_status") == "failed")
    return bad.groupBy("process_name", "source_table", "layer").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.max("start_time").alias("last_failure"),
        F.max(F.struct("start_time", "id", "error_message")).alias("_last"),
    ).select("process_name", "source_table", "layer", "failures", "last_failure", F.col("_last.error_message").alias("last_error"))


def audit_time(text: Column) -> Column:
    """An audit time stored as ``yyyy-MM-dd HH:mm:ss`` text, as a timestamp (NULL if malformed)."""
    return F.try_to_timestamp(F.trim(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def silver_freshness(config: DataFrame, audit: DataFrame) -> DataFrame:
    """Per active dataset with a silver layer: the latest succeeded landing run,
    the latest succeeded silver run, the silver lag in hours, and whether silver
    is stale (never succeeded, or older than the latest landing)."""
    ok = audit.filter(F.lower("execution_status") == "succeeded").select(
        "source_table", F.lower("layer").alias("_layer"), audit_time(F.col("start_time")).alias("_ts")
    )
    latest = ok.groupBy("source_table", "_layer").agg(F.max("_ts").alias("_ts"))
    landing = latest.filter(F.col("_layer") == "landing").select(F.col("source_table").alias("_lt"), F.col("_ts").alias("last_landing"))
    silver = latest.filter(F.col("_layer") == "silver").select(F.col("source_table").alias("_st"), F.col("_ts").alias("last_silver"))
    ds = config.filter((F.col("interface_active") == "Y") & F.col("bronze_table_name").isNotNull()).select(
        "id", F.col("landing_target_file_nm").alias("dataset"), "process_name", "source_table_name", "bronze_table_name"
    )
    j = ds.join(landing, ds["source_table_name"] == landing["_lt"], "left").join(silver, ds["bronze_table_name"] == silver["_st"], "left")
    lag = (F.unix_timestamp("last_landing") - F.unix_timestamp("last_silver")) / 3600.0
    return j.select(
        "id",
        "dataset",
        "process_name",
        "last_landing",
        "last_silver",
        lag.alias("lag_hours"),
        (F.col("last_silver").isNull() | (F.col("last_silver") < F.col("last_landing"))).alias("stale"),
    )
