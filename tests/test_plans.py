"""Physical plans of the queries: no row-at-a-time Python, no nested-loop or
cartesian joins, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

import pytest

from splitlens.plans import raw_queries, staging_queries

QUERIES = {
    f"{module.__name__.rsplit('.', 1)[-1]}.{name}": getattr(module, name)
    for module in (staging_queries, raw_queries)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}

ROW_PYTHON = ("BatchEvalPython", "ArrowEvalPython")
ALL_PAIRS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_row_python_and_no_all_pairs_join(spark, folder, name):
    plan = plan_of(QUERIES[name](spark, folder))
    for op in (*ROW_PYTHON, *ALL_PAIRS):
        assert op not in plan, f"{name} plans {op}"


def test_exposure_filter_and_columns_reach_the_scan(spark, folder):
    plan = plan_of(raw_queries.first_exposure(spark, folder))
    scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "web_hits" in block)
    assert "hit_type" in scan and "PushedFilters" in scan and "EqualTo(hit_type,exposure)" in scan
    read_schema = next(line for line in scan.splitlines() if "ReadSchema" in line)
    assert "page_url" not in read_schema and "user_agent" not in read_schema


def test_staging_readout_prunes_unused_columns(spark, folder):
    plan = plan_of(staging_queries.variant_counts(spark, folder))
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for unused in ("nb_mrr", "total_revenue", "device_type", "first_exposure_date"):
        assert unused not in read_schema


def test_hot_keys_collapse_before_the_shuffle(spark, folder):
    """A logged id or person holding a large share of the rows is reduced by
    map-side partial aggregation before any exchange moves its rows."""
    plan = plan_of(raw_queries.curated_outcomes(spark, folder))
    for partial in ("partial_min(ts", "partial_min(struct(", "partial_max((kind", "partial_sum("):
        assert partial in plan, partial


def test_hot_logged_id_is_split_by_the_skew_join(spark, scratch):
    """One logged id holds most hits; the identity lookup splits its partition
    instead of joining it in one task, and keeps every hit."""
    from pyspark.sql import functions as F

    from splitlens.operators import assignments
    from splitlens.sources import schemas

    # Made-up hits: id 7 holds 90% of them.
    hits = spark.range(400_000).select(
        F.col("id").alias("hit_id"),
        F.current_timestamp().alias("ts"),
        F.current_timestamp().alias("ingest_ts"),
        F.when(F.col("id") % 10 != 0, F.lit(7)).otherwise(F.col("id")).cast("bigint").alias("user_id"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.WEB_HITS.fields[4:]],
    )
    links = spark.range(0, 400_000, 10).select(
        F.col("id").alias("user_id"), (F.col("id") + 1).alias("person_id"),
        F.lit("login").alias("link_method"), F.current_timestamp().alias("linked_ts"),
    )
    stored = f"{scratch}/links-{uuid.uuid4().hex[:8]}"
    links.write.parquet(stored)
    links = spark.read.parquet(stored)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        # A repeated id compresses well, so at this size the hot partition is
        # only a few times the median; on real volumes it is far beyond.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        per_person = assignments.resolve_identity(hits, links).groupBy("person_id").count()
        rows = per_person.collect()
        final = per_person._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    counts = {r.person_id: r["count"] for r in rows}
    assert counts[7] == 360_000 and sum(counts.values()) == 400_000
    assert "skew=true" in final, "\n".join(l for l in final.splitlines() if "Join" in l or "AQEShuffleRead" in l)


def test_outliers_are_found_without_shuffling_the_rows(spark, folder):
    """Few experiments hold all rows, so the thresholds go to the rows and not the other way round."""
    plan = plan_of(staging_queries.outlier_slice(spark, folder))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def _shuffled_bytes(node) -> int:
    """Bytes that all exchanges of an executed plan have written, before compression."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_bytes(node.plan())
    own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_hits_delivered_once_are_not_shuffled_whole(spark, monkeypatch, words):
    """Made-up hits of over a kilobyte, one in a hundred delivered twice. A bitmap too small for them costs only time."""
    from pyspark.sql import functions as F

    from splitlens.operators import assignments

    monkeypatch.setattr(assignments, "_BITMAP_WORDS", words)
    hits = spark.range(10_100).select(F.nullif(F.col("id") % 10_000, F.lit(5)).alias("hit_id")).withColumn("page_url", F.repeat(F.sha2(F.coalesce("hit_id", F.lit(5)).cast("string"), 256), 20))
    deduped = assignments.dedupe_web_hits(hits)
    assert sorted(deduped.collect(), key=str) == sorted(hits.distinct().collect(), key=str)
    if words > 1:
        assert _shuffled_bytes(deduped._jdf.queryExecution().executedPlan()) < 10_000 * 1280 / 10
