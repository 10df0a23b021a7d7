"""Ingest quality profiling of a flow table.

Every profile is a Spark aggregate returning a table (nothing is printed
or pulled to the driver).  ``quality_report`` folds the sections into one
long table (section, name, metric, value) in two scans: one global
aggregate for counts, NULLs and numeric statistics, one grouping by label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.schema import ATTACK_LABELS, VOLUME_COLUMNS
from flowsentinel.session import materialize

NUMERIC_METRICS = ("count", "mean", "stddev", "min", "max")


def _pct(part: Column, total: Column, digits: int = 2) -> Column:
    """part / total x 100 rounded half up; 0 when the total is 0.

    Decimals keep a share that ends in a 5 from falling just below it.
    """
    share = part.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)")
    return F.when(total == 0, F.lit(0.0)).otherwise(F.round(share, digits).cast("double"))


def profile_labels(flows: DataFrame) -> DataFrame:
    """label, count, pct of all rows (NULL a label of its own), largest first.

    The per-label counts are written once (one row per label); the total
    is a scalar subquery over that small table, so the flows are scanned
    once and no window gathers the groups into one task.
    """
    counts = materialize(
        flows.groupBy("label").agg(F.count(F.lit(1)).alias("count")), "label-counts"
    )
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("pct", _pct(F.col("count"), total)).orderBy(
        F.col("count").desc(), F.col("label").asc_nulls_first()
    )


def profile_nulls(flows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the NULL count of every column, same names and order."""
    columns = list(columns or flows.columns)
    return flows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def _numeric_aggs(columns: Sequence[str]) -> list[Column]:
    aggs = []
    for c in columns:
        value = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(value).alias(f"{c}__mean"),
            F.stddev_samp(value).alias(f"{c}__stddev"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
        ]
    return aggs


def profile_numeric(flows: DataFrame, columns: Sequence[str] = VOLUME_COLUMNS) -> DataFrame:
    """One typed row per column: column, count, mean, stddev (sample), min, max.

    One global aggregate, then a stack of its few results into rows.
    """
    wide = flows.agg(*_numeric_aggs(columns))
    rows = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {rows}) AS (column, count, mean, stddev, min, max)"
    )


def profile_overview(flows: DataFrame) -> DataFrame:
    """One row per column: position, column, type, nullable, and the table's row count."""
    spark = flows.sparkSession
    meta = [
        (i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(flows.schema.fields)
    ]
    layout = spark.createDataFrame(
        meta, "position INT, column STRING, type STRING, nullable BOOLEAN"
    )
    rows = flows.agg(F.count(F.lit(1))).scalar()
    return layout.withColumn("rows", rows.cast("bigint"))


def profile_anomaly_mix(flows: DataFrame) -> DataFrame:
    """total, one count per known label, and the percent of rows not labeled 'normal'."""
    label = F.col("label")
    counts = [F.count_if(label == name).alias(name) for name in ["normal", *ATTACK_LABELS]]
    not_normal = F.count_if(label.isNull() | (label != "normal"))
    return flows.agg(F.count(F.lit(1)).alias("total"), *counts, not_normal.alias("_other")).select(
        "total", "normal", *ATTACK_LABELS, _pct(F.col("_other"), F.col("total")).alias("pct_anomalous")
    )


def quality_report(flows: DataFrame, volume_columns: Sequence[str] = VOLUME_COLUMNS) -> DataFrame:
    """The full ingest report as one long table: (section, name, metric, value DOUBLE)."""
    columns = list(flows.columns)
    wide = flows.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns],
        *_numeric_aggs(volume_columns),
    )
    entries = ["'overview', 'rows', 'count', CAST(`__rows` AS DOUBLE)"]
    entries += [f"'nulls', '{c}', 'count', CAST(`{c}__nulls` AS DOUBLE)" for c in columns]
    entries += [
        f"'numeric', '{c}', '{m}', CAST(`{c}__{m}` AS DOUBLE)"
        for c in volume_columns
        for m in NUMERIC_METRICS
    ]
    fixed = wide.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (section, name, metric, value)"
    )
    labels = profile_labels(flows)
    label_rows = labels.select(
        F.lit("label").alias("section"),
        F.col("label").alias("name"),
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("metric"), F.col("count").cast("double").alias("value")),
                F.struct(F.lit("pct").alias("metric"), F.col("pct").alias("value")),
            )
        ).alias("m"),
    ).select("section", "name", "m.metric", "m.value")
    return fixed.unionByName(label_rows)
