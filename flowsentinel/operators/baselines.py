"""How hosts usually behave: daily volume against the week before, and contact rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 7
MIN_CONTACTS = 3


def host_daily_baseline(parsed: DataFrame) -> DataFrame:
    """Each source's traffic per UTC day beside its own preceding seven days.

    Flows are summed per (source, day, peer) first, so a busy source is spread
    over its peers and the windows see at most one row per day.  Days without
    rows count as 0; days before the first one of the table are left out.
    """
    rows = parsed.where(F.col("timestamp").isNotNull() & F.col("src_ip").isNotNull()).withColumn(
        "day", F.to_date("timestamp"))
    per_peer = rows.groupBy("src_ip", "day", "dst_ip").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes_sent").alias("bytes_sent"))
    first_contact = F.min("day").over(Window.partitionBy("src_ip", "dst_ip"))
    daily = per_peer.withColumn("is_new", F.col("dst_ip").isNotNull() & (F.col("day") == first_contact)).groupBy(
        "src_ip", "day").agg(
        F.sum("flows").alias("flows"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"),
        F.count("dst_ip").alias("peers"), F.count_if("is_new").alias("new_peers"))

    before = Window.partitionBy("src_ip").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    first_day = rows.agg(F.min("day")).scalar()
    days = F.least(F.lit(BASELINE_DAYS), F.date_diff("day", first_day))
    compared = daily.select(
        "*", days.alias("baseline_days"), F.sum("bytes_sent").over(before).alias("_sum"),
        F.max("bytes_sent").over(before).alias("_max"), F.count("day").over(before).alias("_active"))
    some = F.col("baseline_days") > 0
    quiet_day = F.when(F.col("_active") < F.col("baseline_days"), F.lit(0).cast("bigint"))
    return compared.select(
        "src_ip", "day", "flows", "bytes_sent", "peers", "new_peers", "baseline_days",
        F.when(some, F.coalesce("_sum", F.lit(0)) / F.col("baseline_days")).alias("baseline_mean"),
        F.when(some, F.greatest("_max", quiet_day)).alias("baseline_max"),
    ).withColumn("change_ratio", F.when(F.col("baseline_mean") != 0, F.col("bytes_sent") / F.col("baseline_mean")))


def periodic_contacts(parsed: DataFrame) -> DataFrame:
    """How steady the gaps between contacts are, per source and destination with three contacts or more.

    Flows in the same second are one contact, so a pair has at most one row per
    second before its gaps are taken, and one row per distinct gap after.
    """
    pair = ["src_ip", "dst_ip"]
    contacts = parsed.dropna(subset=["timestamp", *pair]).groupBy(*pair, "timestamp").agg(
        F.sum("bytes_sent").alias("bytes"))
    seconds = F.unix_seconds("timestamp")
    gap = seconds - F.lag(seconds).over(Window.partitionBy(*pair).orderBy("timestamp"))
    gaps = contacts.withColumn("gap", gap).groupBy(*pair, "gap").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.sum("bytes").alias("bytes"))
    pairs = gaps.groupBy(*pair).agg(
        F.sum("n").alias("contacts"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.percentile("gap", 0.5, F.col("n")).alias("median_gap_seconds"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes_sent")).where(F.col("contacts") >= MIN_CONTACTS)
    away = F.abs(F.col("gap") - F.col("median_gap_seconds"))
    kept = pairs.columns[2:]
    return gaps.join(pairs, pair).groupBy(*pair, *kept).agg(
        F.percentile(away, 0.5, F.col("n")).alias("gap_deviation_seconds")
    ).select(*pair, "contacts", "first_seen", "last_seen", "median_gap_seconds", "gap_deviation_seconds",
             "total_bytes_sent")
