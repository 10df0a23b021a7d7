"""Which networks stand out, which hosts changed, and which ports are used together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.functions.addresses import IPV4_PATTERN, ipv4_number, ipv4_text
from flowsentinel.session import materialize

HEAVY_PERCENT = 1
PREFIX_BITS = (32, 24, 16, 8)

# The 95 % point of the largest excess of a series without a shift (Kolmogorov's distribution).
SHIFT_SCORE = 1.36
BASKET_PERCENT = 1


def heavy_address_prefixes(flows: DataFrame, percent: int = HEAVY_PERCENT) -> DataFrame:
    """Networks and hosts that send at least ``percent`` of all flows, less what longer heavy prefixes in them send.

    Flows are counted per address once.  Each level then leaves out the addresses
    of heavy prefixes found before; there are at most 100 / ``percent`` of these.
    """
    counts = materialize(
        flows.where(F.col("src_ip").rlike(IPV4_PATTERN)).groupBy("src_ip").agg(F.count(F.lit(1)).alias("flows"))
        .select(ipv4_number(F.col("src_ip")).alias("address"), "flows"), "address-flows")
    total = counts.agg(F.coalesce(F.sum("flows"), F.lit(0))).first()[0]

    def block(bits: int):
        return F.col("address") - F.col("address") % (1 << (32 - bits))

    rest, heavy = counts, []
    for bits in PREFIX_BITS:
        found = rest.groupBy(block(bits).alias("low")).agg(F.sum("flows").alias("own")).where(
            F.col("own") * 100 >= percent * total).collect()
        heavy += [(bits, row.low, row.own) for row in found]
        if found:
            rest = rest.where(~block(bits).isin([row.low for row in found]))
    found = F.broadcast(flows.sparkSession.createDataFrame(heavy, "bits int, low bigint, own_flows bigint"))
    levels = F.array(*[F.struct(F.lit(bits).alias("bits"), block(bits).alias("low")) for bits in PREFIX_BITS])
    return counts.select("flows", F.inline(levels)).join(found, ["bits", "low"]).groupBy("bits", "low", "own_flows").agg(
        F.sum("flows").alias("flows")).select(
        F.concat(ipv4_text(F.col("low")), F.lit("/"), F.col("bits").cast("string")).alias("prefix"), "own_flows", "flows",
        (F.col("own_flows") / F.lit(total)).alias("share"))


def changed_hosts(parsed: DataFrame, min_score: float = SHIFT_SCORE) -> DataFrame:
    """Sources whose daily number of flows shifted for good, and the first day after the shift.

    ``excess`` after k days is what a source sent by then beyond an even share of
    its total.  It is largest where the shift lies.  Between active days it only
    falls, so the days before and after these are enough to find its extremes.
    """
    daily = materialize(
        parsed.dropna(subset=["timestamp", "src_ip"]).groupBy("src_ip", F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("flows")), "daily-flows")
    first, length = daily.agg(F.min("day"), F.date_diff(F.max("day"), F.min("day")) + 1).first()
    source, in_order = Window.partitionBy("src_ip"), Window.partitionBy("src_ip").orderBy("day")
    first, days = F.lit(first).cast("date"), F.lit(length).cast("bigint")
    series = daily.select(
        "src_ip", "flows", F.date_diff("day", first).cast("bigint").alias("before"), F.sum("flows").over(in_order).alias("so_far"),
        F.sum("flows").over(source).alias("total"), F.sum(F.col("flows") * F.col("flows")).over(source).alias("squares"))
    splits = F.array(F.struct(F.col("before").alias("k"), (F.col("so_far") - F.col("flows")).alias("sent")),
                     F.struct((F.col("before") + 1).alias("k"), F.col("so_far").alias("sent")))
    # Whole numbers, so that ties are exact.
    excess = F.abs(days * F.col("sent") - F.col("k") * F.col("total"))
    best = series.select("src_ip", "total", "squares", F.inline(splits)).where("k > 0").groupBy(
        "src_ip", "total", "squares").agg(
        F.max(F.struct(excess.alias("excess"), (-F.col("k")).alias("k"), "sent")).alias("best"))
    k, sent = -F.col("best.k"), F.col("best.sent")
    spread = F.sqrt(days * F.col("squares") - F.col("total") * F.col("total"))
    return best.where(spread > 0).select(
        "src_ip", F.date_add(first, k.cast("int")).alias("change_day"), (sent / k).alias("mean_before"),
        F.try_divide(F.col("total") - sent, days - k).alias("mean_after"),
        (F.col("best.excess") / (spread * F.sqrt(days))).alias("score")).where(F.col("score") > min_score)


def ports_used_together(parsed: DataFrame, percent: int = BASKET_PERCENT) -> DataFrame:
    """Sets of two or more ports that at least ``percent`` of the port sets of a source and hour contain."""
    baskets = materialize(
        parsed.dropna(subset=["timestamp", "src_ip", "dst_port"])
        .groupBy("src_ip", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.collect_set("dst_port").alias("items"))
        .where(F.size("items") > 1).select("items"), "port-baskets")
    total = baskets.count()
    # Half a basket less than the least whole number keeps rounding from moving the bound.
    least = max(math.ceil(total * percent / 100) - 0.5, 0) / max(total, 1)
    found = FPGrowth(itemsCol="items", minSupport=least).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("ports"), F.col("freq").alias("baskets"), (F.col("freq") / F.lit(total)).alias("share"))
