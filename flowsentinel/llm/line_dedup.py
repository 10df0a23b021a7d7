"""Removes lines that repeat an earlier line of the corpus, exactly or up to a few edits.

Of equal lines, the one that comes first by (doc_id, line number) stays.  A long
line also goes if it is near an earlier line that stays; how many edits that
allows grows with the length of the shorter line (``CLASSES``).  Candidates are
found by segments: a line has one more of them than edits are allowed, so any
line that near contains at least one unchanged, close to its place from the
start or from the end.  Each line offers its own segments under a bucket of
lengths, and looks up the substrings that could match those of equally long and
slightly shorter lines.  What is found is verified by its edit distance.

Everything runs in DataFrame expressions.  Only hashes travel through the join.
Null texts have no lines and blank lines always stay.  Rows that agree in
doc_id and text count as one document and keep the same lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.session import materialize

# From which length on how many edits are allowed, and the width of a bucket of lengths there, which is no
# smaller than the edits and divides both ends of the class. Shorter lines are only compared for equality.
CLASSES = [(24, 1, 8), (64, 2, 16), (128, 3, 16), (256, 4, 32), (512, 6, 32), (1024, 8, 64)]
MIN_FUZZY_CHARS = CLASSES[0][0]
# Letters that are counted to compare lines before any text is: a replaced letter changes two counts by one, one that
# is put in or left out changes one count.
COUNTED_LETTERS = "etaoinsrhldcumfpgwybvkzj"
# A stored id list of up to this many rows (some 30 MB) is broadcast; a longer one is joined by shuffling.
BROADCAST_ROWS = 1_000_000

# Stretches of a line that are sought, near their place, in the other before the distance is computed.
STRETCHES = 8

LINE = ["hash", "size"]
WHITE_SPACE = " \t\r\v\f"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank, with its place and what identifies it."""
    # Lengths are taken inside the explode, or each use of one would count the characters again.
    sized = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("line"), F.length(line).alias("size")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(sized).alias("line_no", "found"))
    return rows.where(F.trim("found.line", F.lit(WHITE_SPACE)) != "").select(
        F.struct("doc_id", "text_hash", "line_no").alias("place"),
        F.xxhash64("found.line").alias("hash"), "found.size", "found.line")


def _per_class(size: Column, value: Callable[[int, int], Column]) -> Column:
    """``value`` of the edits and bucket width that hold for a length; null for short lines."""
    out = F.lit(None)
    for least, edits, width in CLASSES:
        out = F.when(size >= least, value(edits, width)).otherwise(out)
    return out


def allowed_edits(size: Column) -> Column:
    return _per_class(size, lambda edits, width: F.lit(edits))


def _slots(edits: int, sought: bool) -> Column:
    """Where segments stand: at ``end`` times the line's length plus ``count`` segments plus ``shift``."""
    slots = []
    for number in range(edits + 1):
        # So many edits can lie before the segment, and so many behind it; the nearer end moves it less.
        before, behind = number, edits - number
        end, count, most = (0, number, before) if before <= behind else (1, -behind - 1, behind)
        slots += [(number, end, count, shift) for shift in (range(-most, most + 1) if sought else [0])]
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("number", "end", "count", "shift"), s)]) for s in slots])


def _letter_counts() -> Column:
    """Letter counts of a line modulo 4, two bits each, that differ in as many bits as the counts do around the circle."""
    out = F.lit(0).cast("bigint")
    for place, letter in enumerate(COUNTED_LETTERS):
        count = (F.col("size") - F.length(F.replace("line", F.lit(letter), F.lit("")))) % 4
        out = out.bitwiseOR(F.shiftleft(count.bitwiseXOR(F.shiftright(count, 1)).cast("bigint"), 2 * place))
    return out


def _keys(length: str, sought: bool) -> Column:
    """Hashes of a line's substrings at the places of segments in lines of the bucket that ``length`` is in."""
    bucket, segment = F.col(f"{length}_bucket"), F.col(f"{length}_segment")
    return F.transform(_per_class(F.col(length), lambda edits, width: _slots(edits, sought)), lambda s: F.xxhash64(
        s["number"], bucket, F.substring("line", s["end"] * F.col("size") + s["count"] * segment + s["shift"] + 1, segment)))


def _with_keys(lines: DataFrame) -> DataFrame:
    """``lines`` plus the keys that each offers (``own``) and looks up (``sought``); null for short lines."""
    def bucketed(rows: DataFrame, length: str) -> DataFrame:
        size = F.col(length)
        rows = rows.withColumn(f"{length}_bucket", _per_class(size, lambda edits, width: size - size % width))
        return rows.withColumn(f"{length}_segment", F.floor(
            F.col(f"{length}_bucket") / (allowed_edits(size) + 1)).cast("int"))

    # The longest line of the bucket below may be near enough, too.
    rows = bucketed(bucketed(lines, "size").withColumn("below", F.col("size_bucket") - 1), "below")
    near = F.col("size") - F.col("below") <= allowed_edits(F.col("below"))
    return rows.select(*lines.columns, _keys("size", False).alias("own"), F.concat(
        _keys("size", True), F.when(near, _keys("below", True)).otherwise(F.array().cast("array<bigint>"))).alias("sought"))


def within_edits(a: Column, b: Column, max_edits: int | Column) -> Column:
    """Whether the edit distance of two texts is at most ``max_edits``."""
    return F.call_function("levenshtein", a, b, max_edits if isinstance(max_edits, Column) else F.lit(max_edits)) >= 0


def _segment(size: Column, number: int, count: int) -> tuple[Column, Column]:
    """(start from 1, length) of a segment of a line of ``size`` characters."""
    start = F.floor(size * number / count).cast("int")
    return start + 1, F.floor(size * (number + 1) / count).cast("int") - start


def may_be_within(a: Column, b: Column, max_edits: int | Column) -> Column:
    """Whether all but ``max_edits`` stretches of ``a`` occur in ``b`` near their place, as they must."""
    missing = F.lit(0)
    for number in range(STRETCHES):
        start, width = _segment(F.length(a), number, STRETCHES)
        around = F.substring(b, F.greatest(start - max_edits, F.lit(1)), width + max_edits * 2)
        missing = missing + (~F.contains(around, F.substring(a, start, width))).cast("int")
    return missing <= max_edits


def _small(ids: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if its row count allows it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _lines_with_shared_keys(lines: DataFrame) -> DataFrame:
    """(hash, size, line, letters) of distinct long lines that look up a key another line looks up, too.

    What a line offers is among what it looks up, so no line near another is missing.
    """
    same_key = Window.partitionBy("key")
    keys = _with_keys(lines.where(F.col("size") >= MIN_FUZZY_CHARS).select(*LINE, "line")).select(*LINE, F.explode("sought").alias("key"))
    shared = keys.select(*LINE, F.min("hash").over(same_key).alias("low"), F.max("hash").over(same_key).alias("high"))
    wanted = materialize(shared.where(F.col("low") < F.col("high")).select(*LINE).distinct(), "line-candidates")
    merged = lines.join(_small(wanted), LINE).groupBy(*LINE).agg(F.first("line").alias("line"))
    return materialize(merged.withColumn("letters", _letter_counts()), "line-candidate-texts")


def _near_pairs(lines: DataFrame) -> DataFrame:
    """(hash, size, other_hash, other_size) of distinct lines that are near each other, the shorter one first."""
    distinct = _lines_with_shared_keys(lines)
    long = _with_keys(distinct.select(*LINE, "letters", "line"))
    offered = long.select(*LINE, "letters", F.explode("own").alias("key"))
    sought = long.select(*(F.col(c).alias(f"other_{c}") for c in (*LINE, "letters")), F.explode("sought").alias("key"))
    apart = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters")))
    edits = allowed_edits(F.col("size"))
    found = offered.join(sought, "key").where(
        F.col("size").between(F.col("other_size") - edits, F.col("other_size"))
        & ((F.col("size") < F.col("other_size")) | (F.col("hash") < F.col("other_hash")))
        & (apart <= edits * 2 - (F.col("other_size") - F.col("size")))
    ).select(*LINE, "other_hash", "other_size")
    pairs = materialize(found.distinct(), "line-pairs")
    ends = F.explode(F.array(F.struct("hash", "size"), F.struct(F.col("other_hash").alias("hash"),
                                                                 F.col("other_size").alias("size"))))
    wanted = materialize(pairs.select(ends.alias("end")).select("end.*").distinct(), "line-ids")
    texts = materialize(distinct.select(*LINE, "line").join(_small(wanted), LINE), "line-texts")
    other = texts.select(F.col("hash").alias("other_hash"), F.col("size").alias("other_size"), F.col("line").alias("other"))
    return (pairs.join(texts, LINE).join(other, ["other_hash", "other_size"])
            .where(F.when(may_be_within(F.col("line"), F.col("other"), edits),
                          within_edits(F.col("line"), F.col("other"), edits)).otherwise(False))
            .select(*LINE, "other_hash", "other_size"))


def _near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(hash, size) of lines that are near an earlier line that stays."""
    first = distinct.select(F.struct(*LINE).alias("id"), "first")
    pairs = _near_pairs(lines).select(
        F.struct(*LINE).alias("a"), F.struct(F.col("other_hash").alias("hash"), F.col("other_size").alias("size")).alias("b"))
    placed = (pairs.join(first.select(F.col("id").alias("a"), F.col("first").alias("a_first")), "a")
              .join(first.select(F.col("id").alias("b"), F.col("first").alias("b_first")), "b"))
    later = F.col("a_first") > F.col("b_first")
    open_pairs = materialize(placed.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("later"),
                                           F.when(later, F.col("b")).otherwise(F.col("a")).alias("earlier")), "near-lines")
    gone = open_pairs.select("later").limit(0)
    # A line without an earlier one near it stays, and what is near it goes; then the rest is looked at again.
    while not open_pairs.isEmpty():
        stay = open_pairs.select("earlier").distinct().join(
            open_pairs.select(F.col("later").alias("earlier")), "earlier", "left_anti")
        found = materialize(open_pairs.join(stay, "earlier", "left_semi").select("later").distinct(), "near-gone")
        gone = gone.unionByName(found)
        open_pairs = materialize(open_pairs.join(found, "later", "left_anti").join(
            found.select(F.col("later").alias("earlier")), "earlier", "left_anti"), "near-lines")
    return gone.select("later.*")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed): per document that has any, the numbers from 0 of its repeated lines, sorted."""
    lines = _lines(docs)
    distinct = materialize(lines.groupBy(*LINE).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")), "lines")
    near = _near_lines(lines, distinct).withColumn("near", F.lit(True))
    marked = (distinct.select(*LINE, "first", "times").join(near, LINE, "left")
              .where((F.col("times") > 1) | F.col("near")).drop("times"))
    gone = lines.select("place", *LINE).join(marked, LINE).where(
        F.col("near").isNotNull() | (F.col("place") != F.col("first")))
    return gone.groupBy("place.doc_id", "place.text_hash").agg(
        F.array_sort(F.collect_set("place.line_no")).alias("removed"))


def _with_removed(docs: DataFrame) -> DataFrame:
    """(doc, removed): each row of ``docs`` as a struct, whatever its columns are called, and its repeated lines."""
    same = (F.xxhash64("doc.text") == F.col("text_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    return docs.select(F.struct("*").alias("doc")).join(repeated_lines(docs), same, "left").select(
        "doc", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def removed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed_lines) of every row of ``docs`` (doc_id, text)."""
    return _with_removed(docs.select("doc_id", "text")).select(
        "doc.doc_id", F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).alias("n_lines"),
        F.size("removed").alias("n_removed"), F.col("removed").alias("removed_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; a document may be left with an empty text."""
    lines, removed = F.split("doc.text", "\n"), F.col("removed")
    # The stretches between removed lines, each copied at once.
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), removed), F.concat(removed, F.array(F.size(lines))),
                           lambda a, b: F.struct((a + 2).alias("start"), (b - a - 1).alias("length")))
    left = F.array_join(F.flatten(F.transform(stretches, lambda s: F.slice(F.col("lines"), s["start"], s["length"]))), "\n")
    text = F.when(F.size("removed") > 0, left).otherwise(F.col("doc.text"))
    return _with_removed(docs).withColumn("lines", lines).select(
        *[(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])
