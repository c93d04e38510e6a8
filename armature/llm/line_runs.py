"""Repeated runs of lines, found with a suffix array over line ids.

Every document is a sequence of line ids. Prefix doubling sorts the suffixes
of all sequences by their first line, then by their first two, four and so on;
only suffixes that still share their prefix with another go on. Suffixes that
agree in their first n lines form an interval of the suffix array. Its first
member, the earliest in the corpus, is kept, and the run is deleted from all
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.llm.columns import unused_name
from armature.llm.store import stored

WORD = r"[^\s]+"
BLANKS = " \t\r\f\v"


def _windows(words: str, least: int):
    """Shortest runs of at least ``least`` words that start, and that end, at each line: ``at`` and ``depth``."""
    def depth(run):
        """Lines needed, from the first of ``run`` on; missing if all of them have too few words."""
        end = F.aggregate(run, F.struct(F.lit(0).alias("lines"), F.lit(0).alias("sum")), lambda got, n: F.when(
            got["sum"] >= least, got).otherwise(F.struct((got["lines"] + 1).alias("lines"), (got["sum"] + n).alias("sum"))))
        return F.when(end["sum"] >= least, end["lines"])

    forward = F.transform(words, lambda _, i: F.struct(i.alias("at"), depth(F.slice(words, i + 1, least)).alias("depth")))
    start = lambda i: F.greatest(i - least + 2, F.lit(1))
    back = F.transform(words, lambda _, i: depth(F.reverse(F.slice(words, start(i), i - start(i) + 2))))
    backward = F.transform(back, lambda d, i: F.struct((i - d + 1).alias("at"), d.alias("depth")))
    return F.filter(F.array_distinct(F.concat(forward, backward)), lambda w: w["depth"].isNotNull())


def suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """``level``, ``row``, ``at``, ``rank``: order of the suffix at each line by its first 2^level lines.

    Lists suffixes that share those lines with another, for each power of two up
    to ``depth``. ``lines`` has ``row``, ``at`` and ``line``. Ranks are dealt to
    distinct prefixes in sorted order, so a line that fills a third of the
    corpus is one entry of the sort.
    """
    now, level, found = lines.select("row", "at", F.col("line").alias("first"), F.lit(0).cast("long").alias("second")), 0, []
    while True:
        prefixes = now.groupBy("first", "second").agg(F.count("*").alias("n")).where("n > 1")
        ranked = stored(prefixes.sort("first", "second").select("first", "second", F.monotonically_increasing_id().alias("rank")), "prefixes")
        ranks = stored(now.join(ranked, ["first", "second"]).select(F.lit(level).alias("level"), "row", "at", "rank"), "ranks")
        found.append(ranks)
        if 2 << level > depth or ranks.isEmpty():
            break
        following = ranks.select("row", (F.col("at") - (1 << level)).alias("at"), F.col("rank").alias("second"))
        now = ranks.select("row", "at", F.col("rank").alias("first")).join(following, ["row", "at"])
        level += 1
    out = found[0]
    for ranks in found[1:]:
        out = out.union(ranks)
    return out


def repeated_lines(documents: DataFrame, least: int = 5) -> DataFrame:
    """``row`` and the sorted line numbers ``repeated`` of documents with runs to delete.

    A line is to go if it stands in a run of lines with ``least`` words or more
    that occurs before, in a document with a smaller id or further up in the same
    one. Lines are compared without the white space around them; blank ones are
    no part of a run. The first occurrence of a run is never touched.
    """
    split = F.split("text", "\n")
    counted = F.transform(split, lambda x, i: F.struct(i.alias("number"), F.xxhash64(F.btrim(x, F.lit(BLANKS))).alias("line"),
                                                       F.regexp_count(x, F.lit(WORD)).alias("words")))
    sequences = (documents.where("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                                                            F.filter(counted, lambda x: x["words"] > 0).alias("lines"))
                 .dropDuplicates(["row"]).withColumn("windows", _windows(F.col("lines.words"), least)))
    sequences = stored(sequences, "sequences")
    lines = sequences.select("row", F.posexplode("lines.line").alias("at", "line"))
    windows = (sequences.select("doc_id", "row", F.explode("windows").alias("w")).select("doc_id", "row", "w.at", "w.depth")
               .withColumn("level", F.floor(F.log2("depth")).cast("int")))
    ranks = suffix_ranks(lines, least)
    ends = ranks.select("level", "row", F.col("at").alias("end"), F.col("rank").alias("end_rank"))
    # Two overlapping prefixes of a power of two settle any depth between.
    shared = windows.join(ranks, ["level", "row", "at"]).withColumn("end", F.expr("at + depth - shiftleft(1, level)"))
    single = shared.where("at = end").withColumn("end_rank", F.col("rank"))
    double = shared.where("at <> end").join(ends, ["level", "row", "end"]).select(single.columns)
    shared = stored(single.union(double).select("depth", "rank", "end_rank", "doc_id", "row", "at"), "intervals")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "at")
    interval = ["depth", "rank", "end_rank"]
    # Written out, so that the join below can split an interval that many documents are in.
    firsts = stored(shared.groupBy(*interval).agg(F.min(place).alias("first")), "firsts")
    later = shared.join(firsts, interval).where(place != F.col("first"))
    gone = (later.select("row", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("depth") - 1)).alias("at"))
            .groupBy("row").agg(F.collect_set("at").alias("places")))
    numbers = F.transform(F.array_sort("places"), lambda at: F.get("lines.number", at))
    return gone.join(sequences.select("row", "lines"), "row").select("row", numbers.alias("repeated"))


def without_repeats(documents: DataFrame, least: int = 5, column: str = "deleted_lines") -> DataFrame:
    """``documents`` with repeated runs deleted from ``text``, and in ``column`` how many lines went.

    All rows stay; a text of which nothing is left is empty and a missing one
    stays missing. Rows that repeat an id and a text are one document and are
    cleaned alike.
    """
    row = unused_name(documents, "row")
    repeated, flagged = f"{row}_repeated", f"{row}_flags"
    marked = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    found = repeated_lines(documents, least).select(F.col("row").alias(row), F.col("repeated").alias(repeated))
    # One flag per line up to the last repeated one, so that each line is looked up in constant time.
    flags = F.flatten(F.transform(repeated, lambda n, i: F.concat(
        F.array_repeat(F.lit(False), (n - F.coalesce(F.get(repeated, i - 1), F.lit(-1)) - 1).cast("int")), F.array(F.lit(True)))))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.get(flagged, i), F.lit(False)))
    return (marked.join(found, row, "left").withColumn(flagged, flags)
            .withColumn("text", F.when(F.col(repeated).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .withColumn(column, F.coalesce(F.size(repeated), F.lit(0)))
            .select(*[c for c in documents.columns if c != column], column))
