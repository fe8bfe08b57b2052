"""Repeated runs of lines: the first copy of a run stays, later ones are deleted.

Lines become ids, and prefix doubling names every stretch of 1, 2, 4, ... lines,
so that equal names mean equal text, as equal prefixes do in a suffix array. Two
overlapping stretches name a run of any length. Lines that occur once end every
run and drop out at the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchpost.llm.storage import stored

MIN_WORDS = 50


def row_key(id_col: str, text_col: str) -> Column:
    """Digest that tells rows apart; rows that agree in id and text are treated alike."""
    return F.unhex(F.md5(F.concat_ws("|", id_col, text_col)))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"),
                       F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    words = F.regexp_count("line", F.lit(r"[^\s\p{Z}]+"))
    return rows.select("id", "key", "pos", F.unhex(F.md5("line")).alias("name"), words.alias("words"))


def _repeated(lines: DataFrame) -> DataFrame:
    """Lines whose text occurs more than once, with the number of the run they stand in."""
    again = lines.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    in_doc = Window.partitionBy("key").orderBy("pos")
    return (lines.join(again, "name").dropDuplicates(["key", "pos"])
            .withColumn("run", F.col("pos") - F.row_number().over(in_doc)))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs: ``key, first, last`` (line places, from 0).

    For every line that occurs more than once, the shortest runs of such lines
    with ``min_words`` words that start and that end there are compared with all
    others; together they cover a longer run to its last line. Copies that overlap
    or touch are one longer run. The first copy is the one in the smallest id.
    """
    run = Window.partitionBy("key", "run").orderBy("pos")
    lines = _repeated(_lines(docs, id_col, text_col)).withColumn("before", F.sum("words").over(run) - F.col("words"))
    after = F.col("before") + F.col("words")
    ahead = Window.partitionBy("key", "run").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("key", "run").orderBy("after").rangeBetween(1 - min_words, 0)
    lines = (lines.withColumn("after", after).withColumn("last", F.max("pos").over(ahead))
             .withColumn("starts", F.max("after").over(ahead) - F.col("before") >= min_words)
             .withColumn("first", F.min("pos").over(behind))
             .withColumn("total", F.col("after") - F.min("before").over(behind))
             # Without its last line such a run is too short if it is also the shortest from its start.
             .withColumn("ends", (F.col("total") >= min_words) & (F.col("total") - F.col("words") >= min_words))
             .drop("before", "after", "total", "words"))
    # A run has at least one word in all but its blank lines; names cover the longest run there is.
    lines = stored(lines)
    ahead_size, behind_size = F.col("last") - F.col("pos") + 1, F.col("pos") - F.col("first") + 1
    longest = lines.agg(F.greatest(F.max(F.when(F.col("starts"), ahead_size)), F.max(F.when(F.col("ends"), behind_size)))).first()[0] or 1
    levels = longest.bit_length()
    column = lambda k: f"name_{k}" if k else "name"
    for k in range(1, levels):
        following = F.lead(column(k - 1), 1 << (k - 1)).over(run)
        lines = lines.withColumn(column(k), F.unhex(F.md5(F.concat(column(k - 1), following))))
    level = lambda size: F.floor(F.log2(size.cast("double"))).cast("int")
    width = lambda size: F.pow(F.lit(2), level(size)).cast("int")
    names = F.array(*[column(k) for k in range(levels)])
    # The name of the stretch that ends at a line stands at the stretch's first line.
    ended = F.coalesce(*[F.when(level(behind_size) == k, F.lag(column(k), (1 << k) - 1).over(run)) for k in range(levels)])
    named = lines.select("id", "key", "pos", "first", "last", "starts", "ends", names.alias("names"), ended.alias("ended"))
    # Two stretches name a run: one is known at the line itself, the other is looked up at its place.
    ways = F.array(
        F.when(F.col("starts"), F.struct("pos", "last", ahead_size.alias("size"), F.col("names")[level(ahead_size)].alias("head"),
                                         F.lit(None).cast("binary").alias("tail"), (F.col("last") - width(ahead_size) + 1).alias("place"))),
        F.when(F.col("ends"), F.struct(F.col("first").alias("pos"), F.col("pos").alias("last"), behind_size.alias("size"),
                                       F.lit(None).cast("binary").alias("head"), F.col("ended").alias("tail"), F.col("first").alias("place"))))
    ways = named.where(F.col("starts") | F.col("ends")).select("id", "key", F.explode(F.filter(ways, lambda w: w.isNotNull())).alias("way"))
    places = named.select("key", F.col("pos").alias("place"), "names")
    other = F.col("names")[level(F.col("size"))]
    runs = ways.select("id", "key", "way.*").join(places, ["key", "place"]).select("id", "key", "pos", "last", F.md5(F.concat(
        F.coalesce("head", other), F.coalesce("tail", other), F.col("size").cast("string").cast("binary"))).alias("content"))
    first = runs.groupBy("content").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "pos")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = runs.join(first, "content").where((F.col("key") != F.col("first.key")) | (F.col("pos") != F.col("first.pos")))
    in_doc = Window.partitionBy("key").orderBy("pos", "last")
    reached = F.max("last").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select("key", "pos", "last").distinct()
            .withColumn("new", (F.col("pos") > F.coalesce(reached, F.lit(-2)) + 1).cast("int"))
            .withColumn("number", F.sum("new").over(in_doc))
            .groupBy("key", "number").agg(F.min("pos").alias("first"), F.max("last").alias("last"))
            .select("key", "first", "last"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Text of every document without later copies of runs: ``doc_id, text, n_lines, n_deleted, runs``.

    ``runs`` holds the deleted places of the original text. Null texts stay
    null and have no lines. A document whose lines are all later copies gets an
    empty text.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (r["first"] <= i) & (i <= r["last"])))
    return rows.join(runs, "key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0)).alias("n_deleted"),
        F.coalesce("runs", F.array().cast("array<struct<first: int, last: int>>")).alias("runs"))
