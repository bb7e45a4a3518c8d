"""Removal of passages that many documents share, by content-defined line chunks.

Lines are hashed, and a rolling hash over two neighbouring line hashes shows
where a stretch of shared lines begins and ends: a chunk boundary lies between
two lines that follow each other nowhere else, or less often than one of them
occurs.  Boundaries depend on the lines of the whole corpus and not on their
position, so a passage is cut alike wherever it stands in a text.  Passages of enough words, made of neighbouring chunks,
that occur again in the corpus are removed from all but their first place,
after their bytes were compared.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.support import WORD_PATTERN, attach_groups, free_name, stored
from pitwall.sources.tables import read_table

MIN_WORDS = 50
"""Fewest words of a repeated passage for its removal; shorter ones (headings, greetings) stay."""


def _lines(docs: DataFrame, seed: int) -> DataFrame:
    """One row per document and line: position ``i``, hash ``h`` and number of ``words``."""
    line = lambda x: F.struct(F.xxhash64(x, F.lit(seed)).alias("h"), F.regexp_count(x, F.lit(WORD_PATTERN)).alias("words"))
    hashed = docs.select("doc", F.transform(F.split("text", "\n"), line).alias("lines"))
    return hashed.select("doc", F.posexplode("lines").alias("i", "line")).select("doc", "i", "line.*")


def _chunks(lines: DataFrame) -> DataFrame:
    """Chunks of repeated lines: ``start`` line, number of ``lines`` and ``words``, and ``hash``.

    Lines that occur once are left out first, as no repeated chunk holds them.
    ``tied`` tells whether the line before and the chunk's first line follow
    each other elsewhere too.  No task gets all copies of a very common line.
    """
    often = lambda rows, c, n: stored(rows.groupBy(c).agg(F.count("*").alias(n)).where(F.col(n) > 1))
    along = Window.partitionBy("doc").orderBy("i")
    counted = attach_groups(lines, often(lines, "h", "n_line"), "h", "n_line", "doc")
    shared = counted.where("n_line is not null").distinct()  # rows of a document that is stored twice count once
    follows = F.lag("i").over(along) == F.col("i") - 1
    linked = stored(
        shared.withColumns(
            {
                "link": F.when(follows, F.xxhash64(F.lag("h").over(along), "h")).otherwise(F.xxhash64("doc", "i")),
                "n_line": F.greatest(F.lag("n_line").over(along), "n_line"),
            }
        )
    )
    tied = attach_groups(linked, often(linked, "link", "n_link"), "link", "n_link", "doc")
    return (
        tied.withColumn("start", F.when(F.coalesce(F.col("n_link") < F.col("n_line"), F.lit(True)), F.col("i")))
        .withColumn("start", F.max("start").over(along))
        .groupBy("doc", "start")
        .agg(
            F.count("*").cast("int").alias("lines"),
            F.sum("words").alias("words"),
            F.bool_or((F.col("i") == F.col("start")) & F.col("n_link").isNotNull()).alias("tied"),
            F.bit_xor(F.xxhash64("h", F.col("i") - F.col("start"))).alias("hash"),
        )
    )


def _passages(chunks: DataFrame, min_words: int) -> DataFrame:
    """Chunks in runs of at least ``min_words`` words, each with the shortest passages of that size from and up to it.

    A run holds chunks that follow each other elsewhere too.  A passage spans
    the lines from ``low`` to before ``high``; equal ``keys`` mean equal
    passages.  Chunks without words neither open nor end one.  Chunks without
    a passage of their own get keys that no other has.
    """
    along = Window.partitionBy("doc").orderBy("start")
    run = Window.partitionBy("doc", "run")
    opens = ~F.col("tied") | (F.col("start") != F.lag(F.col("start") + F.col("lines"), 1, -1).over(along))
    runs = (
        chunks.withColumn("opens", opens.cast("int"))
        .withColumn("run", F.sum("opens").over(along))
        .withColumn("run_words", F.sum("words").over(run))
        .where(F.col("run_words") >= min_words)
        .withColumn("upto", F.sum("words").over(run.orderBy("start")))
        .withColumn("before", F.col("upto") - F.col("words"))
    )
    part = F.when(F.col("words") > 0, F.struct("hash", "start", (F.col("start") + F.col("lines")).alias("end")))
    ahead = F.collect_list(part).over(run.orderBy("before").rangeBetween(0, min_words - 1))
    behind = F.collect_list(part).over(run.orderBy("upto").rangeBetween(1 - min_words, 0))

    def passage(parts):
        low = F.get(parts, 0)["start"]
        content = F.transform(parts, lambda x: F.struct(x["hash"], x["start"] - low))
        keys = F.struct(F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b"))
        return F.struct(low.alias("low"), F.element_at(parts, -1)["end"].alias("high"), keys.alias("keys"))

    worded = F.col("words") > 0
    unlike = F.struct(F.xxhash64("doc", "start").alias("a"), F.xxhash64("start", "doc").alias("b"))
    alone = F.struct(F.col("start").alias("low"), (F.col("start") + F.col("lines")).alias("high"), unlike.alias("keys"))
    found = F.array_compact(
        F.array(
            F.when(worded & (F.col("run_words") - F.col("before") >= min_words), passage(F.col("ahead"))),
            F.when(worded & (F.col("upto") >= min_words), passage(F.col("behind"))),
        )
    )
    return (
        runs.withColumn("ahead", ahead)
        .withColumn("behind", behind)
        .withColumn("found", F.array_distinct(found))
        .withColumn("passage", F.explode(F.when(F.size("found") > 0, F.col("found")).otherwise(F.array(alone))))
        .select("doc", "run", "start", "lines", "words", "hash", "passage.*")
    )


def _repeats(chunks: DataFrame, min_words: int) -> DataFrame:
    """Per document, its chunks in repeated passages of at least ``min_words`` words; ``first`` marks those that stay.

    A chunk goes only as part of such a passage that stands earlier too, so a
    short line stays wherever the passage around it does.  Lines without
    words go with the lines around them.
    """
    passages = stored(_passages(chunks, min_words))
    place = F.struct(F.col("doc.id").isNull().alias("last"), "doc", "low")
    places = stored(passages.groupBy("keys").agg(F.min(place).alias("kept"), F.max(place).alias("latest"), F.count("*").alias("copies")))
    apart = lambda other: (other["doc"] != F.col("kept.doc")) | (other["low"] - F.col("kept.low") >= F.col("high") - F.col("low"))
    found = attach_groups(passages, places, "keys", "copies", "doc").withColumns({"again": apart(F.col("latest")), "later": apart(place)})
    run = Window.partitionBy("doc", "run")
    down, up = run.orderBy("start"), run.orderBy(F.desc("start"))

    def inside(flag):
        reached = F.max(F.when(F.col(flag), F.col("high"))).over(down) > F.col("start")
        return F.coalesce(reached, F.lit(False)) | F.coalesce(F.min(F.when(F.col(flag), F.col("low"))).over(up) <= F.col("start"), F.lit(False))

    def around(flag):
        above, below = F.last(flag, True).over(down), F.last(flag, True).over(up)
        return F.coalesce(above, below) & F.coalesce(below, above)

    worded = lambda flag: F.when(F.col("words") > 0, inside(flag))
    return (
        found.withColumns({"in_again": worded("again"), "in_later": worded("later")})
        .withColumns({"again": around("in_again"), "first": ~around("in_later")})
        .where("again")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("start", "lines", "hash", "first"))).alias("repeats"))
    )


def _piece(lines, start, length):
    return F.slice(lines, start + 1, length)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS):
    """Documents with the chunks of their repeated passages, and the name of the added column.

    The column holds an array of ``start`` (line), ``lines``, ``hash`` and
    ``first`` (whether this copy stays), null without such chunks.  Chunks
    with one hash were compared byte by byte; should two differ, all is done
    again with other hashes.
    """
    name = free_name(docs, "repeats")
    key = free_name(docs, "doc")
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    keyed = docs.select(doc.alias("doc"), F.col(text_column).alias("text"))
    for seed in count():
        repeats = _repeats(_chunks(_lines(keyed, seed)), min_words).withColumnsRenamed({"doc": key, "repeats": name})
        marked = stored(docs.withColumn(key, doc).join(repeats, key, "left").drop(key))
        lines = F.split(F.col(text_column), "\n")
        texts = F.transform(name, lambda r: F.struct(r["hash"].alias("hash"), F.array_join(_piece(F.col("lines"), r["start"], r["lines"]), "\n").alias("text")))
        compared = (
            marked.where(F.col(name).isNotNull())
            .select(lines.alias("lines"), F.col(name))
            .select(F.explode(texts).alias("chunk"))
            .groupBy("chunk.hash")
            .agg(F.min("chunk.text").alias("low"), F.max("chunk.text").alias("high"))
        )
        if compared.where("low <> high").isEmpty():
            return marked, name


def _without(text, repeats):
    """``text`` without the lines of those ``repeats`` that do not stay."""
    gone = F.filter(repeats, lambda r: ~r["first"])
    end = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(0).alias("lines"))
    marks = F.concat(F.transform(gone, lambda r: F.struct(r["start"].alias("start"), r["lines"].alias("lines"))), F.array(end))
    whole = F.array(F.struct(F.split(text, "\n").alias("lines"), marks.alias("marks")))

    def keep(x):
        after = lambda j: F.coalesce(F.when(j > 0, F.get(x["marks"], j - 1)["start"] + F.get(x["marks"], j - 1)["lines"]), F.lit(0))
        return F.array_join(F.flatten(F.transform(x["marks"], lambda m, j: _piece(x["lines"], after(j), m["start"] - after(j)))), "\n")

    return F.when(F.size(gone) > 0, F.transform(whole, keep).getItem(0)).otherwise(text)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated passages from the texts; all rows and columns stay.

    A passage stays in the document with the lowest id (null ids last) and,
    there, at its first place, with the short lines in it, wherever else those
    stand.  Lines go only with a passage of ``min_words`` words or more that
    stands at an earlier place, too.  Rows equal in id and text are treated alike.
    Texts without repeated passages, null and empty ones included, do not
    change; a text of nothing but repeated passages becomes empty.
    """
    marked, name = repeated_passages(docs, id_column, text_column, min_words)
    return marked.withColumn(text_column, _without(F.col(text_column), F.coalesce(name, F.array().cast(marked.schema[name].dataType)))).select(*docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` texts without repeated passages, and how many lines each lost or shares with others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked, name = repeated_passages(docs)
    repeats = F.coalesce(name, F.array().cast(marked.schema[name].dataType))
    lines = lambda r: F.aggregate(F.transform(r, lambda x: x["lines"]), F.lit(0), lambda a, x: a + x)
    return marked.select(
        "doc_id",
        _without(F.col("text"), repeats).alias("text"),
        lines(F.filter(repeats, lambda r: ~r["first"])).alias("removed_lines"),
        lines(repeats).alias("repeated_lines"),
    )
