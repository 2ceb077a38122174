"""Delete repeated runs of lines, within and across documents.

Documents are sequences of line ids, and their suffixes are ranked by prefix doubling: the rank
of a suffix for its first 2^k lines comes from two ranks for 2^(k-1) lines. Equal ranks mark
the suffixes that share these lines, that is, an interval of the suffix array. The array itself
is never sorted, since only its intervals matter. Two overlapping ranks tell whether suffixes
share any other number of lines.

For every line, the shortest runs of enough words that begin and end with it are looked up.
All but the first copy of a run are deleted. Together these runs cover each maximal repeated
run of enough words, whatever its length. A line that occurs once ends a run, so only repeated
lines are ranked, and a run needs no more lines than words, which bounds the doublings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored

MIN_WORDS = 50
SPACE = " \t\r\x0b\x0c"
DOCUMENT = ["key", "digest"]


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _lines(documents: DataFrame) -> DataFrame:
    """The lines that hold a word: number among them, place in the text, id and words."""
    numbered = F.transform(F.split("text", "\n"), lambda line, place: F.struct(place.alias("place"), F.trim(line, F.lit(SPACE)).alias("line")))
    full = F.filter(numbered, lambda x: x["line"] != "")
    words = F.regexp_count("line", F.lit(r"[^ \t]+"))
    return documents.select(*DOCUMENT, F.posexplode(full).alias("at", "x")).select(
        *DOCUMENT, "at", F.col("x.place").alias("place"), F.col("x.line").alias("line")
    ).select(*DOCUMENT, "at", "place", _digest(F.col("line")).alias("rank0"), words.cast("long").alias("words"))


def _ranked(lines: DataFrame, doublings: int) -> DataFrame:
    """Ranks of the suffixes that begin with a repeated line, and the words before each line.

    ``stretch`` numbers the stretches of consecutive repeated lines of a document.
    """
    repeated = stored(lines.groupBy("rank0").count().where("count > 1").select("rank0"), "repeated_lines")
    order = Window.partitionBy(*DOCUMENT).orderBy("at")
    out = lines.join(repeated, "rank0").withColumn("stretch", F.col("at") - F.row_number().over(order))
    stretch = Window.partitionBy(*DOCUMENT, "stretch").orderBy("at")
    out = out.withColumn("end", F.sum("words").over(stretch.rowsBetween(Window.unboundedPreceding, 0)))
    for k in range(doublings):
        rank = F.col(f"rank{k}")
        out = out.withColumn(f"rank{k + 1}", _digest(F.concat(rank, F.lead(rank, 2**k).over(stretch))))
    return out.withColumn("begin", F.col("end") - F.col("words"))


def _runs(ranked: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of enough words from and up to each line: first line and length."""
    stretch = Window.partitionBy(*DOCUMENT, "stretch")
    after = stretch.orderBy("begin").rangeBetween(0, min_words - 1)
    before = stretch.orderBy("end").rangeBetween(1 - min_words, 0)
    sized = ranked.select(
        *DOCUMENT,
        "at",
        *(f(x).over(w).alias(name) for name, f, x, w in (
            ("n_after", F.count, "at", after), ("words_after", F.sum, "words", after),
            ("n_before", F.count, "at", before), ("words_before", F.sum, "words", before),
        )),
    )
    both = F.array(
        F.when(F.col("words_after") >= min_words, F.struct(F.col("at").cast("long").alias("at"), F.col("n_after").alias("n"))),
        F.when(F.col("words_before") >= min_words, F.struct((F.col("at") - F.col("n_before") + 1).alias("at"), F.col("n_before").alias("n"))),
    )
    return sized.select(*DOCUMENT, F.inline(F.filter(both, lambda run: run.isNotNull()))).distinct()


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of text lines to delete: key, digest of the text, first and last line.

    ``documents`` has the columns key, digest and text, one row per document. The first copy of
    a run, by key and place, isn't returned.
    """
    doublings = max(1, min_words.bit_length() - 1)
    lines = stored(_lines(documents), "lines")
    ranked = stored(_ranked(lines, doublings), "ranks")
    power = F.floor(F.log2("n") + 1e-9).cast("int")
    ranks = F.array(*(f"rank{k}" for k in range(doublings + 1)))
    suffixes = ranked.select(*DOCUMENT, F.col("at").cast("long").alias("at"), ranks.alias("ranks"))
    runs = (
        _runs(ranked, min_words)
        .withColumn("power", power)
        .join(suffixes, [*DOCUMENT, "at"])
        .withColumn("head", F.col("ranks")[F.col("power")])
        .drop("ranks")
        .withColumn("tail_at", F.col("at") + F.col("n") - F.pow(F.lit(2), F.col("power")).cast("long"))
        .join(suffixes.withColumnRenamed("at", "tail_at"), [*DOCUMENT, "tail_at"])
        .select(*DOCUMENT, "at", "n", F.struct("n", "head", F.col("ranks")[F.col("power")].alias("tail")).alias("run"))
    )
    runs = stored(runs, "runs")
    place = F.struct(*DOCUMENT, "at")
    first = stored(runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first_runs")
    later = runs.join(first, "run").where(place != F.col("first"))
    # A copy may overlap the first one, whose lines stay.
    same = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("digest") == F.col("first.digest"))
    begin = F.when(same, F.greatest(F.col("at"), F.col("first.at") + F.col("n"))).otherwise(F.col("at"))
    deleted = later.select(*DOCUMENT, F.explode(F.sequence(begin, F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    order = Window.partitionBy(*DOCUMENT).orderBy("at")
    return (
        deleted.join(ranked.select(*DOCUMENT, F.col("at").cast("long").alias("at"), "place"), [*DOCUMENT, "at"])
        .withColumn("stretch", F.col("at") - F.row_number().over(order))
        .groupBy(*DOCUMENT, "stretch")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .drop("stretch")
    )


def delete_repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without later copies of line runs of at least ``min_words`` words.

    A line is compared without the white space around it, and lines without a word are passed
    over (they go if the lines on both sides do). Words stand between spaces and tabs. The
    first copy is that of the least key. Rows that are equal in key and text count as one
    document and keep equal texts. Every row and column stays; a text may become empty, and a
    null text stays null.
    """
    digest = _digest(F.col(text))
    source = documents.select(F.col(key).alias("key"), digest.alias("digest"), F.col(text).alias("text")).where("text is not null")
    stretches = repeated_lines(source.dropDuplicates(DOCUMENT), min_words)
    gone = stored(stretches.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("gone")), "deleted_lines")
    columns = [F.col(f"d.`{name}`") for name in documents.columns]
    rest = F.array_join(
        F.filter(F.split(F.col(f"d.`{text}`"), "\n"), lambda line, at: ~F.exists("gone", lambda x: at.between(x["first"], x["last"]))), "\n"
    )
    changed = F.when(F.col("gone").isNull(), F.col(f"d.`{text}`")).otherwise(rest).alias(text)
    same = F.col(f"d.`{key}`").eqNullSafe(F.col("g.key")) & (_digest(F.col(f"d.`{text}`")) == F.col("g.digest"))
    # What is deleted grows with the documents, so it is never broadcast to them.
    return documents.alias("d").join(gone.alias("g").hint("merge"), same, "left").select(*(changed if name == text else c for name, c in zip(documents.columns, columns)))
