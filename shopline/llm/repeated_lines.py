"""Lines that many documents repeat: menus, notices, footers.

Only hashes of the lines travel, with built-in functions alone. They are dealt
out by range and sorted by document within each range, so a line's holders
stream by one after another and the first of them keeps it. What comes back for
a document isn't text but a bitmap of its lines in runs: which stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopline.session import new_work_folder

LINE_CHARS, LINE_DOCUMENTS = 40, 5
#: A line with more than this part of all line hashes would fill a range of its own; there are fewer such lines than its inverse.
HOT_PART = 1 / 1000

_LINE = ["line", "check"]
_DOCUMENT = ["doc_id", "text_hash", "n_lines"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def text_hash() -> Column:
    """Tells apart texts under the same ``doc_id``."""
    return F.xxhash64("text")


def repeated_lines(documents: DataFrame, min_chars: int = LINE_CHARS, min_documents: int = LINE_DOCUMENTS, hot_part: float = HOT_PART) -> DataFrame:
    """Which lines stay of each document that loses some, as ``doc_id``, ``text_hash``, ``n_lines`` and ``keep``.

    Lines are equal if they are so without white space at both ends and with A-Z
    as a-z. One of at least ``min_chars`` characters in at least ``min_documents``
    documents stays only in the one of the largest ``doc_id``. ``keep`` is the
    bitmap of the document's lines in compressed form: the first line (from 0)
    and the number of lines of each run that stays. ``keep_text`` applies it.

    Rows with the same id count as one document and keep or lose the line
    together; a missing id counts as one that is smaller than all others.
    Documents that lose nothing, null and empty ones among them, have no row.
    """
    lines = documents.select("doc_id", "text", text_hash().alias("text_hash"), F.size(split_lines(F.col("text"))).alias("n_lines"))
    lines = lines.select(*_DOCUMENT, F.posexplode(split_lines(F.col("text"))).alias("at", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(" \t\n\x0b\x0c\r"))).where(F.length("key") >= min_chars)
    lines = lines.withColumn("key", F.translate("key", _UPPER, _LOWER))
    folder = new_work_folder(documents.sparkSession, "lines")
    lines.select(*_DOCUMENT, "at", F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("check")).write.parquet(folder)
    lines = documents.sparkSession.read.parquet(folder)

    counts = lines.groupBy(*_LINE).count()
    hot = F.broadcast(counts.where(F.col("count") > lines.count() * hot_part).select(*_LINE))

    # most lines: all holders of a line pass through one task, the largest id first
    holders = Window.partitionBy(*_LINE)
    others = lines.join(hot, _LINE, "left_anti").repartitionByRange("line")
    others = others.withColumn("place", F.dense_rank().over(holders.orderBy(F.desc_nulls_last("doc_id"))))
    others = others.withColumn("holders", F.max("place").over(holders)).where((F.col("place") > 1) & (F.col("holders") >= min_documents))

    # the few lines that are everywhere: counted where they lie
    frequent = lines.join(hot, _LINE)
    last = frequent.groupBy(*_LINE).agg(F.max(F.struct("doc_id")).alias("last"), F.count_distinct(F.struct("doc_id")).alias("holders"))
    frequent = frequent.join(F.broadcast(last.where(F.col("holders") >= min_documents)), _LINE).where(~F.col("doc_id").eqNullSafe(F.col("last.doc_id")))

    gone = others.select(*_DOCUMENT, "at").unionByName(frequent.select(*_DOCUMENT, "at"))
    return gone.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_set("at")).alias("gone")).select(*_DOCUMENT, _runs_between("gone", "n_lines").alias("keep"))


def _runs_between(gone: str, n_lines: str) -> Column:
    """The runs of lines between those at the sorted places ``gone``."""
    ends = F.concat(gone, F.array(n_lines))

    def run(end: Column, i: Column) -> Column:
        first = F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
        return F.struct(first.alias("first"), (end - first).alias("lines"))

    return F.filter(F.transform(ends, run), lambda r: r["lines"] > 0)


def keep_text(text: Column, keep: Column) -> Column:
    """The text with only the lines of a bitmap; a null bitmap keeps all."""
    parts = F.transform(F.array(split_lines(text)), lambda lines: F.transform(keep, lambda r: F.slice(lines, r["first"] + 1, r["lines"])))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(parts[0]), "\n"))


def drop_repeated_lines(documents: DataFrame, **settings: float) -> DataFrame:
    """The documents with ``n_lines`` and ``n_dropped``, and in ``text`` only the lines that stay."""
    keep = repeated_lines(documents, **settings).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "keep")
    rows = documents.drop("n_lines", "n_dropped", "keep")
    joined = rows.join(keep, rows["doc_id"].eqNullSafe(keep["_id"]) & (text_hash() == keep["_hash"]), "left")
    n_lines = F.size(split_lines(F.col("text")))
    stay = F.aggregate("keep", F.lit(0), lambda n, r: n + r["lines"])
    return joined.select(*(c for c in rows.columns if c != "text"), n_lines.cast("long").alias("n_lines"),
                         F.coalesce(n_lines - stay, F.lit(0)).cast("long").alias("n_dropped"), keep_text(F.col("text"), F.col("keep")).alias("text"))
