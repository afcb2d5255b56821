"""Delete runs of lines that already stood earlier, with built-in column functions only.

Hashing every line and comparing every run would move the whole corpus.
Winnowing picks a guaranteed sample instead: in every window of consecutive lines, the
one with the smallest hash is a fingerprint, so two equal windows always pick the
same line.  Windows shrink at both ends of a text, so its first and last lines are
always fingerprints, and a header or footer of one line is found as well.  Fingerprints
that occur once are dropped; around the others the matches are extended both ways by
comparing the windows that contain them.  Windows that start at an earlier place too are
deleted, and overlapping ones add up to the longest repeated passage.

A fingerprint that very many documents share is counted before it is moved, and its windows
are then dealt over many tasks, in proportion to its share of all windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilscreen.plans.lineage import materialize

# Inside a text, a passage counts from this many lines on, or from this many words on if it has fewer lines.
RUN = 3
WORDS = 50
# A value with more than this part of all rows is dealt over several tasks; there are fewer such values than parts.
PARTS = 2000
_BLANK = " \t\r\x0b\x0c"


def _windows(items: Column, run: int, words: int) -> Column:
    """Windows of ``run`` lines, of fewer with ``words`` words, and of fewer at either end of the text.

    Each has its hash, its line positions and its fingerprint: the smallest line hash with its position.  A window
    is left out where shorter ones with enough words cover all of its lines.
    """

    def wordy(start: Column, n: int) -> Column:
        return F.aggregate(F.slice(items, start + 1, n), F.lit(0), lambda total, x: total + x["words"]) >= words

    def window(start: Column, n: int) -> Column:
        lines = F.slice(items, start + 1, n)
        wanted = F.lit(True) if n == run else (start == 0) | (start + n == F.size(items)) | wordy(start, n)
        if n > 1:
            wanted = wanted & ~(wordy(start, n - 1) & wordy(start + 1, n - 1))
        found = F.struct(
            F.xxhash64(F.transform(lines, lambda x: x["hash"])).alias("run_hash"),
            F.transform(lines, lambda x: x["line"]).alias("lines"),
            F.array_min(F.transform(lines, lambda x: F.struct(x["hash"], x["line"]))).alias("least"),
        )
        return F.when((start + n <= F.size(items)) & wanted, found)

    def from_line(start: Column) -> Column:
        return F.filter(F.array(*[window(start, n) for n in range(1, run + 1)]), lambda w: w.isNotNull())

    return F.when(F.size(items) > 0, F.flatten(F.transform(F.sequence(F.lit(0), F.size(items) - 1), from_line)))


def _join_dealt(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with stored ``values(key, n, ...)``, where ``n`` of the rows have the value.

    Rows of a frequent value are dealt over copies of it by their place, which stays the same when a task is repeated.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    copies = F.ceil(F.col("n") * PARTS / F.lit(max(total, PARTS))).cast("int")
    frequent = values.select(key, copies.alias("_copies")).where("_copies > 1")
    spot = F.pmod(F.xxhash64("doc_id", "text_hash", "lines"), F.coalesce("_copies", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_copy", spot).drop("_copies")
    copied = values.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("n")
    return dealt.join(copied, [key, "_copy"]).drop("_copy")


def repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """(doc_id, text_hash, lines): positions of the lines to delete, for documents that have any.

    Places are ordered by ``doc_id`` (null first), text and line.
    """

    def item(line: Column, position: Column) -> Column:
        bare = F.btrim(line, F.lit(_BLANK))
        n_words = F.regexp_count(bare, F.lit(f"[^{_BLANK}]+"))
        return F.struct(F.xxhash64(bare).alias("hash"), position.alias("line"), n_words.alias("words"))

    items = F.filter(F.transform(F.split("text", "\n"), item), lambda x: x["words"] > 0)
    runs = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), items.alias("items"))
        .select("doc_id", "text_hash", F.explode(_windows(F.col("items"), run, words)).alias("w"))
        .select("doc_id", "text_hash", "w.run_hash", "w.lines", F.col("w.least.hash").alias("fingerprint"), F.col("w.least.line").alias("at"))
    )
    # A fingerprint is one selected line, however many windows it stands for.
    chosen = F.struct("doc_id", "text_hash", "at")
    shared = runs.groupBy("fingerprint").agg(F.min(chosen).alias("_a"), F.max(chosen).alias("_b"), F.count(F.lit(1)).alias("n"))
    shared = materialize(shared.where("_a <> _b").select("fingerprint", "n"), "shared-lines")
    matched = materialize(_join_dealt(runs.drop("at"), shared, "fingerprint").drop("fingerprint"), "matched-windows")
    place = F.struct("doc_id", "text_hash", F.col("lines")[0])
    first = matched.groupBy("run_hash").agg(F.min(place).alias("_first"), F.max(place).alias("_last"), F.count(F.lit(1)).alias("n"))
    first = materialize(first.where("_first < _last").drop("_last"), "first-windows")
    later = _join_dealt(matched, first, "run_hash").where(place > F.col("_first"))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def delete_repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """``docs`` with all columns, and the text without the passages that stood earlier.

    A line goes when it lies in a passage that also starts at an earlier place: in a document with a
    smaller ``doc_id`` or higher up in the same text.  A passage is a run of ``run`` or more
    consecutive lines, of fewer with ``words`` words together, or of fewer that begin or end a text
    in both places, as headers and footers do.  So a short line that comes back inside a text, as
    in lists, code and verse, stays.  Blank lines neither count nor go, and white space around a
    line makes no difference.  Null and empty texts stay as they are; a text all of whose lines
    repeat becomes empty.  Rows equal in ``doc_id`` and text are one document and get the same
    text; a null ``doc_id`` sorts first.
    """
    gone = repeated_lines(docs, run, words).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("lines").alias("_lines")
    )
    whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    marked = whole.join(gone, F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
    lines = F.split("_row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lines")
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    return marked.select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])
