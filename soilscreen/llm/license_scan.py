"""Find license texts, names and notices in documents, with built-in column functions only.

Few documents mention a license, so a cheap search for telling substrings comes
first.  In the rest, the words are normalised, the rules whose keyword occurs are
tried in order, and overlapping hits are settled: a hit inside another of the
same or a higher priority is dropped, as is one that overlaps a hit of higher
priority.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilscreen.llm.license_rules import CONFIDENCE, EXACT, GENERIC, NAMED, Rule, license_rules

# Every rule's match contains one of these at the start of a word, in any case.
_BETWEEN = "[^a-z0-9]+"
_TELLING_WORDS = (
    "licen", "(?:l|a)?gpl", "copyright", "permission", "redistribution", "reserved", "proprietary", "unlicen",
    "public domain", "public license", "creative common", "commercial use", "cc by", "cc0", "mit no", "asl 2", "bsd", "cddl",
    "eupl", "cecill", "beerware", "sspl", "openrail", "endorse", "advertising", "unencumbered", "unless required",
)
TELLING = "(?i)(?<![a-z0-9])(?:" + "|".join(_TELLING_WORDS).replace(" ", _BETWEEN) + ")"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BEGIN, _END = "\x01", "\x02"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _marked_places(words: Column, mark: str) -> Column:
    """Indices of the words that carry a mark, in order."""
    return F.filter(F.transform(words, lambda w, i: F.when(w.contains(mark), i)), lambda i: i.isNotNull())


def _hits(text: Column, rule: Column) -> Column:
    """Array of (rule fields, first_word, last_word) for every place where the rule matches."""
    marked = F.regexp_replace(text, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit(f"{_BEGIN}$0{_END}"))

    def hit(first: Column, last: Column) -> Column:
        fields = [rule[name].alias(name) for name in ("label", "priority", "phrase")]
        return F.struct(*fields, first.cast("long").alias("first_word"), last.cast("long").alias("last_word"))

    def places(found: Column) -> Column:
        words = F.split(F.btrim(found), " ")
        return _once(words, lambda w: F.zip_with(_marked_places(w, _BEGIN), _marked_places(w, _END), hit))

    return _once(marked, lambda m: F.when(m.contains(_BEGIN), places(m)).otherwise(F.array()))


def _settled(hits: DataFrame) -> Column:
    """True for a hit that no other hit of its row displaces."""
    key = [F.col("hit.first_word"), F.desc("hit.last_word"), F.col("hit.priority"), F.col("hit.label"), F.col("hit.phrase")]
    back = [F.desc("hit.first_word"), F.col("hit.last_word"), F.desc("hit.priority"), F.desc("hit.label"), F.desc("hit.phrase")]
    before = Window.partitionBy("row").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(*back).rowsBetween(Window.unboundedPreceding, -1)
    first, last, own = F.col("hit.first_word"), F.col("hit.last_word"), F.col("hit.priority")
    displaced = []
    for priority in (EXACT, NAMED, GENERIC):
        furthest = F.max(F.when(own == priority, last)).over(before)
        next_one = F.min(F.when(own == priority, first)).over(after)
        displaced.append((own == priority) & (furthest >= last))
        displaced.append((own > priority) & ((furthest >= first) | (next_one <= last)))
    return ~reduce(lambda a, b: a | b, (F.coalesce(d, F.lit(False)) for d in displaced))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(row, doc_id, n_words, hit, kept): one row per hit, and one with a null hit for a document without any.

    ``row`` numbers the input rows, so repeated rows and rows without ``doc_id`` stay
    apart.  Words are runs of ASCII letters and digits and non-ASCII characters;
    ``hit`` holds label, priority, phrase (a fixed phrase), first_word and last_word
    (from 0).  ``kept`` is false for a hit displaced by another.  A null text counts
    as empty.
    """
    rules = license_rules() if rules is None else rules
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r._asdict().items()]) for r in rules])
    keywords = "|".join(sorted({r.keyword for r in rules}))
    text = F.coalesce("text", F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), _GAP, " "), F.lit(" "))

    def found(plain: Column) -> Column:
        present = F.array_distinct(F.regexp_extract_all(plain, F.lit(f" ({keywords})(?= )"), 1))
        tried = _once(present, lambda p: F.filter(table, lambda r: F.array_contains(p, r["keyword"])))
        return F.flatten(F.transform(tried, lambda r: _hits(plain, r)))

    hits = F.when(text.rlike(TELLING), _once(words, found))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        hits.alias("hits"),
    )
    exploded = scanned.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit"))
    return exploded.withColumn("kept", _settled(exploded) & F.col("hit").isNotNull())


def license_summary(hits: DataFrame) -> DataFrame:
    """One row per scanned document: counts and places of the fixed phrases, labels, and a confidence from 0 to 1."""
    phrase = F.col("hit.phrase")
    sure = reduce(lambda c, p: c.when(F.col("hit.priority") == p, CONFIDENCE[p]), CONFIDENCE, F)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("hit.first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("hit.first_word"))).alias("last_word"),
        joined(F.when(phrase, F.col("hit.label"))).alias("base_labels"),
        joined(F.when(phrase | F.col("kept"), F.col("hit.label"))).alias("labels"),
        F.coalesce(F.max(F.when(phrase | F.col("kept"), sure)), F.lit(0.0)).alias("score"),
    ).drop("row")
