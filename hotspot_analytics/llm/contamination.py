"""Benchmark questions found in documents, also with other numbers, names or units.

Everything here is DataFrame expressions: texts become templates, windows of
template words are hashed and joined, and the words behind the placeholders are
compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.session import written

#: Template words of one window, and the share of a question's windows that a document must hold.
WINDOW_WORDS = 8
LEAST_SHARE = 0.5

#: Units of measure and currency that may change with the numbers of a question.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound "
         "pounds ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes "
         "hour hours day days week weeks month months year years cent cents dollar dollars euro euros "
         "percent degrees mph kmh")

#: Template letters of the placeholders. Templates are lower case otherwise.
NUMBER, UNIT, NAME = "N", "U", "P"


def spaced(text: Column) -> Column:
    """The text's letters and digits, with one space for everything between two words."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " "))


def template(words: Column, names: bool = True) -> Column:
    """The spaced text with numbers, units behind numbers, and names as placeholders.

    A name is a capitalised word behind a word that ends in lower case; without ``names`` it is a plain
    word. Every word keeps its place, so that word i of the template stands for word i of the text.
    """
    if names:
        words = F.regexp_replace(words, r"(?<=\p{Ll} )\p{Lu}[\p{L}\p{M}]*(?= |$)", "\u0001")
    numbered = F.regexp_replace(F.lower(words), r"(?<![^ ])\p{N}[^ ]*", NUMBER)
    units = F.regexp_replace(numbered, f"(?<=N )(?:{'|'.join(UNITS.split())})(?= |$)", UNIT)
    return F.translate(units, "\u0001", NAME)


def windows(words: Column) -> Column:
    """A hash per window of WINDOW_WORDS words; a shorter text is one window."""
    width = F.least(F.size(words), F.lit(WINDOW_WORDS))
    return F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                       lambda start: F.xxhash64(F.slice(words, start, width)))


def _placed(rows: DataFrame, key: str) -> DataFrame:
    """Rows (key, lowered, place, window) of every text that has words.

    Names are known by their capitals, so a text has a second template in lower
    case, in which names are plain words. It is the same however the text is capitalised.
    """
    # Each word is hashed once; windows combine the hashes.
    kinds = [F.struct(F.lit(lowered).alias("lowered"),
                      F.transform(F.split(template(F.col("spaced"), names=not lowered), " "),
                                  lambda word: F.xxhash64(word)).alias("words"))
             for lowered in (False, True)]
    has_words = F.coalesce(F.col("text").rlike(r"[\p{L}\p{M}\p{N}]"), F.lit(False))
    return (rows.where(has_words).select(key, spaced("text").alias("spaced")).select(key, F.inline(F.array(*kinds)))
            .select(key, "lowered", F.posexplode(windows(F.col("words"))).alias("place", "window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds a benchmark question.

    Columns: doc_id, item_id, share (of the question's distinct windows found in
    the document), n_slots (placeholders compared), exact (the
    placeholders hold the question's own words, in any case). A pair needs LEAST_SHARE of the windows,
    and consistent slots: one word of the question always stands for the same word of the
    document, else the likeness is that of two different questions.

    Null and empty texts, and rows with a null id, match nothing. Repeated rows and ids count
    as one text each id. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", "text")
    asked = written(_placed(items, "item_id").withColumnRenamed("place", "item_place"), "questions")
    totals = asked.groupBy("item_id", "lowered").agg(F.countDistinct("window").alias("n_windows"))
    # The benchmark side decides by its own size whether Spark sends it to all tasks.
    hits = written(_placed(docs, "doc_id").join(asked, ["window", "lowered"]), "hits")
    found = (hits.groupBy("doc_id", "item_id", "lowered").agg(F.countDistinct("window").alias("n_found"))
             .join(totals, ["item_id", "lowered"]).withColumn("share", F.col("n_found") / F.col("n_windows"))
             .where(F.col("share") >= LEAST_SHARE).select("doc_id", "item_id", "lowered", "share", "n_windows"))
    # Word i of the question lies over word i + shift of the document.
    runs = (hits.join(found, ["doc_id", "item_id", "lowered"])
            .groupBy("doc_id", "item_id", "lowered", "share", "n_windows",
                     (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.min("item_place").alias("first"), F.max("item_place").alias("last"),
                 F.countDistinct("window").alias("n_here")))
    # A text may hold the question several times, with other numbers first: every place with enough of it
    # counts, and the longest one where words were put in or left out.
    longest = F.row_number().over(Window.partitionBy("doc_id", "item_id", "lowered").orderBy(
        (F.col("first") - F.col("last")), "shift"))
    runs = (runs.withColumn("rank", longest).where((F.col("rank") == 1) | (F.col("n_here") >= LEAST_SHARE * F.col("n_windows")))
            .select("doc_id", "item_id", "share", "first", "last", "shift"))
    texts = docs.join(runs.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    questions = items.dropDuplicates(["item_id"]).select("item_id", F.col("text").alias("question"))
    aligned = runs.join(texts, "doc_id").join(questions, "item_id")
    span = F.col("last") - F.col("first") + WINDOW_WORDS
    cut = lambda words, start: F.slice(F.split(words, " "), start + 1, span)
    slots = (aligned.select(
        "doc_id", "item_id", "share",
        F.arrays_zip(cut(template(spaced("question")), F.col("first")).alias("kind"),
                     cut(F.lower(spaced("question")), F.col("first")).alias("asked"),
                     cut(F.lower(spaced("text")), F.col("first") + F.col("shift")).alias("given")).alias("slots"))
        .withColumn("slots", F.filter("slots", lambda s: s["kind"].isin(NUMBER, UNIT, NAME) & s["given"].isNotNull())))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["asked"], s["given"])))
    names = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    return (slots.where(F.size(pairs) == F.size(names))
            .select("doc_id", "item_id", "share", F.size("slots").alias("n_slots"),
                    F.forall("slots", lambda s: s["asked"] == s["given"]).alias("exact"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "n_slots", "exact")).alias("best"))
            .select("doc_id", "item_id", "best.*"))
