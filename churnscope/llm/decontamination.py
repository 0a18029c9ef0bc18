"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units become typed placeholders. What is left, the
template, is compared in windows of eight words through a hash join. Where
windows in a row match, the values behind the placeholders must correspond one
to one: a question asked anew with other values replaces each value everywhere
by the same other value. Questions with too few telling windows, be they short or
full of numbers, are compared whole, with their own values. All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a window of the template.
WINDOW = 8
#: A window needs so many words that are no placeholders.
LITERAL_WORDS = 5
#: Words of a question that must follow each other in the document; all telling windows, if it has no more.
PASSAGE = 13
#: Windows of questions that may be broadcast: 16 bytes each. More are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|feet|yd|yards?|miles?|metres?|meters?|kilometres?|kilometers?|mg|g|kg|grams?|kilograms?|"
    "tons?|tonnes?|oz|ounces?|lbs?|pounds?|ml|l|litres?|liters?|gallons?|cups?|seconds?|minutes?|hours?|days?|weeks?|months?|"
    "years?|cents?|dollars?|euros?|percent|mph|kmh|degrees?|watts?|volts?|joules?|newtons?"
)


def marked(text: Column) -> Column:
    """The text's words with one space between, names behind ``@`` and units behind ``~``.

    A name is a capitalised word that starts no sentence, a unit a word of
    UNITS after a number. Punctuation goes, but a number keeps its own.
    """
    plain = F.regexp_replace(text, "[@~]", " ")
    names = F.regexp_replace(plain, r"(?<=[\p{Ll}\d,;] )(?=\p{Lu}\p{Ll})", "@")
    units = F.regexp_replace(names, rf"(?i)(?<=\d)[ -]?(?=(?:{UNITS})\b)", " ~")
    numbers = F.regexp_replace(units, r"(?<=\d)[.,:/](?=\d)", "_")
    return F.trim(F.regexp_replace(F.lower(numbers), r"[^\p{L}\p{M}\p{N}@~_]+", " "))


def template(words: Column) -> Column:
    """``marked`` words with ``@``, ``~`` or ``0`` for every name, unit or number."""
    return F.regexp_replace(F.regexp_replace(words, r"(?<=[@~])[^ ]+", ""), r"(?<![^ ])\p{N}[\p{N}_]*(?![^ ])", "0")


def _windows(table: DataFrame, key: str, text: str, length: int = WINDOW) -> DataFrame:
    """``key``, ``at`` and ``hash`` of each window of the text's template."""
    words = table.select(key, F.split(template(marked(F.col(text))), " ").alias("words")).where(F.size("words") >= length)
    places = F.sequence(F.lit(1), F.size("words") - (length - 1))
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice("words", i, length)))
    return words.select(key, F.posexplode(hashes).alias("at", "hash"))


def _question_windows(questions: DataFrame) -> DataFrame:
    """Windows by which questions are looked up; ``needed`` of an item's must be in a document.

    A window tells something if it has enough literal words. A question with too
    few of these is looked up by its most literal window, or by all its words if
    it has fewer than a window, and then compared ``whole``. A capitalised first
    word is also taken for a name, as it is inside a sentence.
    """
    size = F.size("words")
    plain = questions.select("item_id", "text", F.split(template(marked(F.col("text"))), " ").alias("plain")).where("plain[0] != ''").withColumn("words", F.col("plain"))
    quoted = plain.where(F.col("text").rlike(r"^[^\p{L}\p{N}]*\p{Lu}\p{Ll}")).withColumn("words", F.concat(F.array(F.lit("@")), F.slice("words", 2, size)))

    def part(words: str) -> Column:
        return F.slice(words, F.col("item_at") + 1, WINDOW)

    literal = F.size(F.filter(part("plain"), lambda w: ~w.isin("@", "~", "0")))
    windows = (plain.union(quoted).withColumn("item_at", F.explode(F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0)))))
               .select("item_id", F.xxhash64(part("words")).alias("hash"), "item_at", size.alias("item_words"), F.least(size, F.lit(WINDOW)).alias("length"), literal.alias("literal")))
    tells = (F.col("literal") >= LITERAL_WORDS) & (F.col("item_words") >= WINDOW)
    enough = windows.groupBy("item_id").agg(
        F.countDistinct(F.when(tells, F.col("item_at"))).alias("telling"), F.max("item_words").alias("most"),
        F.max(F.struct("literal", -F.col("item_at"))).alias("best"))
    enough = enough.select("item_id", "telling", (-F.col("best.col2")).alias("best_at"),
                           F.when(F.col("most") <= PASSAGE, F.greatest("telling", F.lit(1))).otherwise(PASSAGE - WINDOW + 1).alias("needed"))
    whole = F.col("telling") < F.col("needed")
    return (windows.join(enough, "item_id").where(F.when(whole, F.col("item_at") == F.col("best_at")).otherwise(tells))
            .select("item_id", "hash", "item_at", "item_words", "length", whole.alias("whole"), F.when(whole, 1).otherwise(F.col("needed")).alias("needed")).distinct())


def question_passages(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """One row for each document and question whose template it holds with consistent values.

    ``doc_id``, ``item_id``, ``first_word`` (in the document), ``n_words`` (of
    the question's template in a row), ``n_values`` (placeholders in there) and
    ``same_values`` (no value differs). Null or empty texts match nothing,
    questions of few literal words only their own values. Rows with a null id
    are left out; repeated rows and several places give one row, that of the
    longest passage.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    questions = questions.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    wanted = _question_windows(questions)
    said = _windows(docs, "doc_id", "text")
    for (length,) in wanted.where(f"length != {WINDOW}").select("length").distinct().collect():  # seven at most
        said = said.union(_windows(docs, "doc_id", "text", length))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    runs = (said.join(wanted, "hash")
            .groupBy("doc_id", "item_id", "item_words", "length", "whole", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.min("item_at").alias("low"), F.max("item_at").alias("high"), F.countDistinct("item_at").alias("n"), F.first("needed").alias("needed")))
    long = runs.where("n >= needed")
    both = (long.join(docs, "doc_id").withColumn("said", F.split(marked(F.col("text")), " ")).drop("text")
            .join(questions.select("item_id", F.split(marked(F.col("text")), " ").alias("asked")), "item_id")
            .withColumn("low", F.when(F.col("whole"), 0).otherwise(F.col("low")))
            .withColumn("n_words", F.when(F.col("whole"), F.col("item_words")).otherwise(F.col("high") - F.col("low") + F.col("length")))
            .where("low + shift >= 0"))
    part = both.select(
        "doc_id", "item_id", "n_words", "whole", (F.col("low") + F.col("shift")).alias("first_word"),
        F.slice("said", F.col("low") + F.col("shift") + 1, F.col("n_words")).alias("said"),
        F.slice("asked", F.col("low") + 1, F.col("n_words")).alias("asked"))
    first = F.when(F.col("said")[0].startswith("@") & ~F.col("asked")[0].startswith("@"), F.concat(F.lit("@"), F.col("asked")[0])).otherwise(F.col("asked")[0])
    part = part.withColumn("asked", F.concat(F.array(first), F.slice("asked", 2, F.size("asked"))))
    pairs = F.array_distinct(F.filter(F.arrays_zip("asked", "said"), lambda p: p["asked"].rlike(r"^[@~\p{N}]")))
    checked = part.withColumn("pairs", pairs).withColumns({
        "n_values": F.size("pairs"),
        "same_values": F.forall("pairs", lambda p: p["asked"] == p["said"]),
    })
    one_to_one = (F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"]))) == F.size("pairs")) & (
        F.size(F.array_distinct(F.transform("pairs", lambda p: p["said"]))) == F.size("pairs"))
    best = F.max_by(F.struct("first_word", "n_words", "n_values", "same_values"), F.struct("n_words", -F.col("first_word")))
    return checked.where(F.when(F.col("whole"), F.col("asked") == F.col("said")).otherwise(one_to_one)).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_questions(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """The documents, with all columns, that hold no question; rows without id stay."""
    found = question_passages(docs, questions).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def leaked_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark questions that documents of the corpus give away."""
    docs, questions = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return question_passages(docs, questions)
