"""Quality rules: repetition and length rules, then divergence from the language's usual text.

Every language gets a reference from the corpus itself: how its characters spread over six
classes, and how often its most common short words occur. A document's own two histograms are
held against its language's by Jensen-Shannon distance (0 alike, 1 nothing in common). Texts too
short to give a histogram are not judged by it.

Defined results for odd input: a null or empty text has no words and fails the length rule; a
document without a language, or of one with too little text for a reference, is held against the
reference nearest to it; without any reference only the other rules count; repeated rows each get
their own row; an empty table gives no rows. Other columns of the input are not carried by
``assess_quality`` and come back unchanged from ``keep_good``.

Everything is a built-in Spark function. Histograms of a document are arrays in its own row, so
only the references' partial counts are shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.llm.text import SPACE
from sortie.runtime import reliable_checkpoint

#: Character classes, each counted in what the earlier ones leave over; the rest is the last class.
CLASSES = {"lower": "[a-z]+", "upper": "[A-Z]+", "digit": "[0-9]+", "symbol": "[#*$%&|<>]+", "punctuation": r"[\x21-\x7E]+"}

COMMON_WORDS = 10  # of each language
SHORT_WORD = 4  # most characters of a common word
LANGUAGE_CHARS = 20_000  # least text of a language, without white space, that makes a reference

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CHARS_FOR_CLASSES = 200
MAX_CLASS_DISTANCE = 0.33
MIN_WORDS_FOR_COMMON = 100
MAX_COMMON_DISTANCE = 0.62


def _repeated_words(words: str) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""
    hits = F.expr(f"""transform(filter({words}_sorted, (x, i) ->
        x.h = get({words}_sorted, i + 1).h or x.h = get({words}_sorted, i - 1).h), x -> x.i)""")
    # Sorted starts: each covers three words, less those that the next start covers again.
    return F.aggregate(F.array_sort(hits), F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                       lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")), lambda s: s["n"])


def text_features(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Per row: id, lang, words, the counts behind the rules and the six class counts."""
    d = docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    d = d.select("id", "lang", F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
                 F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"),
                 F.regexp_replace("text", f"[{SPACE}]+", "").alias("rest"))
    d = d.select("id", "lang", "words", F.length("rest").cast("long").alias("word_chars"), "rest",
                 (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    counts = []
    for name, pattern in CLASSES.items():
        left = F.regexp_replace("rest", pattern, "")
        d = d.withColumn("left", left).withColumn(name, F.length("rest") - F.length("left")).withColumn("rest", F.col("left")).drop("left")
        counts.append(name)
    return d.withColumn("classes", F.array(*[F.col(c).cast("double") for c in counts], F.length("rest").cast("double"))).select(
        "id", "lang", "words", "word_chars", F.col("symbol").cast("long").alias("n_symbols"), "n_dup_lines", "classes")


REFERENCE = "array<struct<lang: string, classes: array<double>, words: array<string>, counts: array<double>>>"


def language_references(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[dict]:
    """Reference histograms, over all documents, of every language with enough text."""
    d = text_features(docs, id_col, text_col, lang_col)
    entry = lambda token, n: F.struct(token.alias("token"), n.alias("n"))
    short = F.transform(F.filter("words", lambda w: F.length(w) <= SHORT_WORD), lambda w: entry(w, F.lit(1.0)))
    kinds = [f"class {i}" for i in range(len(CLASSES) + 1)]  # longer than any short word
    each = d.where("lang != ''").select("lang", F.explode(F.concat(short, F.array(*[entry(F.lit(k), F.col("classes")[i]) for i, k in enumerate(kinds)]))).alias("x"))
    counts = reliable_checkpoint(each.groupBy("lang", "x.token").agg(F.sum("x.n").alias("n")))
    is_class = F.col("token").isin(kinds)
    chars = counts.where(is_class).groupBy("lang").pivot("token", kinds).sum("n").where(sum(F.col(k) for k in kinds) >= LANGUAGE_CHARS)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "token"))
    top = counts.where(~is_class).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    common = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "token", "n"))).alias("common"))
    return [{"lang": r["lang"], "classes": [r[k] for k in kinds], "words": [x["token"] for x in r["common"]], "counts": [x["n"] for x in r["common"]]}
            for r in chars.join(common, "lang").orderBy("lang").collect()]


def distance(p: str | Column, q: str | Column) -> Column:
    """Jensen-Shannon distance of two arrays of counts, by base-2 logarithms."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    pair = F.zip_with(F.transform(p, lambda x: F.try_divide(x, total(p))), F.transform(q, lambda x: F.try_divide(x, total(q))),
                      lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(total(pair) / 2, F.lit(0.0)))


def assess_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, both distances and the verdicts."""
    references = language_references(docs, id_col, text_col, lang_col)
    d = text_features(docs, id_col, text_col, lang_col)
    every = F.from_json(F.lit(json.dumps(references)), REFERENCE)
    usual_words = sorted({w for r in references for w in r["words"]})
    own_counts = lambda r: F.transform(r["words"], lambda x: F.size(F.filter("seen", lambda w: w == x)).cast("double"))
    shares_words = lambda r: F.exists("seen", lambda w: F.array_contains(r["words"], w))
    badness = lambda r: F.greatest(distance("classes", r["classes"]) / MAX_CLASS_DISTANCE,
                                   F.when(shares_words(r), distance(own_counts(r), r["counts"])).otherwise(1.0) / MAX_COMMON_DISTANCE)
    nearest = F.array_min(F.transform(every, lambda r: F.struct(badness(r).alias("by"), r.alias("r"))))["r"]
    known = F.col("lang").isin([r["lang"] for r in references])

    d = d.withColumns({
        "n_words": F.size("words").cast("long"),
        "windows": F.expr("""case when size(words) > 3 then transform(slice(words, 1, size(words) - 2),
            (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))) else cast(array() as array<bigint>) end"""),
        "seen": F.filter("words", lambda w: w.isin(usual_words)),
    }).withColumn("usual", F.when(known, F.get(F.filter(every, lambda r: r["lang"] == F.col("lang")), F.lit(0))).otherwise(nearest))
    d = d.withColumn("common", own_counts(F.col("usual")))
    d = d.withColumn("words_sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                                            F.expr("array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))")))
    d = d.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(_repeated_words("words"), F.lit(0)).cast("long").alias("n_repeat_words"),
                 F.when(F.col("word_chars") >= MIN_CHARS_FOR_CLASSES, distance("classes", F.col("usual.classes"))).alias("class_distance"),
                 F.when((F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (F.exists("common", lambda n: n > 0)), distance("common", F.col("usual.counts"))).alias("common_distance"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("common_distance", F.lit(0.0)) <= MAX_COMMON_DISTANCE)
    return d.withColumn("base_failed", failed).withColumn("kept", ~failed & usual).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdicts of every document."""
    return assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows that pass, with all their columns. Rows that share an id pass or go by themselves."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # A filter on the verdict would be pushed down with all that the verdict is made of, many times over.
    judged = assess_quality(whole, "row", "text", "lang").select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return judged.where("row is not null").select("row.*")
