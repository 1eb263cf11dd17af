"""Quality rules from text statistics, in Spark expressions only.

Base rules drop very short texts and texts that mostly repeat themselves. The others
compare two histograms of a text, of its character classes and of common function
words, with those of the corpus's languages. A text whose Jensen-Shannon distance from
every language is too large is no running prose: tables, shouting, symbol noise. Texts
below a minimum length are not compared, as their histograms say little, nor are texts in
a declared language with too few texts to know what is typical of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.frames import barrier
from refinery.functions.text import let
from refinery.llm.inputs import documents
from refinery.sources.workspace import saved

BLANK = r" \t-\r"
WINDOW = 8
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "is", "that", "der", "die", "und", "das", "ein", "nicht", "le", "les", "des", "et", "une", "qui", "el", "los", "que", "y", "con", "para"]
# Capitals, digits, ASCII punctuation of prose, other ASCII symbols, blanks; all else counts as letters.
CHARACTER_CLASSES = [r"\p{Lu}", "0-9", r".,;:'\"()?\-", r"!#$%&*+/<=>@\[\\\]^_`{|}~", BLANK]
MIN_WORDS_COMPARED = 50
MAX_CHARACTER_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.6
# Texts of a language that give stable medians.
MIN_LANGUAGE_TEXTS = 30


def repeated_window_words(hashes: Column) -> Column:
    """Words lying in windows that occur twice or more, from the hashes of a text's windows in order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twin = lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["i"]))

    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))
    cover = lambda a, i: F.struct((i + WINDOW).alias("upto"), (a["words"] + i + WINDOW - F.greatest(a["upto"], i)).alias("words"))
    covered = F.aggregate(let(placed, starts), zero, cover, lambda a: a["words"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def window_hashes(words: Column) -> Column:
    """Hashes of all runs of ``WINDOW`` words, doubling the run length three times."""
    def doubled(step: int):
        n = lambda a: F.greatest(F.size(a) - step, F.lit(0))
        return lambda a: F.zip_with(F.slice(a, 1, n(a)), F.slice(a, step + 1, n(a)), lambda x, y: F.xxhash64(x, y))

    out = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        out = let(out, doubled(step))
    return out


def measures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and both histograms of every text; null texts count as empty.

    ``lang`` is kept if there is such a column, and null otherwise.
    """
    lang = df["lang"].cast("string") if "lang" in df.columns else F.lit(None).cast("string")
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    rows = barrier(df.select(df[id_col].alias("_id"), lang.alias("_lang"), text.alias("t"), F.array_remove(F.split(text, f"[{BLANK}]+"), "").alias("w")))
    t, w = F.col("t"), F.col("w")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
    classes = [F.length(F.regexp_replace(t, f"[^{c}]+", "")) for c in CHARACTER_CLASSES]
    common = F.filter(F.transform(w, F.lower), lambda x: x.isin(COMMON_WORDS))
    rows = barrier(rows.select(
        "_id", "_lang", F.size(w).cast("long").alias("n_words"), F.length(t).alias("n_chars"), F.array(*classes).alias("classes"),
        (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        window_hashes(w).alias("h"), common.alias("c"),
    ))
    counts = F.transform(F.array(*[F.lit(c) for c in COMMON_WORDS]), lambda c: F.size(F.filter("c", lambda x: x == c)))
    rest = F.greatest(F.col("n_chars") - F.aggregate("classes", F.lit(0), lambda a, x: a + x), F.lit(0))
    return rows.select(
        "_id", "_lang", "n_words", (F.col("n_chars") - F.get("classes", F.lit(len(CHARACTER_CLASSES) - 1))).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        repeated_window_words(F.col("h")).cast("long").alias("n_repeat_words"),
        F.concat("classes", F.array(rest)).alias("characters"),
        F.concat(counts, F.array((F.col("n_words") - F.size("c")).cast("int"))).alias("words"),
    )


def shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda n: F.transform(histogram, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two distributions."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """One row with the array ``known``: typical distributions of each language with ``MIN_LANGUAGE_TEXTS`` texts.

    Each bin takes its median share over the texts long enough to compare, so junk does not shift it. If no
    language has so many texts, all count.
    """
    typical = lambda c, n: F.array(*[F.percentile_approx(F.get(c, F.lit(i)), 0.5) for i in range(n)]).alias(c)
    long_enough = measured.where((F.col("n_words") >= MIN_WORDS_COMPARED) & F.col("_lang").isNotNull())
    shared = long_enough.select("_lang", shares(F.col("characters")).alias("characters"), shares(F.col("words")).alias("words"))
    by_lang = shared.groupBy("_lang").agg(F.count("*").alias("n"), typical("characters", len(CHARACTER_CLASSES) + 1), typical("words", len(COMMON_WORDS) + 1))
    every = by_lang.agg(F.collect_list(F.struct(F.col("_lang").alias("lang"), "n", shares(F.col("characters")).alias("characters"), shares(F.col("words")).alias("words"))).alias("every"))
    return every.select(let(F.filter("every", lambda x: x["n"] >= MIN_LANGUAGE_TEXTS), lambda k: F.when(F.size(k) > 0, k).otherwise(F.col("every"))).alias("known"))


def judge_prose(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Counts, distances and verdict for every row; see the module for the rules.

    Texts without words, null ones included, fail the base rules. Repeated rows give repeated
    results, an empty table an empty one. Without declared languages only the base rules apply.
    """
    measured = saved(measures(df, id_col, text_col), "prose-measures")
    references = saved(language_references(measured), "prose-references")

    def nearest(column: str) -> Column:
        found = let(shares(F.col(column)), lambda p: F.array_min(F.transform("known", lambda x: distance(p, x[column]))))
        return F.coalesce(found, F.lit(0.0))

    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    compared = barrier(measured.crossJoin(F.broadcast(references)).withColumns({
        "character_distance": nearest("characters"), "word_distance": nearest("words"), "base_failed": base_failed,
        "unknown": F.col("_lang").isNotNull() & ~F.exists("known", lambda x: x["lang"] == F.col("_lang")),
    }))
    prose = F.col("unknown") | (F.col("n_words") < MIN_WORDS_COMPARED) | (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return compared.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & prose).alias("kept"), "character_distance", "word_distance",
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_prose(documents(spark, tables_dir))
