"""Rules that tell prose from junk, as column expressions.

Besides counts of words, symbols and repeats, a text's histograms of character classes and
of common words are held against references for English, German, French and Spanish prose.
Their Jensen-Shannon distance is 0 for equal distributions and 1 for disjoint ones; the
nearest language counts. Short texts have ragged histograms, so each test needs a least length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

#: Shares of letters (other than capitals), capitals, digits, punctuation and symbols among the
#: characters of words, in running prose.
CLASS_REFERENCES = {
    "en": (0.930, 0.030, 0.008, 0.030, 0.002),
    "de": (0.910, 0.055, 0.008, 0.025, 0.002),
    "fr": (0.930, 0.025, 0.008, 0.035, 0.002),
    "es": (0.935, 0.025, 0.008, 0.030, 0.002),
}
#: Occurrences of the most common words in a thousand words of prose.
WORD_REFERENCES = {
    "en": {"the": 62, "of": 30, "and": 28, "to": 26, "a": 22, "in": 20, "is": 10, "that": 10, "for": 9, "it": 9,
           "was": 9, "on": 7, "with": 7, "as": 7, "be": 6, "by": 5, "at": 5, "this": 5, "are": 5, "from": 4},
    "de": {"der": 34, "die": 34, "und": 28, "in": 17, "den": 12, "von": 11, "zu": 10, "das": 10, "mit": 8, "ist": 8,
           "im": 8, "sich": 7, "des": 7, "auf": 7, "für": 7, "dem": 7, "nicht": 7, "ein": 7, "eine": 6, "als": 5},
    "fr": {"de": 50, "la": 28, "le": 23, "et": 20, "les": 19, "des": 17, "en": 14, "un": 11, "du": 11, "une": 10,
           "que": 10, "est": 9, "dans": 8, "pour": 7, "qui": 7, "il": 7, "au": 6, "par": 5, "sur": 5, "pas": 5},
    "es": {"de": 55, "la": 36, "que": 28, "el": 28, "en": 26, "y": 25, "a": 20, "los": 16, "se": 14, "del": 12,
           "las": 11, "un": 10, "por": 9, "con": 9, "una": 8, "su": 7, "es": 7, "para": 6, "al": 6, "lo": 5},
}
CLASS_DISTANCE, CLASS_LEAST_CHARACTERS = 0.17, 200
WORD_DISTANCE, WORD_LEAST_WORDS = 0.36, 60


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Distance (root of the divergence in bits) of two distributions over the same classes,
    the first an array column."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(shares, F.lit(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t / 2), F.lit(0.0)))


def count_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in windows of 8 words that ``words`` has twice or more."""
    docs = docs.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):  # a window's hash joins those of its halves
        docs = docs.withColumn("windows", F.expr(f"transform(windows, (h, i) -> xxhash64(h, get(windows, i + {half})))"))
    docs = docs.withColumn("windows", F.when(F.size("words") >= WINDOW, F.slice("windows", F.lit(1), F.size("words") - WINDOW + 1)))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn("ordered", ordered).drop("windows")
    found = F.expr("sort_array(transform(filter(ordered, (w, k) -> w.h = get(ordered, k - 1).h "
                   "or w.h = get(ordered, k + 1).h), w -> w.i))")
    docs = docs.withColumn("found", found).drop("ordered")
    covered = F.expr(f"aggregate(found, named_struct('n', 0L, 'last', -{WINDOW}), (a, i) -> "
                     f"named_struct('n', a.n + least({WINDOW}, i - a.last), 'last', i), a -> a.n)")
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("found")


def _class_shares(rest: Column) -> Column:
    """Shares of the character classes of CLASS_REFERENCES, in their order, from word_chars and
    a text without its small letters and white space."""
    capitals, digits = F.regexp_count(rest, F.lit(r"\p{Lu}")), F.regexp_count(rest, F.lit(r"\p{Nd}"))
    points = F.regexp_count(rest, F.lit(r"[.,;:!?'\"()¿¡«»„“”’\-]"))
    others = F.regexp_count(rest, F.lit(r"[^\s\p{L}\p{M}\p{Nd}.,;:!?'\"()¿¡«»„“”’\-]"))
    counted = [capitals, digits, points, others]
    return F.transform(F.array(F.col("word_chars") - sum(counted[1:], counted[0]), *counted),
                       lambda n: n / F.greatest("word_chars", F.lit(1)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts, distances and verdicts of the rules.

    New columns, which replace others of these names: n_words, word_chars (code points in
    words), n_symbols (characters of #*$%&|<>), n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words, base_failed (under 20 words, or over 30 % of them in
    repeated windows), class_distance, word_distance, kept. Words are runs of characters
    other than space and 0x09-0x0D. ``kept`` is false if base_failed or if a distance is over
    its limit in a text long enough for that test. A null text counts as empty, so it fails;
    repeated rows are judged each; an empty table gives no rows.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "class_distance", "word_distance", "kept"]
    kept = [c for c in docs.columns if c.lower() not in new]
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), body.alias("body"))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    judged = judged.withColumns({"words": F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), ""), "lines": lines,
                                 "rest": F.regexp_replace("body", r"[\p{Ll}\s]+", "")})
    judged = count_repeated_words(judged).withColumns({
        "n_words": F.size("words").cast("bigint"),
        "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
        "n_symbols": (F.length("rest") - F.length(F.translate("rest", "#*$%&|<>", ""))).cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")})

    common = sorted({w for words in WORD_REFERENCES.values() for w in words})
    judged = judged.withColumns({
        "classes": _class_shares(F.col("rest")),
        "common": F.filter(F.transform("words", F.lower), lambda w: w.isin(common))}).drop("words", "lines", "body", "rest")
    # The number of each common word, from the runs of equal words in sorted order.
    judged = judged.withColumn("common", F.sort_array("common"))
    judged = judged.withColumn("runs", F.expr(
        "filter(transform(common, (w, i) -> if(i = 0 or w <> common[i - 1], i, -1)), i -> i >= 0)"))
    judged = judged.withColumn("met", F.map_from_arrays(
        F.expr("transform(runs, i -> common[i])"),
        F.expr("transform(runs, (i, k) -> (coalesce(get(runs, k + 1), size(common)) - i) / greatest(n_words, 1))")))
    by_word = []
    for k, words in enumerate(WORD_REFERENCES.values()):
        shares = F.transform(F.lit(list(words)), lambda w: F.coalesce(F.col("met")[w], F.lit(0.0)))
        judged = judged.withColumn(f"shares_{k}", shares)
        rest = F.greatest(1 - F.aggregate(f"shares_{k}", F.lit(0.0), lambda a, p: a + p), F.lit(0.0))
        shares = F.concat(f"shares_{k}", F.array(rest))
        by_word.append(jensen_shannon(shares, [n / 1000 for n in words.values()] + [1 - sum(words.values()) / 1000]))
    by_class = [jensen_shannon(F.col("classes"), list(r)) for r in CLASS_REFERENCES.values()]
    judged = judged.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        "class_distance": F.least(*by_class), "word_distance": F.least(*by_word)})
    far = (((F.col("word_chars") >= CLASS_LEAST_CHARACTERS) & (F.col("class_distance") > CLASS_DISTANCE))
           | ((F.col("n_words") >= WORD_LEAST_WORDS) & (F.col("word_distance") > WORD_DISTANCE)))
    # The always true condition on the row number keeps Spark from moving a filter on ``kept``
    # below the steps above, which would repeat their expressions many times over.
    judged = judged.withColumn("kept", (F.monotonically_increasing_id() >= 0) & ~F.col("base_failed") & ~far)
    return judged.select(*[F.col("row").getField(c).alias(c) for c in kept], *new)
