"""Rule-based quality verdicts from how a text's characters and words are
distributed, in SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Character classes of the histogram; what none of them holds is the last class.
CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()-]", SYMBOL]
# Frequent function words of each language, as written inside a sentence.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
COMMON = 12

# A variable is bound to a value with transform(array(value), name -> ...)[0],
# so that each value is computed once for a text.
#
# Words in 3-word windows found twice or more: each window's hash takes the
# high bits of a number and its place the k low ones, so that sorted numbers
# put equal windows side by side; the places kept are then walked in order.
REPEATED_WORDS = """
transform(array(sort_array(transform(slice(ws, 1, greatest(size(ws) - 2, 0)), (w, i) ->
    shiftleft(shiftright(xxhash64(w, ws[i + 1], ws[i + 2]), k), k) | cast(i as long)))), s ->
  aggregate(
    sort_array(transform(
      filter(s, (e, j) -> shiftright(e, k) = shiftright(get(s, j - 1), k)
                       or shiftright(e, k) = shiftright(get(s, j + 1), k)),
      e -> e & (shiftleft(1L, k) - 1))),
    struct(0L as n, -3L as last),
    (t, i) -> struct(t.n + least(3L, i - t.last) as n, i as last),
    t -> t.n))[0]
"""
BY_WORD = f"""
transform(array(filter(split(text_, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')), ws ->
  transform(array(cast(ceil(log2(size(ws) + 1)) as int)), k ->
    transform(array(filter(ws, w -> w in ({{known}}))), seen ->
      struct(
        cast(size(ws) as long) as n_words,
        {REPEATED_WORDS} as n_repeat_words,
        transform(common_, c -> cast(size(filter(seen, w -> w = c)) as long)) as common))[0])[0])[0]
"""


def count_features(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``features``: counts of words, word
    characters, symbols, repeated lines and words, and the histograms of
    character classes and common words.

    Works on whole texts, one row at a time; a null text counts as empty.
    A column of ``docs`` already named ``features`` is replaced.
    """
    kept = [docs[c] for c in docs.columns if c != "features"]
    text = F.coalesce(docs["text"], F.lit(""))
    common = F.lit(None).cast("array<string>")
    for code, words in COMMON_WORDS.items():
        common = F.when(docs["lang"] == code, F.array(*map(F.lit, words))).otherwise(common)
    bound = docs.select(*kept, text.alias("text_"), F.coalesce(common, F.array().cast("array<string>")).alias("common_"))
    known = ", ".join(f"'{w}'" for w in sorted({w for words in COMMON_WORDS.values() for w in words}))
    text = bound["text_"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = [F.regexp_count(text, F.lit(c)).cast("long") for c in CLASSES]
    word_chars = F.length(text) - F.regexp_count(text, F.lit(SPACE))
    return bound.select(
        *[c for c in docs.columns if c != "features"],
        F.struct(
            F.expr(BY_WORD.format(known=known)).alias("by_word"),
            word_chars.cast("long").alias("word_chars"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
            F.array(*counts).alias("classes"),
        ).alias("features"),
    )


def shares(counts: Column, total: Column) -> Column:
    """The counts and what they leave of the total, as shares of it."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda c: F.greatest(c, F.lit(0)) / total)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence in bits of two lists of shares."""
    plogp = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (plogp(a) + plogp(b)) / 2 - plogp((a + b) / 2))
    return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)


def judge(
    featured: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.2,
) -> DataFrame:
    """Rows of :func:`count_features` with a struct column ``verdict``
    (base_failed, class_distance, word_distance, kept) instead.

    A text fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them in repeated 3-word windows.  Else the
    Jensen-Shannon distances of its histograms to those of all texts in its
    language decide.  What a text of its length would show by chance is taken
    off first, and a language with fewer than ``20 * min_words`` words has no
    reference, so its texts (and an empty table's) pass on the base rules.  A
    null language is a language of its own.
    """
    checkpoint_root(featured.sparkSession)
    rows = featured.checkpoint()
    f = F.col("features")
    n_words = f["by_word"]["n_words"]
    histograms = {"class": (f["classes"], f["word_chars"], len(CLASSES)), "word": (f["by_word"]["common"], n_words, COMMON)}
    sums = [F.sum(n_words).alias("words")]
    for kind, (counts, total, n) in histograms.items():
        each = [F.coalesce(F.sum(F.get(counts, F.lit(i))), F.lit(0)) for i in range(n)]
        sums += [F.array(*each).alias(kind), F.sum(total).alias(f"{kind}_total")]
    reference = rows.groupBy(F.col("lang").alias("lang_")).agg(F.struct(*sums).alias("all_"))
    # One row for each language, so the texts stay where they are.
    joined = rows.join(F.broadcast(reference), rows["lang"].eqNullSafe(reference["lang_"]), "left")

    def distance(kind: str) -> Column:
        counts, total, n = histograms[kind]
        by_chance = n / (8 * F.log(F.lit(2.0)) * total)
        all_ = F.col("all_")
        # A language without a list of common words has none on either side.
        theirs = F.slice(all_[kind], F.lit(1), F.size(counts))
        excess = divergence(shares(counts, total), shares(theirs, all_[f"{kind}_total"])) - by_chance
        return F.when(total > 0, F.sqrt(F.greatest(excess, F.lit(0.0))))

    failed = (n_words < min_words) | (100 * f["by_word"]["n_repeat_words"] > max_repeat_percent * n_words)
    measured = joined.select(
        *rows.columns,
        failed.alias("failed_"),
        (F.col("all_")["words"] < 20 * min_words).alias("usual_"),
        distance("class").alias("class_"),
        distance("word").alias("word_"),
    )
    near = (F.col("class_") <= max_class_distance) & (F.col("word_") <= max_word_distance)
    return measured.select(
        *rows.columns,
        F.struct(
            F.col("failed_").alias("base_failed"),
            F.col("class_").alias("class_distance"),
            F.col("word_").alias("word_distance"),
            (~F.col("failed_") & (F.col("usual_") | near)).alias("kept"),
        ).alias("verdict"),
    )
