"""Rejecting documents whose letter and word mix diverges from their language.

Every document gets two histograms: characters by class, and words among the
common words of four languages. The reference of a language is the median share
of each class over its documents that pass the base rules, so neither a few very
long documents nor a large source of junk can move it far. A document whose Jensen-Shannon distance to
the reference of its language exceeds a threshold is rejected: tables, symbol
noise, shouting and word salad all shift one of the two mixes. Short documents
are spared, as a few words say little about a mix.

Everything is one projection over the texts and one small aggregate, in
built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle

SEPARATORS = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "that", "for", "with",
    "der", "die", "und", "das", "nicht", "ist", "ein", "mit",
    "le", "les", "et", "des", "que", "dans", "pour", "un",
    "el", "los", "y", "en", "la", "de", "por", "se",
]
CHARACTER_CLASSES = ["upper", "symbol", "gap", "other"]


def split_words(text: Column) -> Column:
    """The runs of characters between separators."""
    return F.array_remove(F.split(text, f"[ {SEPARATORS}]+"), "")


def _in_twos(items: Column, key) -> Column:
    """The entries of a sorted array whose key equals that of a neighbour."""
    # Binding the sorted array to a lambda variable evaluates it once.
    return F.flatten(F.transform(F.array(F.sort_array(items)), lambda s: F.filter(
        s, lambda x, k: F.coalesce((key(x) == key(F.get(s, k - 1))) | (key(x) == key(F.get(s, k + 1))),
                                   key(x) == key(F.get(s, k - 1)), key(x) == key(F.get(s, k + 1)), F.lit(False)))))


def _repeated_positions(runs: Column) -> Column:
    """How many words lie in a 3-word run whose hash occurs twice or more.

    Runs are first sorted as single numbers, the upper part of the hash and
    the place; only those with an equal upper part are compared in full.
    """
    place_bits = (1 << 24) - 1
    packed = F.transform(runs, lambda h, i: h.bitwiseAND(~place_bits).bitwiseOR(i.cast("long").bitwiseAND(place_bits)))
    near = _in_twos(packed, lambda x: x.bitwiseAND(~place_bits))
    places = F.transform(near, lambda x: x.bitwiseAND(place_bits).cast("int"))
    full = _in_twos(F.transform(places, lambda i: F.struct(F.get(runs, i).alias("h"), i.alias("i"))), lambda x: x["h"])
    covered = F.array_distinct(F.flatten(F.transform(full, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(F.size(covered)).cast("long")


def _letter(word: Column) -> Column:
    """One letter for each common word; a string of them is quick to count in."""
    return F.char(F.array_position(F.array(*map(F.lit, COMMON_WORDS)), word) + 64)


def text_measures(documents: DataFrame, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    """Counts of words, symbols, repeats, character classes and common words per row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = documents.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), text.alias("text"),
                             split_words(text).alias("words"))
    words = F.col("words")
    runs = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    lines = F.filter(F.split("text", "\n"), lambda s: F.length(F.translate(s, SEPARATORS + " ", "")) > 0)
    counted = split.select(
        "id", "lang", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length("text").alias("length"), runs.alias("runs"), lines.alias("lines"),
        F.array_join(F.transform(F.filter(words, lambda w: w.isin(COMMON_WORDS)), _letter), "").alias("common"),
        *[F.regexp_count("text", F.lit(p)).cast("long").alias(name) for name, p in
          (("n_symbols", SYMBOLS), ("upper", r"\p{Lu}"))])
    classes = {"upper": "upper", "symbol": "n_symbols", "gap": "length - word_chars",
               "other": "word_chars - upper - n_symbols"}
    common = F.col("common")
    return counted.select(
        "id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_positions(F.col("runs")).alias("n_repeat_words"),
        F.array(*[F.expr(classes[c]).cast("double") for c in CHARACTER_CLASSES]).alias("characters"),
        F.array(*[(F.length(common) - F.length(F.replace(common, _letter(F.lit(w))))).cast("double") for w in COMMON_WORDS],
                (F.col("n_words") - F.length(common)).cast("double")).alias("vocabulary"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column) -> Column:
    """``counts`` divided by their total, or zeros."""
    # The array is bound to a lambda variable with its total, so both are evaluated once.
    return F.flatten(F.transform(F.array(F.struct(counts.alias("c"), _total(counts).alias("t"))),
                                 lambda s: F.transform(s["c"], lambda c: F.when(s["t"] > 0, c / s["t"]).otherwise(0.0))))


def language_references(measures: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """``of_lang`` and, for each histogram of ``sizes``, the median share of every class as ``of_<name>``."""
    shares = measures.select(F.col("lang").alias("of_lang"), *[_shares(F.col(name)).alias(name) for name in sizes])
    # Rounded shares take few values, so exact medians need little memory however many documents there are.
    return shares.groupBy("of_lang").agg(*[
        F.array(*[F.percentile(F.round(F.get(name, F.lit(i)), 4), 0.5) for i in range(n)]).alias(f"of_{name}") for name, n in sizes.items()])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of counts."""
    def surprise(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(_shares(p), _shares(q), lambda x, y: surprise(x, y) + surprise(y, x))
    return F.sqrt(F.greatest(_total(terms) / 2, F.lit(0.0)))


def quality_verdicts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                     min_words: int = 50, max_repeat_percent: int = 50,
                     max_character_distance: float = 0.2, joint_distances: tuple[float, float] = (0.135, 0.2)) -> DataFrame:
    """One row per document with its counts, distances and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated 3-word runs. Others are
    kept unless their characters are further from the language's reference than
    ``max_character_distance``, or characters and common words both exceed
    their ``joint_distances``. Distances are NULL in a language of which no
    document passes the base rules. A NULL text counts as empty; NULL languages form a language of their own.
    Repeated rows are judged each.
    """
    measures = settle(text_measures(documents, id_column, text_column, lang_column))
    sizes = {"characters": len(CHARACTER_CLASSES), "vocabulary": len(COMMON_WORDS) + 1}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    reference = language_references(measures.where(~failed), sizes)
    joined = measures.join(reference, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    distances = [jensen_shannon(F.col(name), F.col(f"of_{name}")).alias(f"{name}_distance") for name in sizes]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = joined.select("id", *counts, failed.alias("base_failed"), *distances)
    characters, vocabulary = F.col("characters_distance"), F.col("vocabulary_distance")
    unusual = (characters > max_character_distance) | ((characters > joint_distances[0]) & (vocabulary > joint_distances[1]))
    return judged.select(F.col("id").alias(id_column), *counts, "base_failed", (~F.col("base_failed") & ~unusual).alias("kept"),
                         "characters_distance", "vocabulary_distance")
