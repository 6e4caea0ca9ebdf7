"""Finding secrets in texts, with a random forest against false positives.

Long runs of key-like characters are candidates. Most are harmless: words,
card numbers, paths, addresses. A forest learns from labelled findings which
are secrets, by the candidate's length, how often its characters change kind,
how much of it common syllables cover, whether it belongs to a path or URL, and
the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle

# A run of characters that keys are made of, and what stands before it in its word.
_RUN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_SPLIT_RUN = rf"(.*?)({_RUN})"
# Words that name a secret when they stand before it.
NAMING_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|auth|credential|bearer)"
# Frequent letter pairs and triples of European languages.
SYLLABLES = "the|and|ing|ion|ent|her|tha|nth|ere|der|ich|ein|sch|ung|die|que|les|des|ment|con|par|est|er|in|on|an|en|es|re|st|te|ou|ie|la|de"
FEATURES = ["length", "changes", "digits", "uppers", "dictionary", "in_path", "named", "assigned"]


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, word, part, before, candidate`` of every key-like run in every text.

    ``word`` is the position of the word that holds it, ``part`` counts the runs
    of one word, and ``before`` holds the two words before and the beginning of
    its own. NULL and empty texts have none; repeated rows repeat theirs.
    """
    words = F.split(text_column, r"\s+")
    hits = F.filter(F.transform("words", lambda w, i: F.when(
        (F.length(w) >= 16) & w.rlike(_RUN),
        F.struct(i.alias("at"), F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("near"), w.alias("word")))),
        lambda hit: hit.isNotNull())
    split = documents.select(F.col(id_column).alias("id"), words.alias("words")).select("id", F.explode(hits).alias("hit"))
    runs = F.arrays_zip(F.regexp_extract_all("hit.word", F.lit(_SPLIT_RUN), F.lit(1)).alias("head"),
                        F.regexp_extract_all("hit.word", F.lit(_SPLIT_RUN), F.lit(2)).alias("run"))
    each = split.select("id", "hit", F.posexplode(runs).alias("part", "found"))
    return each.select(F.col("id").alias(id_column), F.col("hit.at").alias("word"), "part",
                       F.concat_ws(" ", "hit.near", "found.head").alias("before"), F.col("found.run").alias("candidate"))


def _share(candidate: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / F.length(candidate)


def add_features(findings: DataFrame) -> DataFrame:
    """``findings`` with one number per entry of ``FEATURES``; NULLs count as empty."""
    c, before = F.coalesce("candidate", F.lit(" ")), F.coalesce("before", F.lit(""))
    kinds = F.regexp_count(c, F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    measured = {
        "length": F.length(c), "changes": kinds / F.length(c), "digits": _share(c, "[0-9]"), "uppers": _share(c, "[A-Z]"),
        "dictionary": _share(F.lower(c), SYLLABLES), "in_path": before.rlike(r"(://|[./\\@])\S*$") | (F.regexp_count(c, F.lit("/")) > 1),
        "named": before.rlike(NAMING_WORDS), "assigned": before.rlike(r"[=:]\s*[\"'`]?$")}
    return findings.withColumns({name: value.cast("double") for name, value in measured.items()})


def training_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` different findings ``before, candidate, secret`` of each label, chosen by hash."""
    # Equal findings count once, else the copies of one could fill the sample.
    rows = labelled.where("secret IS NOT NULL").select("before", "candidate", F.col("secret").cast("double").alias("secret")).distinct()
    order = F.xxhash64("candidate", "before")
    return rows.where("secret = 1").orderBy(order).limit(max_rows).unionByName(rows.where("secret = 0").orderBy(order).limit(max_rows))


def train_filter(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A forest trained on labelled findings ``before, candidate, secret`` (0 or 1).

    At most ``max_rows`` different findings of each label are used, chosen by hash, so the
    same findings give the same forest. Unlabelled rows are left out. Unless
    both labels occur there is nothing to learn, and no forest.
    """
    sample = settle(add_features(training_sample(labelled, max_rows)))
    if sample.select("secret").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample.repartition(1))


def judge_findings(findings: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """``findings`` with the ``probability`` of a secret and the verdict ``is_secret``.

    Without a forest every finding counts as a secret.
    """
    if model is None:
        return findings.select("*", F.lit(1.0).alias("probability"), F.lit(True).alias("is_secret"))
    scored = model.transform(add_features(findings)).withColumn("secret_probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*findings.columns, F.col("secret_probability").alias("probability"), (F.col("secret_probability") >= threshold).alias("is_secret"))
