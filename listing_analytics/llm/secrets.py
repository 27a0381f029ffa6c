"""Secrets in texts: long tokens, with false findings removed by a random forest.

A finding is a run, within a word, of at least ``SHORTEST`` letters, digits and signs of
common encodings.  Most are ordinary long words, checksums or identifiers.  The forest
tells secrets from them by length, changes between kinds of characters, the part covered
by the corpus's frequent words, the path the text comes from and what the neighbouring
words speak of.  It learns from labelled findings: the caller's, or ``EXAMPLES`` together
with those of the corpus that are beyond doubt.  All steps are Spark expressions and
Spark's own learners.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize

SHORTEST = 16
VALUE = r"[A-Za-z0-9_+/=-]{16,}"
#: A name and the sign after it at the start of a run, as in API_KEY=..., with enough left for a value.
NAME_IN_RUN = r"^(.*=)[^=]{16,}={0,2}$"
#: The name at the end of a text that assigns what follows, in code, settings, JSON or URLs.
ASSIGNING = r"""(?<![\w.$-])([\w.$-]++)["'\\\])]*\s*(?:=>|:=|=+|:)\s*["'`(\[\\]*$"""
MAX_LABELLED = 10_000
DICTIONARY_WORDS = 300
KEY_NAMES = r"(?i)token|secret|password|passwd|api_?key|access_?key|credential"
#: Neighbouring words that introduce credentials, and words that introduce checksums, versions, identifiers and numbers.
CREDENTIAL_WORDS = r"(?i)token|secret|passw|pwd|api.?key|access.?key|credential|auth|bearer|login|log.in"
HARMLESS_WORDS = (
    r"(?i)(?<![a-z])(commit|revision|version|sha-?[0-9]+|md5|crc|hash|digest|checksum|fingerprint|etag|integrity|[ug]uid|request|trace"
    r"|cache|count|length|size|number|build|image|base64|public|static|file)(?![a-z])"
)
#: Findings labelled by hand, with made-up values in place of the braces: secrets, then look-alikes.
EXAMPLES = {
    1: [
        'token = "{hex40}"', "API_KEY={base64}", '{"user":"me","password":"{hex16}"}', "Authorization: Bearer {hex40}",
        "export SECRET_ACCESS_KEY={base64}", "access_key_id = {upper20}", "our old one was {upper20} and it still works",
        "please use {hex40} for now", "send {base64} with it", "they gave me {hex32} today", "curl -u admin:{base64} host",
        "see https://host.example/?access_token={hex40}&page=2", "client_secret: {hex32}", "{upper20}", "{hex40}",
    ],
    0: [
        "commit {hex40}", "sha1={hex40}", "image@sha256:{hex64}", "token_count: sha1-{hex40}", 'etag: "{hex32}"', "md5 {hex32}",
        'integrity="sha512-{base64}"', "request {uuid} failed", "revision {hex40} of the file", "checksum: {hex64}", "cache_key: {hex32}",
        "public key {base64}", "password_hash_version={hex16}", "secret file digest {hex64}", "order {digits16} was sent", "token {digits16}",
        "password = your_password_goes_here", "token = getTokenFromRequestHeader(request)", "secret = load_secret_from_environment()",
        "an internationalization of it", "see /usr/share/documentation/index",
    ],
}
VALUES_PER_EXAMPLE = 60


def secret_candidates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Findings of every whole text: (``id``, ``place`` of the word, ``run`` in it, ``value``, ``path``, ``key``, ``before``, ``earlier``, ``after``).

    Every run of a word is a finding; ``run`` numbers them from 0.  ``key`` is the
    name that the value is assigned to, in the same word or before it, or an empty
    string; it is not part of ``value``.  Neighbours are
    the words around the finding, signs at their ends included; a missing neighbour
    or path is an empty string.  A null text has no findings.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    source = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), words.alias("words"))
    near = lambda place: F.coalesce(F.get("words", place), F.lit(""))
    long_enough = lambda place: (F.length(near(place)) >= SHORTEST) & near(place).rlike(VALUE)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), long_enough)

    def findings(place: Column) -> Column:
        runs = F.regexp_extract_all(near(place), F.lit(VALUE), F.lit(0))
        leads = F.zip_with(F.concat(F.array(F.lit("")), runs), F.split(near(place), VALUE), lambda run, gap: F.concat(F.right(run, F.lit(100)), gap))
        both = F.zip_with(runs, F.slice(leads, 1, F.size(runs)), lambda run, lead: F.struct(run.alias("value"), lead.alias("lead")))
        return F.transform(both, lambda found, run: F.struct(
            place.alias("place"), run.alias("run"), found["value"].alias("value"), found["lead"].alias("lead"),
            near(place - 1).alias("before"), near(place - 2).alias("earlier"), near(place + 1).alias("after"),
        ))

    found = source.select("id", "path", F.inline(F.flatten(F.transform(places, findings))))
    name = F.regexp_extract("value", NAME_IN_RUN, 1)
    lead = F.when(F.col("run") == 0, F.concat_ws(" ", "earlier", "before", "lead")).otherwise(F.col("lead"))
    key = F.regexp_extract(F.right(F.concat(lead, name), F.lit(200)), ASSIGNING, 1)
    value = F.substr("value", F.length(name) + 1)
    return found.select("id", "place", "run", value.alias("value"), "path", key.alias("key"), "before", "earlier", "after")


def frequent_words(documents: DataFrame, *, text_col: str = "text") -> list[str]:
    """The corpus's most frequent words of four to eight letters, counted over all texts."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b\p{L}{4,8}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row["word"] for row in top.collect()]


def assigned_to_key(findings: DataFrame) -> DataFrame:
    """``findings`` with a ``label``: 1 for values with letters and digits assigned to a name such as token, else 0."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return findings.withColumn("label", (mixed & F.col("key").rlike(KEY_NAMES)).cast("double"))


def example_findings(spark: SparkSession) -> DataFrame:
    """The findings of ``EXAMPLES`` with their ``label``, each with ``VALUES_PER_EXAMPLE`` made-up values."""
    labelled = [(label, form) for label, forms in EXAMPLES.items() for form in forms]
    forms = F.array(*[F.struct(F.lit(float(label)).alias("label"), F.lit(form).alias("form")) for label, form in labelled])
    forms = spark.range(1).select(F.inline(forms))
    texts = forms.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(VALUES_PER_EXAMPLE))))
    digest = F.sha2(F.concat_ws(":", "form", "number"), 256)
    encoded = F.base64(F.unhex(digest))
    values = {
        **{f"hex{length}": F.left(digest, F.lit(length)) for length in (16, 32, 40, 64)},
        "base64": encoded,
        "upper20": F.concat(F.lit("AKIA"), F.left(F.regexp_replace(F.upper(encoded), "[^A-Z0-9]", ""), F.lit(16))),
        "uuid": F.regexp_replace(F.left(digest, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "digits16": F.lpad(F.abs(F.xxhash64(digest)).cast("string"), 16, "7"),
    }
    text: Column = F.col("form")
    for name, value in values.items():
        text = F.replace(text, F.lit(f"{{{name}}}"), value)
    found = secret_candidates(texts.select("label", text.alias("text"), F.lit("").alias("source")), id_col="label")
    return found.withColumn("label", F.col("id"))


def certain_findings(findings: DataFrame) -> DataFrame:
    """The findings whose ``label`` is beyond doubt: values assigned to a credential's name, and those without digits or without letters.

    The words around the former are blanked, so that a forest has to tell them by their values.
    """
    labelled = assigned_to_key(findings)
    named = (F.col("label") == 1) & ~F.col("key").rlike(HARMLESS_WORDS)
    plain = ~F.col("value").rlike("[0-9]") | ~F.col("value").rlike("[A-Za-z]")
    hidden = {name: F.when(F.col("label") == 1, "").otherwise(F.col(name)) for name in ("key", "before", "earlier", "after")}
    return labelled.where(named | plain).withColumns(hidden)


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the numbers that the forest sees."""
    value, length = F.col("value"), F.length("value")
    share = lambda count: (count / length).cast("double")
    changes = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"
    covered: Column = F.lit(0)
    if dictionary:
        covered = length - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=len, reverse=True)), ""))
    # The name that a value is assigned to says more than the words before it; a long neighbour counts by its end.
    words = [F.right(name, F.lit(100)) for name in ("earlier", "before")]
    around = F.when(F.col("key") != "", F.col("key")).otherwise(F.concat_ws(" ", *words))
    return findings.withColumns(
        {
            "length": F.least(length, F.lit(1000)).cast("double"),
            "digits": share(F.regexp_count(value, F.lit("[0-9]"))),
            "changes": share(F.regexp_count(value, F.lit(changes))),
            "covered": share(covered),
            "credential": around.rlike(CREDENTIAL_WORDS).cast("double"),
            "harmless": F.concat_ws(" ", around, F.left(value, F.lit(SHORTEST)), F.left("after", F.lit(100))).rlike(HARMLESS_WORDS).cast("double"),
            "known_path": F.nullif("path", F.lit("")),
        }
    )


def train_secret_model(labelled: DataFrame, dictionary: list[str]) -> PipelineModel | None:
    """A forest fitted to at most ``MAX_LABELLED`` findings of each label, those with the lowest hash; None without both labels.

    ``labelled`` has the columns of ``secret_candidates`` and ``label`` (1 secret, 0 not).
    """
    columns = ["value", "path", "key", "before", "earlier", "after", "label"]
    pick = lambda label: labelled.where(F.col("label") == label).select(*columns).orderBy(F.xxhash64(*columns), *columns).limit(MAX_LABELLED)
    sample = materialize(with_features(pick(1.0).union(pick(0.0)), dictionary))
    if sample.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=["known_path"], outputCol="paths", numFeatures=16)
    assembler = VectorAssembler(inputCols=["length", "digits", "changes", "covered", "credential", "harmless", "paths"], outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, featureSubsetStrategy="0.4", seed=1)
    fitted = forest.fit(assembler.transform(hasher.transform(sample)))
    return PipelineModel([hasher, assembler, fitted])


def find_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every finding with its score from 0 to 1: (``id_col``, ``place``, ``run``, ``value``, ``score``, ``is_secret``).

    Without ``labelled`` findings, the forest learns from ``example_findings`` and from the documents' own ``certain_findings``.
    """
    findings = materialize(secret_candidates(documents, id_col=id_col, text_col=text_col, path_col=path_col))
    dictionary = frequent_words(documents, text_col=text_col)
    if labelled is None:
        columns = ["value", "path", "key", "before", "earlier", "after", "label"]
        examples = example_findings(documents.sparkSession).select(*columns)
        labelled = certain_findings(findings).select(*columns).union(examples)
    model = train_secret_model(labelled, dictionary)
    scored = findings.withColumn("score", F.lit(0.0))
    if model is not None:
        scored = model.transform(with_features(findings, dictionary))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_col), "place", "run", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))
