"""Secret detection: a random forest removes false positives among secret-like strings.

A finding is any value assigned to a name for secrets, a run of at least 16 characters of the
usual key alphabets that holds a digit, a JSON web token or the body of a PEM block.
Its features are its length, its character classes and the changes between them, how much
of it dictionary words cover, the path it stands in and the words around it.  The forest is
trained from labelled findings.  Everything is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.session import run_dir

# Words that speak for a secret when they name a value.
SECRET_NAMES = "secret|secret[_-]?key|token|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?:orization)?|credential|bearer"
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
# The body of a PEM block, of any length up to the next mark, and a JSON web token are one
# finding each, whatever their parts look like.
PEM = r"(?<=-----)(?<=-----BEGIN [A-Z ]{0,30}-----)(?>[\s\S]{16,}?(?=-----))(?=-----END)"
WEB_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]+){1,4}"
# Any value assigned to a name for secrets: within quotes, else up to a blank or the next name.
ASSIGNMENT = (r"(?<=[=:>][ \t]{0,16}[\"'`]?|(?i:bearer|basic)[ \t])"
              rf"(?<=(?i:{SECRET_NAMES})[^A-Za-z=:\n]{{0,16}}[=:]{{1,3}}>?[ \t]{{0,16}}[\"'`]?(?:(?i:bearer|basic)[ \t])?)")
# A quote behind an odd number of backslashes does not end a quoted value.
ESCAPED = r"(?<=(?<!\\)(?:\\\\){0,8}\\)"
QUOTED = "|".join(rf"(?<={q})(?!\s*{q})(?:[^\n]+?(?={q})(?!{ESCAPED})|[^{q}\n]+(?={q}))" for q in "\"'`")
BARE = (r"(?!(?i:bearer|basic)[ \t])[^\s\"'`=:>]\S*?"
        r"(?=[\"'`,;.)\]}>]{0,8}(?:\s|\z)|[\"'`]?[&,;][\w\"' -]{1,40}[=:]|</)")
ASSIGNED = f"{ASSIGNMENT}(?:{QUOTED}|{BARE})"
FINDING = f"{PEM}|{ASSIGNED}|{WEB_TOKEN}|{RUN}"
# What a text with a finding holds at least, found by far cheaper patterns.
ROOTS = ("secret", "token", "passw", "pwd", "key", "auth", "credential", "bearer")
NAMED = rf"(?i:{SECRET_NAMES})[^A-Za-z=:\n]{{0,16}}[=:]"
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16}"
# Characters of text looked at on either side of a finding.
CONTEXT = 48
# Words that name harmless long values.
HARMLESS_NAMES = "sha1|sha256|md5|checksum|digest|commit|revision|uuid|guid|etag|card|phone|iban|isbn|order|serial|page|certificate|public key"
# How keys of known kinds begin, and what stands before a key that is sent or stored.
KEY_STARTS = r"^(eyJ[A-Za-z0-9_-]{8}|AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k[_-]|xox[abeoprs]-|npm_|hf_|pypi-)"
BEFORE_KEYS = r"((?i:\b(bearer|basic)\s+)|PRIVATE KEY( BLOCK)?-----\s*|\beyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]+\.)?)$"
# Literals and code that stand where a value is assigned, and placeholders for a value.
LITERALS = (r"^(?i:null|none|nil|true|false|yes|no|undefined|str|string|int|integer|bytes|bool|boolean|any|object|required|optional)\W*$|"
            r"^[\w.>-]+[(\[]|^(self|this|os|process|env|request|req|config|settings|args|options|params)\.\w")
PLACEHOLDERS = r"^(\$?\{.*|\$\(.*|\$[A-Z_]+|<.*|%[(\w].*|[*.xX_-]+|\[SECRET\])$"
# Values that stand for nothing else are replaced wherever they occur in a text, others where they were found.
DISTINCTIVE = r"^(?=[\s\S]*[A-Za-z])(?=[\s\S]*[^A-Za-z])[\s\S]{8,}$|^[\s\S]{16,}$"
# Words and short numbers between marks, as in paths and slugs, and UUIDs.
PLAIN_PARTS = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|"
               r"(?<![A-Za-z0-9])([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?![A-Za-z0-9])|[/_+-]")
# A plain word after a colon, with the sentence going on behind it.
WORD, SENTENCE = r"^[A-Za-z]?[a-z]{0,15}$", r"^,? [a-z]+\b(?![=:])"
# A plain word given as a secret in this many different texts is none.
COMMON = 5
# Words that are common inside identifiers, paths and placeholders.
DICTIONARY = ("example|sample|test|dummy|placeholder|changeme|your|user|name|file|path|data|value|index|table|image|version|"
              "release|module|package|class|function|default|config|document|report|number|string|http|www|com|org|html|json|the|and|ing|tion")
HARMLESS_PATHS = "test|example|sample|fixture|docs?/|mock"
REPLACEMENT = "[SECRET]"
# The forest is trained on at most this many labelled findings, those with the smallest hash.
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 20, 6
SECRET_CHANCE = 0.5
FEATURES = ("length", "digits", "upper", "lower", "symbols", "hex", "changes", "distinct", "dictionary",
            "assigned", "quoted", "secret_name", "harmless_name", "harmless_path", "key_form", "plain_parts", "literal", "sentence")


def may_hold_secrets(text: Column) -> Column:
    """Whether ``FINDING`` can match: False for most texts, without its cost."""
    lower = F.lower(text)
    named = reduce(or_, [F.contains(lower, F.lit(root)) for root in ROOTS]) & text.rlike(NAMED)
    return F.coalesce(named | F.contains(text, F.lit("-----BEGIN ")) | F.contains(text, F.lit("eyJ")) | text.rlike(LONG_RUN), F.lit(False))


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """One row per finding: doc_id, text_hash, ordinal (its place among the findings of the text
    from 0), value, before and after (the text around it) and path."""
    text = docs.filter(may_hold_secrets(F.col("text")) & F.col("text").rlike(FINDING)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), path.cast("string").alias("path"), F.regexp_extract_all("text", F.lit(FINDING), F.lit(0)).alias("values"),
        F.transform(F.split("text", FINDING), lambda x: F.struct(F.right(x, F.lit(CONTEXT)).alias("end"), F.left(x, F.lit(CONTEXT)).alias("start"))).alias("gaps"))
    # Where findings stand close together, the text before one takes in the end of the last.
    before = lambda i: F.right(F.concat(F.coalesce(F.get("values", i - 1), F.lit("")), F.get("gaps", i)["end"]), F.lit(CONTEXT))
    around = F.transform("values", lambda v, i: F.struct(i.alias("ordinal"), v.alias("value"), before(i).alias("before"),
                                                         F.get("gaps", i + 1)["start"].alias("after")))
    return text.select("doc_id", "text_hash", "path", F.inline(around))


def with_features(findings: DataFrame) -> DataFrame:
    value, before = F.col("value"), F.col("before")
    length = F.length(value)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def says(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(f"(?i)({pattern})"), F.lit(False)).cast("double")

    features = {
        "length": length, "digits": share("[0-9]"), "upper": share("[A-Z]"), "lower": share("[a-z]"), "symbols": share("[^A-Za-z0-9]"),
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "changes": F.regexp_count(value, F.lit("(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64)),
        "dictionary": share(f"(?i)({DICTIONARY})"),
        "assigned": says(before, r"[=:]\s*[\"'`]?$"), "quoted": says(before, "[\"'`]$"),
        "secret_name": says(before, f"({SECRET_NAMES})[^A-Za-z]*(basic\\s+)?$"), "harmless_name": says(before, f"({HARMLESS_NAMES})[^A-Za-z]*$"),
        "harmless_path": says(F.col("path"), HARMLESS_PATHS),
        "key_form": value.rlike(KEY_STARTS) | F.coalesce(before.rlike(BEFORE_KEYS), F.lit(False)), "plain_parts": share(PLAIN_PARTS),
        "literal": value.rlike(PLACEHOLDERS) | (value.rlike(LITERALS) & ~F.coalesce(before.rlike("[\"'`]$"), F.lit(False))),
        "sentence": value.rlike(WORD) & F.coalesce(before.rlike(r":[ \t]+$") & F.col("after").rlike(SENTENCE), F.lit(False)),
    }
    return findings.withColumns({k: v.cast("double") for k, v in features.items()})


def seed_labels(findings: DataFrame) -> DataFrame:
    """Labels for findings that speak for themselves, to start without a reviewed set:
    values of varied characters that are assigned to a name for secrets or have the form of a
    known kind of key are secrets (1).  Plain numbers, values under a harmless name, literals and
    code, and values made of words, of short parts or of few characters are not (0).  Nor are plain
    words with the sentence going on behind them, or that many texts have in such a place: a
    secret is hardly ever shared by texts that differ.  Others are left out."""
    spread = (findings.filter(F.col("value").rlike(WORD)).groupBy(F.col("value").alias("word")).agg(F.count_distinct("text_hash").alias("texts"))
              .filter(F.col("texts") >= COMMON))
    findings = findings.join(spread, findings["value"] == spread["word"], "left")
    word = (F.col("sentence") > 0) | F.col("texts").isNotNull()
    named = (F.col("secret_name") > 0) & (F.col("assigned") > 0) & (F.col("dictionary") < 0.3) & (F.col("literal") == 0) & ~word
    known = (F.col("key_form") > 0) & (F.col("plain_parts") < 0.8) & (F.col("dictionary") < 0.5)
    harmless = ((F.col("digits") == 1) | (F.col("harmless_name") > 0) | (F.col("dictionary") >= 0.5) | (F.col("distinct") < 0.1)
                | (F.col("literal") > 0) | word | ((F.col("plain_parts") >= 0.8) & (F.col("secret_name") == 0)))
    return findings.withColumn("label", F.when((named | known) & (F.col("distinct") > 0.15), 1.0).when(harmless, 0.0)).filter("label IS NOT NULL")


def judge_findings(docs: DataFrame, labelled: DataFrame | None = None, path: Column | None = None) -> DataFrame:
    """Every finding of ``docs`` with its features, ``chance`` of being a secret and ``is_secret``.

    ``labelled`` holds reviewed findings (value, before, path, label 0 or 1); without it
    ``seed_labels`` of the same findings are used.  With labels of one kind only, that label
    is the answer for all; without any, every finding counts as a secret.  NULL and empty
    texts have no findings; repeated rows have theirs repeated.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "credentials")
    with_features(find_candidates(docs, F.lit(None) if path is None else path)).write.parquet(f"{folder}/findings")
    findings = spark.read.parquet(f"{folder}/findings")
    known = seed_labels(findings) if labelled is None else with_features(labelled.filter("label IS NOT NULL"))
    sample = (known.select(*FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("value", "before").alias("order"))
              .orderBy("order", *FEATURES).limit(TRAINING_FINDINGS).persist())
    kinds = [r.label for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        judged = findings.withColumn("chance", F.lit(kinds[0] if kinds else 1.0))
    else:
        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(vector.transform(sample))
        judged = forest.transform(vector.transform(findings)).withColumn("chance", vector_to_array("probability")[1])
    sample.unpersist()
    return judged.select("doc_id", "text_hash", "ordinal", "value", "before", "after", "path", *FEATURES, "chance", (F.col("chance") >= SECRET_CHANCE).alias("is_secret"))


def redact_secrets(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REPLACEMENT`` and n_chars, where the
    table has it, set to the new length.

    All rows and columns stay, repeated rows and those with a NULL text too; an empty table
    stays empty.  Only texts that may hold a finding are joined with the secrets."""
    place = (F.lit(None) if path is None else path).cast("string")
    secrets = (judge_findings(docs, path=path).filter("is_secret").groupBy("doc_id", "text_hash", "path")
               .agg(F.collect_set("ordinal").alias("ordinals"), F.collect_set(F.when(F.col("value").rlike(DISTINCTIVE), F.col("value"))).alias("secrets")))
    secrets = secrets.select("ordinals", "secrets", *(F.col(c).alias(f"of_{c}") for c in ("doc_id", "text_hash", "path")))
    rows = docs.filter(may_hold_secrets(F.col("text"))).select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), place.alias("path"))
    same = (F.col("text_hash") == F.col("of_text_hash")) & F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & F.col("path").eqNullSafe(F.col("of_path"))
    rows = rows.join(secrets, same, "left")
    values = F.regexp_extract_all("row.text", F.lit(FINDING), F.lit(0))
    kept = F.transform(values, lambda v, i: F.when(F.array_contains("ordinals", i), REPLACEMENT).otherwise(v))
    parts = F.zip_with(F.split("row.text", FINDING), kept, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    # Longer values go first, so that a value inside another one leaves no rest.
    ordered = F.reverse(F.array_sort(F.transform("secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("value")))))
    clean = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(
        F.aggregate(ordered, F.array_join(parts, ""), lambda text, s: F.replace(text, s["value"], F.lit(REPLACEMENT))))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("secrets").isNull(), F.col("row.n_chars")).otherwise(F.length("clean")).cast(dict(docs.dtypes)["n_chars"])
    cleaned = rows.withColumn("clean", clean).select(*(v.alias(k) for k, v in columns.items()))
    return docs.filter(~may_hold_secrets(F.col("text"))).union(cleaned)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding in ``documents``, judged.  Values are given as hashes only."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (judge_findings(docs, path=F.col("source"))
            .select("doc_id", "ordinal", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"), "chance", "is_secret"))
