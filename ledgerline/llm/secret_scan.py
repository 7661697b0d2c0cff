"""Secret scan: find strings that look like credentials, then let a random forest drop false alarms.

What announces a value (a name such as "password") raises the alarm. The forest then judges the value
itself by its length, the transitions between its characters, how much of it dictionary words cover,
the path of its document, and the words around it. It learns from labelled findings. Without any, it
learns how announced values differ from ordinary words and addresses; the announcing word isn't among
its features then, so "password: required" can be told from a password. Everything runs as DataFrame
functions and Spark's own forest.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: Issuers' fixed beginnings of keys.
ISSUED = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abeprs]-|sk_live_|sk-(?=[A-Za-z_-]*[0-9])|glpat-|eyJ)"
#: Words that announce a credential. They end where a word ends; the short ones also begin there.
ANNOUNCER = (
    r"(?:(?i:passw(?:or)?ds?|passwort|passphrase|pwd|secrets?|tokens?|credentials?|(?:api|access|private|secret)[_.-]?keys?)"
    r"|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:pass|auth|authorization|bearer))(?![a-z]|(?<=[A-Z])[A-Z])"
)
#: A private key in PEM form, whole or cut off after its first lines.
PEM = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:(?:\s{1,4}[A-Za-z-]{4,20}: [^\r\n]{1,200}){0,4}[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,30}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n\\]{16,}(?<![\r\n]))"
#: The password in a web address: scheme://user:password@host.
ADDRESS = r"""://[^\s/:@"'<>]{0,200}:([^\s/"'<>]+)@"""
#: A value of at least four characters after an announcing word and '=' or ':', in quotes or up to a space.
ASSIGNED = (
    rf"""(?<![\w.-])[\w.-]{{0,80}}?{ANNOUNCER}[\w.-]{{0,40}}[\\"'\])]{{0,3}}\s{{0,3}}(?:=>|:=|==?|:)\s{{0,3}}(?:(?i:bearer|basic)\s)?(?![a-z+]{{0,20}}{ADDRESS.replace("([", "(?:[")})"""
    r"""(?:\\?"([^"\r\n\\]{4,}+)\\?"|'([^'\r\n]{4,}+)'|([^\s"'<>&]{3,}(?:&(?!\w{1,40}=)[^\s"'<>&]*){0,20}(?<![,.;:)\]}])))"""
)
#: A run of at least 16 key characters that has a digit or an issuer's beginning, and isn't itself the name of a value.
LONG = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|{ISSUED})(?![A-Za-z0-9+/_-]*{ANNOUNCER}[\w.-]{{0,40}}[\"']?\s{{0,3}}[=:])[A-Za-z0-9+/_-]{{16,}}"
CANDIDATE = f"{PEM}|{ADDRESS}|{ASSIGNED}|{LONG}"
_SPACE = r"[\x20\x09-\x0D]+"
EXAMPLE_PATH = r"(?i)(test|example|sample|doc|fixture)"
#: About the most findings of one label and kind that the forest is fitted on, and the words in the dictionary.
FIT_ROWS, DICTIONARY_WORDS = 50_000, 20_000
MASK = "[SECRET]"
_KEYS = ["doc_id", "place", "value"]
_KIND = ["issued", "announced"]
_SHAPE = ["length", "digits", "capitals", "symbols", "changes", "consonants", "covered", "example_path", "prose"]
#: Features only where labels come from elsewhere: rules label by them.
_EVIDENCE = [*_KIND, "neighbour"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, path, place, value, issued, announced, before, after) of every candidate in documents (doc_id, text, source).

    `place` is the number of the word that the value begins in, `before` and `after` up to three words
    around it. `issued` tells that its form alone makes it a credential: issuers' keys, private keys and
    passwords in web addresses.
    """
    rows = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.col("source").cast("string").alias("path"),
        F.split("text", CANDIDATE, -1).alias("between"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("matches"),
    )

    def spaces(text: Column) -> Column:
        return F.regexp_count(text, F.lit(_SPACE))

    steps = F.zip_with("between", "matches", lambda text, match: spaces(text) + F.coalesce(spaces(match), F.lit(0)))
    rows = rows.withColumn("steps", steps)

    def one(i: Column) -> Column:
        upto = F.aggregate(F.slice("steps", F.lit(1), i), F.lit(1), lambda total, n: total + n)
        return F.struct(
            F.element_at("matches", i).alias("match"), upto.alias("upto"),
            F.regexp_extract(F.right(F.element_at("between", i), F.lit(200)), r"(?:\S+\s+){0,3}\S*$", 0).alias("before"),
            F.regexp_extract(F.left(F.element_at("between", i + 1), F.lit(200)), r"^\S*(?:\s+\S+){0,3}", 0).alias("after"),
        )

    found = rows.select("doc_id", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size("matches")), one)).alias("one")).select("doc_id", "path", "one.*")
    match = F.col("match")
    assigned = F.concat(*[F.regexp_extract(match, f"^{ASSIGNED}", i) for i in (1, 2, 3)])
    address = match.startswith("://")
    value = F.when(address, F.regexp_extract(match, ADDRESS, 1)).when(assigned != "", assigned).otherwise(match)
    found = found.withColumn("value", value)
    return found.select(
        "doc_id", "path", (F.col("upto") - spaces(F.col("value"))).alias("place"), "value",
        (address | match.startswith("-----BEGIN ") | F.col("value").rlike(f"^{ISSUED}[A-Za-z0-9+/_-]{{8}}")).alias("issued"),
        ((F.col("value") != match) & ~address | F.col("value").rlike("[A-Za-z]") & F.col("before").rlike(ANNOUNCER + r"""[\s:="'(\[]{0,5}$""")).alias("announced"),
        "before", "after",
    )


def dictionary(documents: DataFrame) -> DataFrame:
    """The corpus's most frequent words of four to ten letters, counted over all texts."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z0-9])[a-z]{4,10}(?![a-z0-9])"), F.lit(0))).alias("word"))
    return words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).select("word")


def rule_examples(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Findings labelled by where they stand, with ordinary words to compare them with; each value once.

    Issued and announced values have label 1. Parts of web addresses have 0, and so do words that follow
    announced values and dictionary words put in their place. Other strings, such as hashes and ids,
    are left out: they look like credentials.
    """
    alarms = findings.where("issued OR announced")
    address = findings.where(~(F.col("issued") | F.col("announced")) & F.col("before").rlike(r"://\S*$"))
    following = F.regexp_extract("after", r"""\s([^\s"'<>]{3,}[^\s"'<>,.;:)\]}])""", 1)
    bins = F.lit(max(1, words.count()))
    case = F.pmod(F.xxhash64(*_KEYS), F.lit(4))
    written = F.when(case == 0, F.initcap("word")).when(case == 1, F.upper("word")).otherwise(F.col("word"))
    placed = alarms.withColumn("_bin", F.pmod(F.xxhash64(*_KEYS), bins)).join(words.withColumn("_bin", F.pmod(F.xxhash64("word"), bins)), "_bin")
    ordinary = alarms.withColumn("value", following).where("value <> ''").unionByName(placed.withColumn("value", written).select(*alarms.columns))
    ordinary = ordinary.withColumn("announced", F.lit(False)).withColumn("issued", F.lit(False)).unionByName(address)
    examples = alarms.withColumn("label", F.lit(1.0)).unionByName(ordinary.withColumn("label", F.lit(0.0)))
    rest = [c for c in findings.columns if c != "value"]
    return examples.groupBy("label", "value").agg(F.min(F.struct(*rest)).alias("one")).select("label", "value", "one.*")


def _features(findings: DataFrame, words: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    parts = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("_letters"))
    around = F.concat("before", F.lit(" "), "after")
    return findings.join(covered, "value", "left").select(
        *_KEYS, *[c for c in findings.columns if c == "label"],
        length.cast("double").alias("length"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"), share("[^A-Za-z0-9]").alias("symbols"),
        share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]").alias("changes"),
        share("(?i)[bcdfghjklmnpqrstvwxz]{3}").alias("consonants"),
        (F.coalesce("_letters", F.lit(0)) / length).alias("covered"),
        F.coalesce(F.col("path").rlike(EXAMPLE_PATH), F.lit(False)).cast("double").alias("example_path"),
        (F.regexp_count(around, F.lit(r"[\p{L}\s]")) / F.length(around)).alias("prose"),
        F.col("announced").cast("double").alias("announced"), F.col("issued").cast("double").alias("issued"),
        F.pmod(F.xxhash64(F.lower(F.regexp_extract("before", r"(\S*)\s*$", 1))), F.lit(32)).cast("double").alias("neighbour"),
    )


def _draw(known: DataFrame, amounts: list[Row]) -> DataFrame:
    """Draw findings by hash, up to FIT_ROWS of each label and kind, so that rare ones all stay.

    Both labels get the same total `weight`, however rare one of them is.
    """
    share, weight = F.lit(0.0), F.lit(0.0)
    drawn = {label: sum(min(r["count"], FIT_ROWS) for r in amounts if r["label"] == label) for label in {r["label"] for r in amounts}}
    for r in amounts:
        same = F.col("label") == r["label"]
        for name in _KIND:
            same &= F.col(name) == r[name]
        share = F.when(same, F.lit(FIT_ROWS / r["count"])).otherwise(share)
        weight = F.when(same, F.lit(sum(drawn.values()) / drawn[r["label"]])).otherwise(weight)
    return known.where(F.pmod(F.xxhash64(*_KEYS), F.lit(1_000_000)) < share * 1_000_000).withColumn("weight", weight)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, place, value, score) of the secrets in documents (doc_id, text, source).

    `labelled` has earlier findings (doc_id, place, value, label 0 or 1) of these documents. Without
    it, issued keys are secrets for certain (score 1), and the forest judges announced values; dictionary
    words don't pass as passwords. The score is the forest's probability, with both labels equally
    frequent. Null and empty texts have no findings; a null source is a path that tells nothing. If all
    labels are alike, they decide alone. Repeated rows give repeated findings.
    """
    scratch = Scratch(documents.sparkSession, "secret_scan")
    found = scratch.save(find_candidates(documents), "candidates")
    words = scratch.save(dictionary(documents), "dictionary")
    vectors = VectorAssembler(inputCols=_SHAPE if labelled is None else _SHAPE + _EVIDENCE, outputCol="vector")
    if labelled is None:
        rows = vectors.transform(scratch.save(_features(found.where("issued OR announced"), words), "features"))
        known = vectors.transform(_features(rule_examples(found, words), words))
    else:
        rows = vectors.transform(scratch.save(_features(found, words), "features"))
        known = rows.join(labelled.select(*_KEYS, F.col("label").cast("double").alias("label")).distinct(), _KEYS)
    known = scratch.save(known.select(*_KEYS, *_KIND, "vector", "label").where("label IS NOT NULL"), "labelled")
    amounts = known.groupBy("label", *_KIND).count().collect()
    labels = {r["label"] for r in amounts}
    if len(labels) < 2:
        scored = rows.withColumn("score", F.lit(max(labels, default=0.0)))
    else:
        forest = RandomForestClassifier(featuresCol="vector", labelCol="label", weightCol="weight", bootstrap=False, numTrees=24, maxDepth=6, seed=11)
        scored = forest.fit(_draw(known, amounts)).transform(rows).withColumn("score", vector_to_array("probability")[1])
    if labelled is None:
        scored = scored.withColumn("score", F.when(F.col("issued") == 1, 1.0).otherwise(F.col("score")))
    return scratch.save(scored.where(F.col("score") >= threshold).select(*_KEYS, "score"), "secrets")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret in documents' texts by a mask; all documents and columns stay, those without a doc_id too."""
    secrets = scan_secrets(documents).groupBy("doc_id").agg(F.collect_set("value").alias("_secrets")).withColumnRenamed("doc_id", "_doc")
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(longest_first, lambda secret: F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    # Whole values only: a short password may also be a part of ordinary words.
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(quoted, "|"), F.lit(")(?![A-Za-z0-9])"))
    clean = F.regexp_replace("text", pattern, F.lit(MASK))
    joined = documents.join(secrets, documents["doc_id"].eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*documents.columns)


def found_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All secrets in the documents, each with its document and word."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
