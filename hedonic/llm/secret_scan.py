"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

Any long string with digits may be a key, a number or an identifier. Which it
is shows in its length, how often letters and digits alternate, how much of it
is made of known words, where it stands, and what it is called there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.sizes import join_counted
from hedonic.llm.words import let

_NAME = r"(?<![\w+/.-])[+/.-]*+(?!(?:AKIA|ASIA)[A-Z0-9]{16})"
_SET = r"""["']?\s{0,3}[=:]\s{0,3}"""
PASSWORD_NAMES = r"(?i:passw(?:or)?d|passphrase|pwd)"
SECRET_NAMES = (r"(?i:token(?!i[sz]|s\b)|secret(?!ar)|passw|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key"
                r"|auth(?!or)|credential)")
# Keys that their form gives away, whatever stands before them.
KEY_FORMS = (r"(?:^|[^A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_\w{36}|github_pat_\w{22}"
             r"|eyJ[\w-]{8,}\.[\w-]{8,}|-----BEGIN [A-Z ]*PRIVATE KEY)")
CANDIDATE = "|".join((
    # A private key with all its lines.
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----)",
    # The name of a password, then anything in quotes, or a word that has a digit or follows = at once.
    _NAME + rf"(?=[\w+/.-]{{2,}}+{_SET})(?=[\w+/.-]*?{PASSWORD_NAMES})([\w+/.-]++){_SET}"
    r"""(?:["']((?<=")[^"\r\n]{6,}+(?="|$)|(?<=')[^'\r\n]{6,}+(?='|$))"""
    r"""|((?:(?<==)|(?=[^\s\d]*+\d))[^\s"'`&;,()\[\]{}<>$]{6,}+)(?![(\[{]))""",
    # Another secret's name, then 8 or more letters, digits and signs with a digit, or 16 or more in quotes.
    _NAME + rf"(?=[\w+/.-]{{2,}}+{_SET})(?=[\w+/.-]*?{SECRET_NAMES})([\w+/.-]++){_SET}"
    r"""["']?((?:(?=[A-Za-z_+/.-]*+\d)[\w+/.-]{8,}+|(?<=["'])[\w+/.-]{16,}+)={0,2}+)""",
    # An optional name, then 16 or more letters, digits and signs, a digit among them, and = as padding only.
    rf"""(?:{_NAME}([\w+/.-]{{2,}}+){_SET}["']?)?"""
    r"""(?<![\w+/.-])((?=[A-Za-z_+/.-]*+\d)[\w+/.-]{16,}+={0,2}+)"""))
_NAME_GROUPS, _VALUE_GROUPS = (2, 5, 7), (1, 3, 4, 6, 8)
KNOWN_WORDS = ("example", "sample", "test", "dummy", "placeholder", "version", "release", "image", "file", "http",
               "user", "name", "page", "index", "data", "uuid", "hash", "sha256", "null", "none")
FEATURES = ("length", "digits", "changes", "variety", "known", "path", "named", "secret_name")


def secret_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      known_words: Sequence[str] = KNOWN_WORDS) -> DataFrame:
    """``(key, digest, place, name, candidate)`` and the features of every candidate in every text.

    ``sure`` is 1 for keys of a known form and for what is called a password.
    Null texts have none; ``place`` counts a text's candidates from 0.
    """
    def groups(numbers: Sequence[int]) -> Column:
        """What the one of these groups that took part has matched."""
        return F.concat(*(F.regexp_extract("match", CANDIDATE, i) for i in numbers))
    found = (docs.select(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
                         F.posexplode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("place", "match"))
             .select("key", "digest", "place", groups(_NAME_GROUPS).alias("name"), groups(_VALUE_GROUPS).alias("candidate")))
    size = F.length("candidate")

    def share(pattern: str) -> Column:
        """The part of a candidate's characters that the pattern matches."""
        return 1 - F.length(F.regexp_replace("candidate", pattern, "")) / size
    known = share("(?i)" + "|".join(known_words))
    password = F.col("name").rlike(PASSWORD_NAMES) & (known < 0.5)
    return found.withColumns({
        "sure": (F.col("candidate").rlike(KEY_FORMS) | password).cast("double"),
        "length": size.cast("double"), "digits": share(r"\d"),
        "changes": F.regexp_count("candidate", F.lit(r"\d(?=\D)|\D(?=\d)")) / size,
        "variety": F.size(F.array_distinct(F.split("candidate", ""))) / F.least(size, F.lit(16)),
        "known": known,
        "path": F.regexp_count("candidate", F.lit("[/.]")).cast("double"),
        "named": (F.col("name") != "").cast("double"),
        "secret_name": F.col("name").rlike(SECRET_NAMES).cast("double")})


def findings_by_rule(candidates: DataFrame) -> DataFrame:
    """Candidates with a sure ``label``, to learn from where nobody has labelled any.

    Sure secrets have a known form, or are named as such and mix letters and
    digits; sure others are plain numbers or contain known words or paths. A
    random-looking string without a name may be either and has no label.
    """
    mixed = F.col("digits").between(0.05, 0.95) & (F.col("variety") > 0.5) & (F.col("known") < 0.2)
    label = (F.when((F.col("sure") == 1) | (F.col("secret_name") == 1) & mixed, 1.0)
             .when((F.col("secret_name") == 0) & (~mixed | (F.col("path") > 0)), 0.0))
    return candidates.withColumn("label", label).filter("label is not null")


def fit_secret_forest(findings: DataFrame, max_rows: int = 20_000, trees: int = 20,
                      depth: int = 6, seed: int = 7) -> RandomForestClassificationModel | None:
    """Fit on labelled findings (``label`` 0 or 1): about ``max_rows`` of each label, chosen by hash.

    None if there are no findings of one of the labels.
    """
    counts = {r["label"]: r["n"] for r in findings.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get(0.0) or not counts.get(1.0):
        return None
    part = F.pmod(F.xxhash64("key", "candidate"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, max_rows / counts[1.0]).otherwise(max_rows / counts[0.0])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings.filter(part < share))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.select("features", "label"))


def judge_candidates(candidates: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``candidates`` with ``probability`` and ``secret``; without a forest, their names decide.

    The forest judges only what is not sure.
    """
    if forest is None:
        judged = candidates.withColumn("probability", F.col("secret_name"))
    else:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
        judged = (forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
                  .drop("features", "rawPrediction", "prediction"))
    return (judged.withColumn("probability", F.greatest("probability", "sure"))
            .withColumn("secret", F.col("probability") >= 0.5))


def redact_secrets(docs: DataFrame, judged: DataFrame, key: str = "doc_id", text: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret of a text replaced by ``mark``; other texts and columns stay as they are.

    Secrets are replaced where they were found, and where the same text holds
    the same candidate again. Equal words that are no candidates stay, and so
    do full stops after a secret.
    """
    bare = F.rtrim("candidate", F.lit("."))
    place = F.struct("place", F.struct(F.length("candidate").alias("size"), F.length(bare).alias("bare")))
    repeated = (judged.groupBy(F.col("key").alias("_key"), F.col("digest").alias("_digest"), bare)
                .agg(F.bool_or("secret").alias("secret"), F.collect_set(place).alias("places")).filter("secret"))
    secrets = (repeated.groupBy("_key", "_digest")
               .agg(F.map_from_entries(F.flatten(F.collect_list("places"))).alias("_secrets")))

    def clean(found: Column) -> Column:
        """The text between candidates, each piece with what follows it; a candidate ends its match."""
        def piece(before: Column, place: Column) -> Column:
            match, secret = F.get(found, place), F.try_element_at(F.col("_secrets"), place)
            marked = F.concat(F.left(match, F.length(match) - secret["size"]), F.lit(mark),
                              F.right(match, secret["size"] - secret["bare"]))
            return F.concat(before, F.coalesce(marked, match, F.lit("")))
        return F.array_join(F.transform(F.split(text, CANDIDATE, -1), piece), "")
    columns = [F.col(f"`{c}`") for c in docs.columns if c != text]
    marked = docs.withColumn("_own", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    redacted = let(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), clean)
    return (join_counted(marked, secrets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_own") == F.col("_digest")), "left")
            .select(*columns, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(redacted).alias(text))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
