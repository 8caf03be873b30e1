"""Detect credentials in text using only built-in Spark functions.

A high-recall regex extracts candidates, most of which are checksums, identifiers or placeholders.
A random forest trained on labelled findings filters out these false positives. It is fitted with
MLlib and compiled to one SQL expression, so scanning needs no Python UDFs and never shuffles texts.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.llm.documents import DOCUMENT_KEY, key_columns
from pilotlight.operators.projection import with_columns_once
from pilotlight.workspace import checkpoint

_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s\\]*+-----END [A-Z ]*PRIVATE KEY-----"
)
_PASSWORD_IN_URL = r"(?<=\w:)[^\s:/@]{6,}+(?=@\w)"
_ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)(?=\p{L}*+[\d_!#$%&*+@^~-])[^\s"',;:=<>()]{8,}+"""
_NO_PLAIN_WORD = r"(?![A-Z]?[a-z]++(?![\w+/-]))"
_LONG_TOKEN = r"(?=[\w+/-]{16})" + _NO_PLAIN_WORD + r"[\w+/-]++(?:\.[\w-]{8,}+){0,4}+"
_PADDING = r"""(?:={1,2}+(?!["']?[\w$]))?"""
_COMBINED_PATTERN = "|".join(
    [_PRIVATE_KEY, _PASSWORD_IN_URL, _ASSIGNED_VALUE, _LONG_TOKEN]
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:{_COMBINED_PATTERN}){_PADDING}"

# Words that are common in identifiers, paths and placeholders.
DICTIONARY = """
    abstract access account api application auth build cache change class client config connection
    content controller create data database default demo docs dummy environment error example
    factory fake file handler here index insert internal item key library local manager message
    model module name none null number object page pass password path placeholder private process
    project provider public read redacted replace request resource response sample secret server
    service session settings source string system table test this todo token type update user util
    value version with word write your
""".split()

# Prefixes of widely used key and token formats.
_ISSUER_PREFIX = (
    "^(-----BEGIN|A[KS]IA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|[sr]k[_-]|xox[abp]-)"
)

# Feature patterns matched against a candidate's surrounding text or its document path.
_SECRET_WORDS = r"secret|token|passw|pwd|credential|bearer|auth|key|://\w+:$"
_HARMLESS_WORDS = (
    r"commit|checksum|sha\d|md5|digest|hash|uuid|etag|version|public|trace|request"
)
_SAMPLE_PATHS = "test|example|sample|fixture|docs?/|readme|lock"
_SETTINGS_PATHS = r"\.env|conf|settings|credential|secret|deploy"

_CONTEXT_CHARACTERS = 40
MAJORITY_VOTE_THRESHOLD = 0.5


@dataclass(frozen=True)
class SecretModel:
    """A random forest as SQL over a ``features`` array, and the dictionary used to build features."""

    votes_sql: str
    dictionary: tuple[str, ...]


def fit_secret_model(
    labelled: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 31,
    depth: int = 9,
    max_examples: int = 50_000,
    seed: int = 0,
) -> SecretModel:
    """Train a model on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses at most ``max_examples`` distinct findings, sampled by hash. Findings without a value or
    label are skipped. If none remain, the model classifies every candidate as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_findings = labelled.select(columns).where(
        (F.length("value") > 0) & F.isnotnull("is_secret")
    )
    examples = (
        valid_findings.distinct()
        .orderBy(F.xxhash64(*columns), *columns)
        .limit(max_examples)
    )
    if valid_findings.isEmpty():
        return SecretModel("1D", tuple(dictionary))
    features = _build_features(
        *(F.coalesce(name, F.lit("")) for name in columns[:-1]), dictionary
    )
    training_df = examples.select(
        array_to_vector(features).alias("features"),
        F.col("is_secret").cast("int").alias("label"),
    )
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    forest = classifier.fit(checkpoint(training_df))
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretModel(f"({' + '.join(tree_exprs)}) / {trees}D", tuple(dictionary))


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source"
) -> DataFrame:
    """Return one row per candidate, scored by the fraction of trees that classify it as a secret.

    The output has ``doc_id``, zero-based ``start`` and ``length`` in code points, ``score``, and
    the columns of a labelled finding, so reviewed rows can be used for retraining. Null texts have
    no candidates, null paths are treated as empty, and exact duplicate rows are reported once.
    """
    keyed = docs.select(
        "doc_id", *key_columns("text", path), "text", F.col(path).alias("path")
    )
    scanned = _with_secret_candidates(
        keyed.where(F.col("text").rlike(CANDIDATE_PATTERN)), model
    )
    explode_expr = F.posexplode_outer("found").alias("place", "found")
    exploded = scanned.select("doc_id", *DOCUMENT_KEY, "path", explode_expr)
    candidates = (
        exploded.select("doc_id", *DOCUMENT_KEY, "path", "place", "found.*")
        .drop("gap")
        .distinct()
    )
    length = F.length("value")
    end = F.sum(F.col("gap_length") + length).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    )
    return candidates.select(
        "doc_id",
        (end - length).alias("start"),
        length.alias("length"),
        "score",
        (F.col("score") > MAJORITY_VOTE_THRESHOLD).alias("is_secret"),
        *("value", "before", "after", "path"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str = "source",
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``replacement``, preserving all rows, other text and nulls."""
    passthrough_columns = [f"column_{i}" for i in range(len(docs.columns))]
    aliased_docs = docs.select("*", "text", path).toDF(
        *passthrough_columns, "text", "path"
    )

    def redact_candidate(candidate: Column) -> Column:
        value = F.when(
            candidate["score"] > MAJORITY_VOTE_THRESHOLD, replacement
        ).otherwise(candidate["value"])
        return F.concat(candidate["gap"], value)

    redacted_text = F.concat(
        F.array_join(F.transform("found", redact_candidate), ""),
        F.element_at("gaps", -1),
    )
    has_secret = F.array_max("found.score") > MAJORITY_VOTE_THRESHOLD
    text = F.when(has_secret, redacted_text).otherwise(F.col("text"))
    redacted_docs = _with_secret_candidates(aliased_docs, model).withColumn(
        passthrough_columns[docs.columns.index("text")], text
    )
    return redacted_docs.select(passthrough_columns).toDF(*docs.columns)


def _with_secret_candidates(df: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``found``, the scored candidates in ``text``, and ``gaps``, the text around them."""
    values, gaps = F.col("values"), F.col("gaps")
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))

    def add_context(value: Column, index: Column) -> Column:
        # A long config key can itself be a candidate, so extend the context past the previous one.
        preceding_text = F.concat_ws(
            "", F.get(gaps, index - 1), F.get(values, index - 1), gaps[index]
        )
        context_length = F.lit(_CONTEXT_CHARACTERS)
        return F.struct(
            value.alias("value"),
            gaps[index].alias("gap"),
            F.length(gaps[index]).alias("gap_length"),
            F.substring_index(F.right(preceding_text, context_length), "\n", -1).alias(
                "before"
            ),
            F.substring_index(F.left(gaps[index + 1], context_length), "\n", 1).alias(
                "after"
            ),
        )

    def extract_features(candidate: Column) -> Column:
        return _build_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            path,
            model.dictionary,
        )

    df = with_columns_once(
        df, values=F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    df = with_columns_once(
        df, gaps=F.when(F.size(values) > 0, F.split("text", CANDIDATE_PATTERN))
    )
    df = with_columns_once(df, found=F.transform(values, add_context))
    df = df.withColumn("measured", F.transform("found", extract_features))
    scores = F.expr(f"transform(measured, features -> {model.votes_sql})")
    scored = F.zip_with(
        "found", scores, lambda candidate, score: candidate.withField("score", score)
    )
    return with_columns_once(df, found=scored)


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)

    def contains_pattern(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    char_class_ratios = [
        match_ratio(char_class)
        for char_class in ("[a-z]", "[A-Z]", r"\d", "[_-]", "[/.]", r"\p{XDigit}")
    ]
    transition_ratios = [
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    context_features = [
        contains_pattern(before, _SECRET_WORDS),
        contains_pattern(before, _HARMLESS_WORDS),
        contains_pattern(before, r"""[=:] ?["']?$"""),
        contains_pattern(after, _SECRET_WORDS),
        contains_pattern(after, _HARMLESS_WORDS),
        contains_pattern(after, "^@"),
    ]
    features = [
        F.length(value),
        *char_class_ratios,
        *transition_ratios,
        match_ratio(f"(?i){dictionary_pattern}"),
        value.rlike(_ISSUER_PREFIX),
        contains_pattern(path, _SAMPLE_PATHS),
        contains_pattern(path, _SETTINGS_PATHS),
        *context_features,
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the ``If``, ``Else`` and ``Predict`` lines of an MLlib tree's debug string to SQL."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (.+)\)", line)
    if not split:
        return str(round(float(line.rpartition(" ")[2])))
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
