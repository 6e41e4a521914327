"""Detect secrets in text, including credential parts that look harmless in isolation.

High-confidence patterns are reported regardless of context. Low-confidence matches, such as a user
name, a short password, a 40-character string or a host name, are reported only if a complementary
part is nearby in the same paragraph or `[section]`: a secret requires an identifier or an endpoint,
and vice versa. The implementation uses only built-in Spark functions.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
)

from threadmood.functions.binding import bind
from threadmood.llm.documents import select_texts
from threadmood.sources.scratch import materialize

MAX_LINK_DISTANCE = 256

# Enumerated character classes compile to lookup tables; unions of ranges cause thread contention.
_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPER_ALPHANUMERIC = f"[{string.ascii_uppercase}{string.digits}]"
_HEX = "[0123456789abcdef]"
_BASE64 = f"[{_ALPHANUMERIC}+/]"
_VALUE_CHAR = f"[{_ALPHANUMERIC}+/_.=-]"
_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_ANY_VALUE_CHAR = r"""[^\s"'<>,;]"""
_PLACEHOLDER = (
    r"""(?i)[:=]\x20*["']?(?:[$%{*]|x{3}|(?:null|none|true|false|changeme)$)"""
)


class CredentialPattern(NamedTuple):
    """A rule selecting leftmost, non-overlapping matches of `pattern` that don't match `unless`."""

    kind: str
    role: str
    pattern: str
    unless: str | None = None


HIGH_CONFIDENCE_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE_CHAR}++",
        unless=rf"^\w++{_ASSIGNMENT}{_VALUE_CHAR}{{1,7}}\z",
    ),
    CredentialPattern("access", "identifier", f"AKIA{_UPPER_ALPHANUMERIC}{{12,}}+"),
    CredentialPattern("hex", "secret", f"{_HEX}{{32,}}+"),
)
LOW_CONFIDENCE_PATTERNS = (
    CredentialPattern(
        "password",
        "secret",
        f"(?i:pass(?:word|wd|phrase)?|pwd|secret(?:_?(?:access_?)?key)?|token|api_?key)"
        f"{_ASSIGNMENT}{_ANY_VALUE_CHAR}{{4,}}+",
        unless=_PLACEHOLDER,
    ),
    CredentialPattern(
        "password",
        "secret",
        r":(?<=://[^\s/:@]{1,64}:)[^\s/:@]{1,128}+@",
        unless=_PLACEHOLDER,
    ),
    CredentialPattern(
        "key",
        "secret",
        f"{_BASE64}{{24,}}+={{0,2}}",
        unless=r"^(?:\D*+|[^a-z]*+|[^A-Z]*+)\z",
    ),
    CredentialPattern(
        "user",
        "identifier",
        r"(?i:user(?:_?name|[_ ]?id)?|uid|login|account_?(?:name|sid)|(?:client|app|key)_?id)"
        f"{_ASSIGNMENT}{_ANY_VALUE_CHAR}++",
        unless=_PLACEHOLDER,
    ),
    CredentialPattern("user", "identifier", r"//[^\s/:@]{1,64}+(?=:[^\s/:@]{1,128}+@)"),
    CredentialPattern(
        "account",
        "identifier",
        rf"\b(?:ASIA{_UPPER_ALPHANUMERIC}{{16}}|AC{_HEX}{{32}})\b",
    ),
    CredentialPattern(
        "endpoint", "endpoint", rf"\b[a-z][a-z0-9+]{{1,15}}+://{_ANY_VALUE_CHAR}++"
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        f"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}{_ANY_VALUE_CHAR}++",
    ),
    CredentialPattern("endpoint", "endpoint", r"\b\d{1,3}+(?:\.\d{1,3}+){3}:\d{2,5}\b"),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in HIGH_CONFIDENCE_PATTERNS)
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}+\][\x20\t\r]*+\n)"
)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return one row per span: `doc_id`, `kind`, `role`, `start`, `end`, `by_rule` and `linked`.

    Offsets are in code points, with `end` exclusive. `by_rule` marks matches of
    `HIGH_CONFIDENCE_PATTERNS`, which are always reported. `linked` marks spans with a complementary
    part within `max_distance` characters, which `LOW_CONFIDENCE_PATTERNS` require. A low-confidence
    span contained in another span of the same role is dropped; if two spans are identical, the
    high-confidence one is kept.

    Null and empty texts produce no spans. See `documents` for the handling of null and duplicate
    ids, extra columns and empty tables.
    """
    spans = materialize(_parts(select_texts(docs)), "credential-parts")
    # Binned range join: each span is assigned to every bin of `max_distance` characters that it
    # overlaps, and probes those bins plus one on each side. The bin width bounds the spans per bin.
    first_bin = floor(col("start") / max_distance)
    last_bin = floor(col("end") / max_distance)
    is_secret = col("role") == "secret"
    binned_df = spans.select(
        "doc_id",
        "scope",
        is_secret.alias("secret"),
        explode(sequence(first_bin, last_bin)).alias("stretch"),
        struct("start", "end").alias("other"),
    )
    probe_df = spans.withColumn("secret", ~is_secret).withColumn(
        "stretch", explode(sequence(first_bin - 1, last_bin + 1))
    )
    gap = greatest(col("start") - col("other.end"), col("other.start") - col("end"))
    linked_df = probe_df.join(
        binned_df, ["doc_id", "scope", "stretch", "secret"]
    ).filter(gap <= max_distance)

    span_columns = ["doc_id", "kind", "role", "start", "end", "by_rule"]
    findings = linked_df.select(*span_columns, lit(True).alias("linked")).unionByName(
        spans.filter("by_rule").select(*span_columns, lit(False).alias("linked"))
    )
    return findings.groupBy(*span_columns).agg(F.max("linked").alias("linked"))


def _parts(docs: DataFrame) -> DataFrame:
    """Extract the spans of all patterns, each with the index of its `scope`."""
    # Findings require a high-confidence match or a secret, so prefilter to scan most texts once.
    prefilter_rules = [
        *HIGH_CONFIDENCE_PATTERNS,
        *(rule for rule in LOW_CONFIDENCE_PATTERNS if rule.role == "secret"),
    ]
    candidates = docs.filter(
        col("text").rlike("|".join(rule.pattern for rule in prefilter_rules))
    )
    rules = [*HIGH_CONFIDENCE_PATTERNS, *LOW_CONFIDENCE_PATTERNS, _SCOPE_BREAK]
    match_array = concat(
        *(_extract_matches(rule, rule_id) for rule_id, rule in enumerate(rules))
    )
    matches = candidates.select("doc_id", inline(match_array)).repartition("doc_id")

    end = F.sum("advance").over(Window.partitionBy("doc_id", "form").orderBy("place"))
    spans = matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    is_break = col("role") == _SCOPE_BREAK.role
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    role_window = Window.partitionBy("doc_id", "role").orderBy(
        "start", desc("end"), "form"
    )
    max_prev_end = F.max("end").over(
        role_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.filter("valid")
        .withColumn("scope", count_if(is_break).over(doc_window))
        .withColumn("inside", coalesce(max_prev_end >= col("end"), lit(False)))
        .filter(~is_break & (col("by_rule") | ~col("inside")))
        .select("doc_id", "scope", "kind", "role", "start", "end", "by_rule")
    )


def _extract_matches(rule: CredentialPattern, rule_id: int) -> Column:
    """Return a struct per match with its `length` and `advance`.

    `advance` is the distance from the end of the previous match to the end of this one.
    """

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        return struct(
            lit(rule_id).alias("form"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule in HIGH_CONFIDENCE_PATTERNS).alias("by_rule"),
            index.alias("place"),
            length(match).alias("length"),
            (length(get(gaps, index)) + length(match)).alias("advance"),
            (~match.rlike(rule.unless) if rule.unless else lit(True)).alias("valid"),
        )

    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    return bind(
        split("text", rule.pattern),
        lambda gaps: transform(
            matches, lambda match, index: build_match_struct(match, index, gaps)
        ),
    )
