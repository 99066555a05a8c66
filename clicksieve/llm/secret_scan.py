"""Credential detection, including matches that can only be identified from context.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong
(high-confidence) matches are always reported. Weak matches, such as a user name, a host or a
random-looking string, are reported only if a complementary part occurs in the same scope: a
paragraph or a config file section. Uses only native Spark expressions and joins.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from clicksieve.functions.columns import let
from clicksieve.llm.frames import merge_splits, split_by_pattern, with_struct_fields
from clicksieve.llm.spans import find_spans, replace_spans, running_totals


@dataclass(frozen=True)
class ScanRule:
    """A detection rule. Matches of ``pattern`` are discarded unless they also match ``check``."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR = r"""[^\s"',;&]"""

SCAN_RULES = (
    ScanRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        strong=True,
        check=rf"^[A-Za-z_]++{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    ScanRule("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    ScanRule("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    ScanRule(
        "linked_identifier",
        "identifier",
        r"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|uid|login|account(?:_?name|_?s?id)?|"
        rf"(?:client|app|key)_?id){_ASSIGNMENT}{_VALUE_CHAR}++|ASIA[A-Z0-9]{{16,}}|"
        r"(?<=://)[^\s/:@]++(?=:[^\s/@]++@)",
    ),
    ScanRule(
        "linked_secret",
        "secret",
        r"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd?|pin|auth|secret|token|"
        rf"(?:api|access|account|secret)_?key){_ASSIGNMENT}{_VALUE_CHAR}{{4,}}+|"
        r"://[^\s/:@]++:[^\s/@]++(?=@)",
    ),
    ScanRule(
        "linked_token",
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    ScanRule(
        "linked_endpoint",
        "endpoint",
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint(?:_url)?){_ASSIGNMENT}{_VALUE_CHAR}++|"
        r"\b(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s3|s?ftp|ssh|ldaps?|smtps?)"
        rf"://{_VALUE_CHAR}++|https?://(?=api\.|[\w.-]+\.amazonaws\.com|[^\s/@]++@){_VALUE_CHAR}++",
    ),
)

_SCOPE_BREAK = ScanRule(
    "break", "break", r"\n(?=[ \t\r]*+\n|\[[^\]\n]++\][ \t\r]*+\n|---)"
)

# Text with neither a strong match nor a candidate secret cannot produce findings.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in SCAN_RULES if rule.strong or rule.role == "secret"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` sorted by start, then ``SCAN_RULES`` order.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap.
    Null or empty text has no spans. Each row is scanned in full and independently, even if its id
    is null or duplicated.
    """
    candidate_docs, unmatched_docs = split_by_pattern(
        docs, _PREFILTER_PATTERN, "suspects"
    )
    sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
    kinds = lit([rule.kind for rule in SCAN_RULES])
    spans = transform(
        sorted_spans,
        lambda span: struct(
            get(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    findings = (
        _extract_findings(candidate_docs).groupBy("row_no").agg(spans.alias("secrets"))
    )
    return merge_splits(candidate_docs, unmatched_docs, findings, "secrets")


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the :func:`find_secrets` spans in ``text`` with ``marker``, merging overlapping spans.

    Adds ``redactions``, the replaced spans of the original text. Null text stays null.
    """
    candidate_docs, unmatched_docs = split_by_pattern(
        docs, _PREFILTER_PATTERN, "suspects"
    )
    span_window = Window.partitionBy("row_no").orderBy("start")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = struct("start", "end", lit(marker).alias("replacement"))
    redactions = (
        _extract_findings(candidate_docs)
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("stretch", count_if("after_gap").over(span_window))
        .groupBy("row_no", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_no")
        .agg(sort_array(collect_list(edit)).alias("redactions"))
    )
    redacted_text = replace_spans(col("text"), col("redactions")).alias("text")
    return with_struct_fields(
        merge_splits(candidate_docs, unmatched_docs, redactions, "redactions"),
        struct(redacted_text),
    )


def _extract_findings(candidate_docs: DataFrame) -> DataFrame:
    """Return strong matches, plus all matches in scopes with both a secret and a non-secret role."""
    scope_window = Window.partitionBy("row_no", "scope")
    is_secret = col("role") == "secret"
    return (
        candidate_docs.select("row_no", inline(_parts(col("row.text"))))
        .filter(col("role") != "break")
        .withColumn(
            "linked",
            bool_or(is_secret).over(scope_window)
            & bool_or(~is_secret).over(scope_window),
        )
        .filter(col("strong") | col("linked"))
    )


def _parts(text: Column) -> Column:
    """Return all candidate matches and scope breaks in text order, each with its scope index."""

    def find_rule_matches(rank: int, rule: ScanRule) -> Column:
        spans = F.filter(
            find_spans(text, rule.pattern), lambda s: s["value"].rlike(rule.check)
        )
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                lit(rank).alias("rank"),
                lit(rule.role).alias("role"),
                lit(rule.strong).alias("strong"),
            ),
        )

    def assign_scopes(spans: Column) -> Column:
        break_flags = transform(
            spans, lambda span: (span["role"] == "break").cast("int")
        )
        return zip_with(
            spans,
            running_totals(break_flags),
            lambda span, scope: span.withField("scope", scope),
        )

    matches = concat(
        *(
            find_rule_matches(*ranked_rule)
            for ranked_rule in enumerate([*SCAN_RULES, _SCOPE_BREAK])
        )
    )
    return let(sort_array(matches), assign_scopes)
