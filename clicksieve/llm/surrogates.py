"""Format-preserving pseudonymization of personal data (PII) with native Spark expressions and joins.

Each *mention* in a text is normalized to an *entity*: numbers are reduced to their digits, and
addresses and names are lowercased. Every entity in the corpus gets one surrogate, derived from a
keyed hash and checked for collisions with all real entities and all other surrogates. The
surrogate is then formatted to match each mention. The mapping is therefore consistent across the
corpus and one-to-one.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    format_string,
    inline,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from clicksieve.functions.columns import let
from clicksieve.llm.frames import (
    nested_literal,
    merge_splits,
    split_by_pattern,
    with_struct_fields,
)
from clicksieve.llm.personal_names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    TITLES,
)
from clicksieve.llm.spans import find_spans, replace_spans
from clicksieve.operators.joins import lookup
from clicksieve.storage.folders import Folder, materialize, get_shared_folder

ATTEMPT_RANGES = (range(0, 2), range(2, 10), range(10, 50))
"""Attempt numbers for each pass. An entity is retried only if its earlier candidates collided."""

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_CARD = r"(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\w)"
_SSN = r"\d{3}-\d{2}-\d{4}(?![\w-])"

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
    "card": rf"(?<!\w){_CARD}",
    "ssn": rf"(?<![\w-]){_SSN}",
    "ipv4": rf"(?<!\w|\d\.){_IPV4}",
    "ipv6": (
        rf"(?<![\w:])[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|"
        rf"(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})(?![\w:])"
    ),
    "phone": (
        r"(?<![\w+])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|"
        rf"\+\d(?:(?:[.-]| (?!{_IPV4}|{_CARD}|{_SSN}))?\(?\d\)?){{6,13}}\d)(?!\d)"
    ),
}
"""Patterns for structured PII. Card numbers aren't validated, as a mistyped one is still PII."""

_NUMERIC_KINDS = ("card", "ssn", "phone")
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+\d)?"
_STRUCTURED = "|".join(PATTERNS.values())

_NAME_WORD = r"(?<![\p{L}\p{N}])\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON = (
    rf"(?=\p{{Lu}}|г-)(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.?|{_GIVEN_NAME})"
    rf"(?: (?:{_GIVEN_NAME}|\p{{Lu}}\.)){{0,3}} {_NAME_WORD}"
)


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``replacements``, sorted ``(start, end, kind, replacement)`` edits.

    Offsets refer to the original text. In addition to ``PATTERNS``, a known given name or title
    followed by a capitalised word is detected as a person, whose names are replaced throughout that
    document.

    Surrogates preserve length, case, separators, script, country code and top-level domain. Names
    keep their gender; card numbers keep their first digit and pass the Luhn check. Given names are
    permuted within their list; no other surrogate equals a real entity in the corpus. If no unused
    value is found for a format, the entity falls back to a keyed tag like ``[ipv4 5f0c...]``.

    Null text stays null. Ids are not used, so they may be null or duplicated. Anyone with access to
    the query plan can recover the key.
    """
    pii_docs, unmatched_docs = split_by_pattern(
        docs, f"{_STRUCTURED}|{_PERSON}", "personal"
    )
    with get_shared_folder(docs.sparkSession).scratch() as scratch:
        mentions = materialize(_find_mentions(pii_docs), "mentions", scratch)
        surrogates = choose_surrogates(
            mentions.select("kind", "entity"), secret_key, scratch
        )
        edit = struct("start", "end", "kind", _format_surrogate().alias("replacement"))
        sorted_edits = sort_array(collect_list(edit)).alias("replacements")
        edits = (
            lookup(mentions, surrogates, ["kind", "entity"])
            .groupBy("row_no")
            .agg(sorted_edits)
        )
        edits = materialize(edits, "edits")
    rewritten_text = replace_spans(col("text"), col("replacements")).alias("text")
    return with_struct_fields(
        merge_splits(pii_docs, unmatched_docs, edits, "replacements"),
        struct(rewritten_text),
    )


def choose_surrogates(
    entities: DataFrame, secret_key: bytes, scratch: Folder
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, entity)``.

    Each pass selects the first unused candidate per entity. If several entities select the same
    candidate, it is assigned to the one that sorts first and the rest are retried in the next pass.
    """
    distinct_entities = materialize(entities.distinct(), "entities", scratch)
    mapped_name = nested_literal(
        _build_given_name_mapping(secret_key), "map<string, string>"
    )[col("entity")]
    assignments = [
        distinct_entities.filter(col("kind") == "given_name").withColumn(
            "surrogate", mapped_name
        )
    ]
    pending = distinct_entities.filter(col("kind") != "given_name")
    reserved_values = distinct_entities.toDF("kind", "surrogate")
    for attempts in ATTEMPT_RANGES:
        if pending.isEmpty():
            break
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        candidates = candidates.withColumn(
            "surrogate",
            let(_keyed_hash(secret_key, col("attempt")), _generate_surrogate),
        )
        new_assignments = (
            lookup(candidates, reserved_values, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "entity")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assignments.append(materialize(new_assignments, "surrogates", scratch))
        reserved_values = reserved_values.union(
            assignments[-1].select("kind", "surrogate")
        )
        pending = pending.join(assignments[-1], ["kind", "entity"], "left_anti")
        pending = materialize(pending, "entities", scratch)
    fallback_tag = format_string(
        "[%s %.32s]", "kind", _keyed_hash(secret_key, lit("tag"))
    )
    return reduce(
        DataFrame.unionByName,
        assignments,
        pending.withColumn("surrogate", fallback_tag),
    )


def _find_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return non-overlapping PII mentions as ``(row_no, start, end, value, kind, entity)`` rows."""
    text = col("row.text")
    value = col("value")
    kind = col("kind")
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 0), " ")
    name_words = array_except(
        regexp_extract_all(full_names, lit(_NAME_WORD), 0), lit(TITLES)
    )
    names = pii_docs.select("row_no", explode(name_words).alias("value"))

    spans = when(text.rlike(_PERSON), find_spans(text, f"{_STRUCTURED}|{_NAME_WORD}"))
    patterns_by_kind = {**PATTERNS, "given_name": _GIVEN_NAME}
    kind_cases = (
        when(value.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns_by_kind.items()
    )
    matches = pii_docs.select(
        "row_no", inline(spans.otherwise(find_spans(text, _STRUCTURED)))
    )
    flagged_matches = lookup(
        matches, names.withColumn("is_name", lit(True)), ["row_no", "value"], "left"
    )
    digits = regexp_replace(regexp_replace(value, _COUNTRY_CODE, ""), r"\D", "")
    return (
        flagged_matches.withColumn("kind", coalesce(*kind_cases, lit("surname")))
        .filter(col("is_name") | kind.isin(*PATTERNS))
        .withColumn(
            "entity", when(kind.isin(*_NUMERIC_KINDS), digits).otherwise(lower(value))
        )
        .drop("is_name")
    )


def _build_given_name_mapping(secret_key: bytes) -> dict[str, str]:
    """Map each given name to the next in its HMAC-sorted list, wrapping around at the end.

    This ensures that no name maps to itself and no two names share a surrogate.
    """
    mapping = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(secret_key, name.encode(), "sha256"),
        )
        mapping |= zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return mapping


def _keyed_hash(secret_key: bytes, attempt: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of the kind, attempt and entity."""
    key_block = hashlib.sha256(secret_key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    message = concat_ws("\n", "kind", attempt, "entity").cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def _generate_surrogate(seed: Column) -> Column:
    """Generate a synthetic value with the same kind and format as the entity."""
    entity, kind = col("entity"), col("kind")

    def randomize(pattern: str, alphabets: dict[str, str] = ALPHABETS) -> Column:
        """Randomize the second of the pattern's three capture groups."""
        prefix, body, suffix = (
            regexp_extract(entity, f"^{pattern}$", group) for group in (1, 2, 3)
        )

        def randomize_char(character: Column, index: Column) -> Column:
            def sample_char(alphabet: Column) -> Column:
                return substring(
                    alphabet, _seeded_randint(length(alphabet), seed, index) + 1, 1
                )

            alphabet_cases = (
                when(character.rlike(char_class), chars)
                for char_class, chars in alphabets.items()
            )
            return coalesce(let(coalesce(*alphabet_cases), sample_char), character)

        return concat(
            prefix, array_join(transform(split(body, ""), randomize_char), ""), suffix
        )

    def randomize_octet(octet: Column, index: Column) -> Column:
        low = element_at(lit([1, 10, 100]), length(octet))
        return low + _seeded_randint(
            element_at(lit([10, 100, 255]), length(octet)) - low, seed, index
        )

    return (
        when(kind == "email", randomize(r"()(.*)(\..*)"))
        .when(kind == "card", let(randomize("(.)(.*)()."), _append_check_digit))
        .when(
            kind == "ipv4",
            concat_ws(".", transform(split(entity, r"\."), randomize_octet)),
        )
        .when(kind == "ipv6", randomize("(.)(.*)()", {"[0-9a-f]": "0123456789abcdef"}))
        .when(
            kind == "surname", randomize(f"()(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)")
        )
        .otherwise(randomize("()(.*)()"))
    )


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return pmod(xxhash64(seed, index), upper_bound).cast("int")


def _append_check_digit(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(split(reverse(digits), "").cast("array<int>"), compute_luhn_term)
    check_digit = pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10))
    return concat(digits, check_digit.cast("string"))


def _format_surrogate() -> Column:
    """Format ``surrogate`` with the separators, country code and case of the original ``value``."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")
    characters = split(surrogate, "")
    separators = split(regexp_replace(value, _COUNTRY_CODE, ""), r"\d")
    formatted_digits = zip_with(
        separators, characters, lambda sep, digit: concat_ws("", sep, digit)
    )
    case_matched_chars = zip_with(
        split(value, ""),
        characters,
        lambda old, new: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    country_code = regexp_extract(value, _COUNTRY_CODE, 0)
    return (
        when(surrogate.startswith("["), surrogate)
        .when(
            kind.isin(*_NUMERIC_KINDS),
            concat(country_code, array_join(formatted_digits, "")),
        )
        .otherwise(array_join(case_matched_chars, ""))
    )
