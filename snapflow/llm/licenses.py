"""License detection by sentence matching (German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files"). The scan is a projection of built-in functions, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm import license_catalog as catalog
from snapflow.llm.license_catalog import LicenseRule
from snapflow.operators.keyed import make_unique_column_name

UNKNOWN = "UNKNOWN"

# A sentence ends at a period (except in an abbreviation), a line with no words, or the newline before a license tag.
# Other newlines are ignored because license texts are hard-wrapped.
_SENTENCE_END = (
    r"(?i)\.(?<!\bv\.|\bver\.|\binc\.|\bltd\.)(?=\s)"
    r"|\n[^\w\n]*+\n"
    r"|\n(?=[^\w\n]*+(?:spdx-)?licen[cs]e[\w-]*+:)"
)
# The end of a line holding a license tag and its value is also a sentence boundary.
_TAG_LINE = r"(?im)(?:^[^\w\r\n\x85\u2028\u2029]*+licen[cs]e|spdx-license-identifier):[^\w\n]*+\w.*+"

_NORMALISATION = (
    ("<[^<>]{0,200}+>", " "),
    (r"n['’]t\b", " not"),
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?:v|(?<=[a-z]))(?=\d)", " "),
    (r"\b(?:the|version|ver|v)\b", " "),
    (r"[^\p{L}\p{N}]+", " "),
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = catalog.RULES
) -> DataFrame:
    """Detect licenses in the full ``text`` of each row, adding or replacing these columns:

    * ``sentence_ids``: the IDs of the legal sentences in order, with ``UNKNOWN`` for any that is not in the catalog.
    * ``licenses``: the distinct licenses whose rules match that sequence, in order of appearance.
    * ``license`` and ``category``: the most restrictive license and its category; ties go to the first. If nothing
      matches, ``license`` is null and ``category`` is ``unknown`` when there are legal sentences, otherwise ``none``.

    Licenses that are only mentioned or are negated are ignored. Null or empty text has no sentences, and runtime is
    linear in text length. Duplicate rows are scanned independently, and empty input returns an empty DataFrame.
    """
    matches_col = make_unique_column_name(docs, "_fitting")
    df = docs.withColumn("sentence_ids", _extract_sentence_ids(F.col("text")))
    df = df.withColumn(matches_col, _match_rules(F.col("sentence_ids"), rules))
    ranked = F.transform(
        matches_col,
        lambda rule, position: F.struct(rule.rank, position, rule.alias("rule")),
    )
    most_restrictive = F.array_min(ranked).rule
    default_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return df.withColumns(
        {
            "licenses": F.array_distinct(F.col(matches_col).license),
            "license": most_restrictive.license,
            "category": F.coalesce(most_restrictive.category, default_category),
        }
    ).drop(matches_col)


def _extract_sentence_ids(text: Column) -> Column:
    sentences = F.split(F.regexp_replace(text, _TAG_LINE, "$0\n\n"), _SENTENCE_END)
    legal_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(catalog.LEGAL_WORDS)
    )
    ids = F.flatten(
        F.transform(
            F.transform(legal_sentences, _normalize_sentence), _classify_sentence
        )
    )
    return F.when(text.rlike(catalog.LEGAL_WORDS), ids).otherwise(
        F.array().cast("array<string>")
    )


def _normalize_sentence(sentence: Column) -> Column:
    sentence = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    for pattern, replacement in _NORMALISATION:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _classify_sentence(sentence: Column) -> Column:
    """Return the IDs of all clauses and license grants in a sentence, in order of appearance."""
    license_lists = F.regexp_extract_all(sentence, F.lit(catalog.GRANTED_LIST))
    names = F.regexp_extract_all(
        F.concat(F.array_join(license_lists, " ,"), F.lit(" ")),
        F.lit(f"{catalog.NAME} "),
        0,
    )
    clauses = {pattern: F.lit(name) for name, pattern in catalog.SENTENCES.items()}
    clauses[catalog.GRANTED_LIST] = F.array_join(
        F.transform(names, _granted_license_ids), " "
    )
    candidates = (
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("place"), ids.alias("ids")
        )
        for pattern, ids in clauses.items()
    )
    matches = F.sort_array(
        F.filter(
            F.array(*candidates), lambda clause: (clause.place > 0) & (clause.ids != "")
        )
    )
    return F.split(F.regexp_replace(F.array_join(matches.ids, " "), "^$", UNKNOWN), " ")


def _granted_license_ids(name: Column) -> Column:
    ids = []
    for family_name, family in catalog.FAMILIES.items():
        prefix = rf"^{family.pattern}{catalog.BEFORE_VERSION} "
        suffixes = (
            F.when(name.rlike(prefix + _version_pattern(version)), f"-{version}")
            for version in family.versions
        )
        identifier = F.concat(
            F.lit(f"UNDER_{family_name}"), F.coalesce(*suffixes, F.lit(""))
        )
        ids.append(F.when(name.rlike(rf"^{family.pattern}\b"), identifier))
    return F.concat_ws(
        " ", F.coalesce(*ids), F.when(name.rlike(catalog.OR_LATER), "OR_LATER")
    )


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major} (?![1-9] (?!clause))" if minor == "0" else f"{major} {minor} "


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find matching rules by replacing each rule's sentence IDs with its index in turn, then extracting the indices."""
    replacements = F.array(
        *(
            F.array(
                F.lit("".join(f"<{name}>" for name in rule.sentences.split())),
                F.lit(f"#{index};"),
            )
            for index, rule in enumerate(rules)
        )
    )
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        replacements, sequence, lambda acc, pair: F.replace(acc, pair[0], pair[1])
    )
    rule_indices = F.regexp_extract_all(
        F.when(F.size(sentence_ids) > 0, rewritten).otherwise(""), F.lit(r"#(\d+);")
    )

    rule_structs = F.array(*map(_rule_to_struct, rules))
    matches = F.transform(rule_indices, lambda index: rule_structs[index.cast("int")])
    primary_matches = F.filter(matches, lambda rule: ~rule.fallback)
    return F.when(F.size(primary_matches) > 0, primary_matches).otherwise(matches)


def _rule_to_struct(rule: LicenseRule) -> Column:
    fields = {**rule._asdict(), "rank": catalog.CATEGORIES.index(rule.category)}
    return F.struct(
        *(
            F.lit(fields[name]).alias(name)
            for name in ("license", "category", "rank", "fallback")
        )
    )
