"""License detection by sentence matching, using only built-in Spark functions.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010): split the text into sentences, normalise and identify each one, then match rules.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.license_rules import (
    CATEGORIES,
    LicenseRuleSet,
    build_default_rule_set,
)

UNKNOWN_SENTENCE = "?"
# A sentence ends at a blank line or at punctuation followed by whitespace, except for "v." (version).
_SENTENCE_END = r"[.!?;](?<!\bv\.)(?=\s)|\n[ \t\r]*+\n"
# Treat "License:" at the start of a line, as in package metadata and file headers, as a license grant.
_LICENSE_FIELD = r"(?m)^[^\p{L}\n]{0,8}+licen[cs]e ?:"
_FINDING_TYPE = "struct<licenses: array<string>, license_category: string, license_sentences: array<string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _has_keyword(lower_text: Column, rule_set: LicenseRuleSet) -> Column:
    return reduce(
        lambda acc, keyword: acc | lower_text.contains(keyword),
        rule_set.cues,
        F.lit(False),
    )


def _normalise(sentence: Column) -> Column:
    """Reduce a sentence to space-padded words and version numbers, dropping comment markers and line breaks."""
    expanded = F.regexp_replace(sentence, _LICENSE_FIELD, " released under ")
    words = F.regexp_extract_all(expanded, F.lit(r"[\p{L}\p{N}]++(?:\.\d++)?"), 0)
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return F.replace(padded, F.lit("licenc"), F.lit("licens"))


def _match_known_sentences(sentence: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the ids of the known sentences found in a normalised sentence, ordered by position.

    Multiple matches are possible because notices often appear on separate lines without closing punctuation.
    """
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f" {pattern} ")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in rule_set.sentences.items()
    ]
    return F.sort_array(
        F.filter(F.array(*positions), lambda match: match["place"] > 0)
    )["name"]


def _build_sentence_sequence(lower_text: Column, rule_set: LicenseRuleSet) -> Column:
    """Encode a text as a string of sentence ids, each in angle brackets."""

    def identify_sentence(sentence: Column) -> Column:
        sentence_ids = F.when(
            _has_keyword(sentence, rule_set),
            _let(
                _normalise(sentence),
                lambda words: _match_known_sentences(words, rule_set),
            ),
        )
        return _let(
            F.array_join(sentence_ids, "><"),
            lambda joined_ids: F.when(joined_ids != "", joined_ids).otherwise(
                UNKNOWN_SENTENCE
            ),
        )

    sentence_ids = F.array_join(
        F.transform(F.split(lower_text, _SENTENCE_END), identify_sentence), "><"
    )
    return F.when(
        _has_keyword(lower_text, rule_set),
        F.concat(F.lit("<"), sentence_ids, F.lit(">")),
    )


def _apply_license_rules(
    sequence: Column, rule_set: LicenseRuleSet, max_gap: int
) -> Column:
    """Apply the rules in order, replacing each match with its rule index, then build the finding from the indices."""
    gap_pattern = f"(?:<{re.escape(UNKNOWN_SENTENCE)}>){{0,{max_gap}}}"
    rewritten = sequence
    for index, rule in enumerate(rule_set.rules):
        pattern = gap_pattern.join(
            f"<{re.escape(name)}>" for name in rule.sentences.split()
        )
        rewritten = F.regexp_replace(rewritten, pattern, f"[{index}]")
    rule_indices = F.array_distinct(
        F.regexp_extract_all(rewritten, F.lit(r"\[(\d+)]"))
    ).cast("array<int>")

    def resolve_fallbacks(matched: Column) -> Column:
        fallbacks = F.lit(
            [index for index, rule in enumerate(rule_set.rules) if rule.fallback]
        ).cast("array<int>")
        return _let(
            F.array_except(matched, fallbacks),
            lambda primary: F.when(F.size(primary) > 0, primary).otherwise(matched),
        )

    def build_finding(matched: Column) -> Column:
        licenses = F.transform(
            matched,
            lambda index: F.lit([rule.license for rule in rule_set.rules])[index],
        )
        category_ranks = F.lit(
            [CATEGORIES.index(rule.category) for rule in rule_set.rules]
        )
        strictest_rank = F.array_max(
            F.transform(matched, lambda index: category_ranks[index])
        )
        known_sentences = F.array_remove(
            F.regexp_extract_all(sequence, F.lit("<([^>]+)>")), UNKNOWN_SENTENCE
        )
        return F.struct(
            F.array_distinct(licenses),
            F.lit(list(CATEGORIES))[strictest_rank],
            known_sentences,
        ).cast(_FINDING_TYPE)

    return _let(_let(rule_indices, resolve_fallbacks), build_finding)


def scan_licenses(
    documents: DataFrame, rule_set: LicenseRuleSet | None = None, max_gap: int = 3
) -> DataFrame:
    """Detect the licenses declared anywhere in ``text``, in a single pass with no shuffle or Python UDF.

    Adds ``licenses`` (distinct SPDX identifiers in sentence order), ``license_category`` (the strictest of
    their ``CATEGORIES``) and ``license_sentences`` (the known sentences found, as evidence).
    Up to ``max_gap`` unknown sentences, such as clause numbers, may separate consecutive sentences of a rule.

    Null or empty texts and texts without a license get empty ``licenses`` and a null category. All rows
    are preserved, including duplicates, and existing columns with any of the three names are replaced.
    """
    rule_set = rule_set or build_default_rule_set()
    empty_finding = F.struct(F.array(), F.lit(None), F.array()).cast(_FINDING_TYPE)
    sequence = _let(
        F.lower("text"),
        lambda lower_text: _build_sentence_sequence(lower_text, rule_set),
    )
    finding = _let(
        sequence,
        lambda sentence_ids: F.when(sentence_ids.isNull(), empty_finding).otherwise(
            _apply_license_rules(sentence_ids, rule_set, max_gap)
        ),
    )
    return documents.drop("licenses", "license_category", "license_sentences").select(
        "*", F.inline(F.array(finding))
    )
