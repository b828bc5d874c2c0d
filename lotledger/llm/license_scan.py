"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

The scan uses only row-level column expressions, so it requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    exists,
    flatten,
    format_string,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lotledger.llm.corpus import text_or_empty
from lotledger.llm.expressions import let
from lotledger.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are line-wrapped, so a newline alone doesn't end a sentence. A line that is blank or
# contains only comment markers does.
_SENTENCE_END_PATTERN = r"[.!?]\s|\n[\t\r\x20#*/;-]{0,120}\n"

# A lookahead on the first letter before the alternation makes matching several times faster.
_KEYWORD_PATTERN = f"(?i)(?=[{''.join(sorted({keyword[0] for keyword in LICENSE_KEYWORDS}))}])(?:{'|'.join(LICENSE_KEYWORDS)})"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``sentence_ids``, ``licenses`` and ``category`` per document.

    Sentences containing a licence keyword are normalised and mapped to sentence ids, or to
    ``unknown`` if no pattern matches. The ordered rules then map id sequences to licences, listed
    in order of appearance. An unknown sentence breaks a sequence, so a licence with an added
    condition isn't mistaken for the standard one. "All rights reserved" is reported only if no
    other licence matches.

    The category is that of the most restrictive licence, ``unknown`` if there are known sentences
    but no rule matches, and otherwise ``none``, including for null or empty text. Rows are scanned
    independently, including those with null or duplicate ids.
    """
    text = text_or_empty()
    sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_KEYWORD_PATTERN),
    )
    matched_ids = flatten(
        transform(sentences, lambda x: let(_normalise_sentence(x), _match_sentence_ids))
    )
    sentence_ids = when(text.rlike(_KEYWORD_PATTERN), matched_ids).otherwise(array())
    return (
        docs.select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("licenses", _match_licenses(col("sentence_ids")))
        .withColumn("category", _resolve_category(col("licenses"), col("sentence_ids")))
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to one space, and respell "licence" as "license"."""
    cleaned = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return matching sentence ids ordered by end offset. Unpunctuated text can match several."""

    def locate_match(sentence_id: str, pattern: str) -> Column:
        start = regexp_instr(sentence, lit(pattern))
        end = when(start > 0, start + length(regexp_extract(sentence, pattern, 0)))
        return struct(end.alias("end"), lit(sentence_id).alias("id"))

    matches = array(*(locate_match(*item) for item in SENTENCE_PATTERNS.items()))
    matched_ids = sort_array(F.filter(matches, lambda x: x["end"].isNotNull()))["id"]
    return let(
        matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
    )


def _match_licenses(sentence_ids: Column) -> Column:
    """Apply the rules in order, consuming matched id sequences, and return the distinct licences."""
    rules = array(
        *(lit([_build_rule_pattern(rule), f"<{rule.license}>"]) for rule in RULES)
    )
    sequence = array_join(
        transform(sentence_ids, lambda x: format_string("(%s)", x)), ""
    )
    replaced = aggregate(
        rules, sequence, lambda acc, x: regexp_replace(acc, x[0], x[1])
    )
    matched_licenses = array_distinct(regexp_extract_all(replaced, lit("<([^>]+)>"), 1))

    def prefer_granted_licenses(licenses: Column) -> Column:
        granted_licenses = array_remove(licenses, ALL_RIGHTS_RESERVED)
        return when(size(granted_licenses) > 0, granted_licenses).otherwise(licenses)

    return when(
        size(sentence_ids) > 0, let(matched_licenses, prefer_granted_licenses)
    ).otherwise(array())


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Build a regex that matches the rule against a string of parenthesised sentence ids."""
    terms = (term.partition("?") for term in rule.sentences.split())
    return "".join(
        rf"(?:\({sentence_id}\)){quantifier}" for sentence_id, quantifier, _ in terms
    )


def _resolve_category(licenses: Column, sentence_ids: Column) -> Column:
    category_cases = []
    for category in reversed(CATEGORIES):
        license_ids = sorted(
            {rule.license for rule in RULES if rule.category == category}
        )
        category_cases.append(
            when(arrays_overlap(licenses, lit(license_ids)), category)
        )
    has_known_sentence = exists(
        sentence_ids, lambda sentence_id: sentence_id != UNKNOWN
    )
    return coalesce(*category_cases, when(has_known_sentence, UNKNOWN), lit("none"))
