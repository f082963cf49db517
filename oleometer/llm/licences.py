"""Licence notice detection in pure Spark SQL, using a positional index of each template's rarest words.

1. Compute the document frequency of every template word in one pass. Index each template by its highest-IDF words,
   using enough that any text meeting the coverage threshold must contain `MIN_MATCHING_VOTES` of them.
2. Generate candidates: each indexed word in a text votes for a template and an implied start position.
3. Verify coverage and required key phrases for candidates with enough matching votes.

The index is embedded in the query plan, so the scan requires no shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from oleometer.llm.frames import evaluate_once, let, index_sequence, unique_column_name
from oleometer.llm.licence_templates import TEMPLATES, Template

MIN_MATCHING_VOTES = 2

# All ASCII characters except digits and lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Postings = Mapping[str, Sequence[tuple[int, int]]]


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, the word count of the full `text`, and `licences`, an array of template matches.

    Each match is a struct of `start` (zero-based word offset), `length` (in words), the template's `label` and
    `kind`, and the observed `coverage`. Matches are sorted by those fields. Words are runs of ASCII letters, digits
    and any non-ASCII characters; only A-Z are lower-cased.

    Null texts are treated as empty. Each row is scanned independently, including duplicates. Existing columns are
    preserved unless they share an output column's name.
    """
    if not templates or not all(
        _tokenize_string(template.text) for template in templates
    ):
        raise ValueError("a scan needs at least one template, and each needs a word")
    postings = build_rare_word_postings(
        templates, document_frequencies(docs, templates)
    )
    template_array = array(*map(_template_struct, templates))

    def scan_words(words: Column) -> Column:
        candidates = let(
            _lookup_votes(words, postings),
            lambda votes: _intersect_postings(votes, template_array),
        )
        verified = transform(
            candidates,
            lambda vote: _verify_candidate(
                words, vote, template_array[vote["template"]]
            ),
        )
        matches = let(array_compact(verified), _deduplicate_matches)
        return struct(
            size(words).cast("bigint").alias("n_words"),
            sort_array(matches).alias("licences"),
        )

    scan_col = unique_column_name(docs, "scan")
    scanned_df = docs.withColumn(
        scan_col, evaluate_once(let(_tokenize_column(col("text")), scan_words))
    )
    return scanned_df.withColumns(
        {name: col(scan_col)[name] for name in ("n_words", "licences")}
    ).drop(scan_col)


def document_frequencies(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, int]:
    """Return the number of documents containing each template word."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    matched_words = array_distinct(
        F.filter(_tokenize_column(col("text")), lambda word: word.isin(vocabulary))
    )
    counts_df = (
        docs.select(explode(matched_words).alias("word")).groupBy("word").count()
    )
    return dict.fromkeys(vocabulary, 0) | dict(counts_df.collect())


def build_rare_word_postings(
    templates: Sequence[Template], frequencies: Mapping[str, int]
) -> Postings:
    """Map each indexed word to its (template id, position) postings, with the most frequently looked-up words first."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _tokenize_string(template.text)
        max_missing = len(words) - _min_matching_words(template)
        positions_by_rarity = sorted(
            range(len(words)), key=lambda position: frequencies[words[position]]
        )
        for position in positions_by_rarity[: max_missing + MIN_MATCHING_VOTES]:
            postings[words[position]].append((template_id, position))
    return dict(sorted(postings.items(), key=lambda entry: -frequencies[entry[0]]))


def _tokenize_string(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.translate(_TO_LOWER)) if word]


def _tokenize_column(text: Column) -> Column:
    lowered = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowered, _SEPARATORS), "")


def _min_matching_words(template: Template) -> int:
    return max(
        1, math.ceil(round(template.coverage * len(_tokenize_string(template.text)), 9))
    )


def _template_struct(template: Template) -> Column:
    phrases = [
        f" {' '.join(_tokenize_string(phrase))} " for phrase in template.key_phrases
    ]
    return struct(
        lit(template.label).alias("label"),
        lit(template.kind).alias("kind"),
        lit(template.drift).alias("drift"),
        lit(_min_matching_words(template)).alias("needed"),
        split(lit(" ".join(_tokenize_string(template.text))), " ").alias("words"),
        lit(phrases).cast("array<string>").alias("key_phrases"),
    )


def _lookup_votes(words: Column, postings: Postings) -> Column:
    """Return a sorted array of (`template`, implied `start`) votes, one per posting of each indexed word in a text."""
    entries = (
        ", ".join(f"array({template_id}, {pos})" for template_id, pos in pairs)
        for pairs in postings.values()
    )
    index = map_from_arrays(
        lit(list(postings)), array(*(expr(f"array({entry})") for entry in entries))
    )

    def get_votes(i: Column) -> Column:
        return transform(
            index[words[i]],
            lambda posting: struct(
                posting[0].alias("template"), (i - posting[1]).alias("start")
            ),
        )

    hits = F.filter(
        index_sequence(size(words)), lambda i: words[i].isin(list(postings))
    )
    return sort_array(flatten(transform(hits, get_votes)))


def _intersect_postings(votes: Column, template_array: Column) -> Column:
    """Return the distinct votes supported by enough votes for the same template at a nearby start position."""

    def has_min_votes(vote: Column, i: Column) -> Column:
        template = template_array[vote["template"]]
        window = F.slice(
            votes,
            greatest(i + 2 - MIN_MATCHING_VOTES, lit(1)),
            2 * MIN_MATCHING_VOTES - 1,
        )
        matching_votes = F.filter(
            window, lambda other: _is_same_occurrence(vote, other, template["drift"])
        )
        return size(matching_votes) >= least(
            template["needed"], lit(MIN_MATCHING_VOTES)
        )

    def is_first(vote: Column, i: Column) -> Column:
        return ~vote.eqNullSafe(get(votes, i - 1))

    return F.filter(votes, lambda vote, i: is_first(vote, i) & has_min_votes(vote, i))


def _is_same_occurrence(left: Column, right: Column, drift: Column) -> Column:
    return (left["template"] == right["template"]) & (
        F.abs(left["start"] - right["start"]) <= 2 * drift
    )


def _verify_candidate(words: Column, vote: Column, template: Column) -> Column:
    """Return the vote with its matched span (`place`), or null if coverage is too low or a key phrase is missing."""
    start = vote["start"]
    drift = template["drift"]
    length = size(template["words"])

    def get_window(first: Column, last: Column) -> Column:
        window_start = greatest(first - drift, lit(0))
        return F.slice(
            words, window_start + 1, greatest(last + drift + 1 - window_start, lit(0))
        )

    def build_match(n_matched: Column) -> Column:
        passage = concat(
            lit(" "), array_join(get_window(start, start + length - 1), " "), lit(" ")
        )
        is_match = (n_matched >= template["needed"]) & forall(
            template["key_phrases"], lambda p: passage.contains(p)
        )
        span = struct(
            greatest(start, lit(0)).cast("bigint").alias("start"),
            length.alias("length"),
            template["label"].alias("label"),
            template["kind"].alias("kind"),
            (n_matched / length).alias("coverage"),
        )
        return when(
            is_match,
            struct(vote.alias("vote"), drift.alias("drift"), span.alias("place")),
        )

    matched_words = F.filter(
        template["words"],
        lambda word, i: array_contains(get_window(start + i, start + i), word),
    )
    return let(size(matched_words), build_match)


def _deduplicate_matches(matches: Column) -> Column:
    """Return one span per occurrence. Inserted words can give a notice several start positions; keep the first."""

    def is_new_occurrence(match: Column, i: Column) -> Column:
        return (i == 0) | ~_is_same_occurrence(
            match["vote"], get(matches, i - 1)["vote"], match["drift"]
        )

    return transform(F.filter(matches, is_new_occurrence), lambda match: match["place"])
