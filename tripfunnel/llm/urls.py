"""Allow or block pages by URL using host and path rules, falling back to keyword matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    struct,
    when,
)

from tripfunnel.llm.texts import ascii_lower, make_text_udf, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_COUNTS_TYPE = pa.map_(pa.string(), pa.int32())
_TERM_HITS_TYPE = pa.struct(
    [
        ("strict_terms", _TERM_COUNTS_TYPE),
        ("soft_terms", _TERM_COUNTS_TYPE),
        ("soft_weight", pa.float64()),
    ]
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlVocabulary(NamedTuple):
    """A keyword blocklist for URLs.

    Any strict term blocks a URL. Soft terms must reach both the count and weight thresholds.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


# Keywords for adult, gambling, drug sales, piracy, spam and tracking sites. Soft terms also have
# benign uses; the more common those are, the lower the weight.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict="porn porno xxx hentai camgirl camgirls casino casinos sportsbook viagra cialis "
    "warez keygen".split(),
    soft={
        **dict.fromkeys("adult sex nude escort escorts erotic fetish".split(), 1.5),
        **dict.fromkeys(
            "bet bets betting poker roulette slots jackpot lottery".split(), 1.5
        ),
        **dict.fromkeys(
            "pills steroids payday replica torrent spam backlinks".split(), 1.5
        ),
        **dict.fromkeys(
            "ads adserver track tracker clicks popup affiliate".split(), 1.0
        ),
        **dict.fromkeys(
            "cheap pharmacy loans dating webcam crack prize bonus".split(), 1.0
        ),
        **dict.fromkeys("free win buy hot live girls cash farm x".split(), 0.5),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the matched terms and the ``verdict``.

    The host follows the first ``://`` and is lowercased; the path follows it up to ``?`` or ``#``.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    vocabulary is applied to the full percent-decoded URL. A term matches only as a whole word or
    within a compound made entirely of terms, such as ``freebets``. ``strict_terms`` and
    ``soft_terms`` map terms to their counts; ``soft_weight`` counts each soft term once.

    Rows are classified independently, and existing columns with these names are replaced. Null
    URLs and URLs without ``://`` get an empty host and path; null URLs are allowed.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    url = make_valid_utf8(coalesce(url_column, lit("")))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    count_terms_udf = make_text_udf(
        partial(_count_terms, _build_automaton(vocabulary), vocabulary),
        "strict_terms map<string,int>, soft_terms map<string,int>, soft_weight double",
    )
    annotated_df = with_struct_fields(pages, count_terms_udf(url)).withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    is_blocked = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    rule = _match_longest_rule(rules, col("host"), col("path"))
    verdict = coalesce(rule["verdict"], when(is_blocked, BLOCK), lit(ALLOW))
    return annotated_df.withColumns({"rule": rule["name"], "verdict": verdict})


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host.lower()}")
        is_match &= path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("name"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name:string,verdict:string>"),
    )


def _build_automaton(vocabulary: UrlVocabulary) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in (*vocabulary.soft, *vocabulary.strict):
        automaton.add_word(term.lower(), (term, len(term.lower())))
    automaton.make_automaton()
    return automaton


def _count_terms(
    automaton: ahocorasick.Automaton, vocabulary: UrlVocabulary, urls: pa.Array
) -> pa.Array:
    rows, strict_terms = [], set(vocabulary.strict)
    for url in urls.to_pylist():
        counts = sorted(
            Counter(_find_whole_word_terms(automaton, unquote(url).lower())).items()
        )
        strict = [(term, n) for term, n in counts if term in strict_terms]
        soft = [(term, n) for term, n in counts if term not in strict_terms]
        rows.append((strict, soft, sum(vocabulary.soft[term] for term, _ in soft)))
    return pa.array(rows, _TERM_HITS_TYPE)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return the terms that form a whole word, either alone or concatenated.

    Compound words are split from right to left, preferring the longest match.
    """
    matches = automaton.iter(url) if len(automaton) else ()
    longest_by_end = {}
    for last_index, (term, length) in matches:
        start = last_index + 1 - length
        if start in longest_by_end or not url[start - 1 : start].isalpha():
            longest_by_end[last_index + 1] = min(
                (start, term), longest_by_end.get(last_index + 1, (start, term))
            )
    terms = []
    for end in (end for end in longest_by_end if not url[end : end + 1].isalpha()):
        while end in longest_by_end:
            end, term = longest_by_end[end]
            terms.append(term)
    return terms
