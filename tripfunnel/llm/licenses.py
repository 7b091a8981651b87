"""Detect license notices with an exact set-similarity join in Spark SQL (Xiao et al., 2008).

A text block matches a template if it contains a given fraction of the template's distinct words.
With both sets sorted by ascending corpus frequency, a match must share a word between the two
prefixes (prefix filter), the block must have enough words (length filter), and enough words must
follow the first shared one (positional filter). The remaining candidate pairs are verified by
computing their exact overlap.

Blocks are sliding windows of ``2 * stride`` words that start every ``stride`` words, where the
stride is the template length rounded up to a power of two. Any passage as long as the template
therefore fits in one block regardless of line breaks, while words scattered across a long
paragraph do not produce a match.
"""

import json
import math
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripfunnel.llm.license_notices import PHRASES, TEMPLATES
from tripfunnel.llm.tables import store
from tripfunnel.llm.texts import ascii_lower
from tripfunnel.operators.lookups import LookupTable
from tripfunnel.schema import to_ddl

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]++"

_PHRASE_HITS_TYPE = "array<struct<word:bigint,label:string>>"
_MATCHES_TYPE = "array<struct<word:bigint,n_words:int,label:string,containment:double>>"
_POSTINGS_SCHEMA = {
    "stride": "int",
    "token": "string",
    "template_place": "int",
    "template_tokens": "array<string>",
    "needed": "int",
    "label": "string",
}


class _Template(NamedTuple):
    """A template's distinct tokens, rarest first. ``needed`` is the minimum overlap for a match."""

    label: str
    tokens: list[str]
    needed: int
    stride: int

    @property
    def prefix(self) -> list[str]:
        return self.tokens[: len(self.tokens) - self.needed + 1]


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, phrase hits (``places``) and template ``matches``.

    ``templates`` and ``phrases`` map text to a label. Words are runs of digits, letters and
    non-ASCII characters, with A to Z lower-cased, and are indexed from 0. A phrase hit has the
    index of the phrase's first word. A match has the index of the block's first word, the block's
    maximum length, and its ``containment`` (the fraction of the template found in the block). Both
    arrays are sorted.

    Null text is treated as empty and has no hits or matches. Duplicate rows and rows with a null
    id are scanned like any other row. Other columns are ignored.
    """
    words_by_text = {text: split_words(text) for text in (*templates, *phrases)}
    if not templates or not all(words_by_text.values()) or not 0 < threshold <= 1:
        raise ValueError(
            "needs a template, a word in each text, and a threshold in (0, 1]"
        )
    words = regexp_extract_all(
        ascii_lower(coalesce(text_column, lit(""))), lit(WORD_PATTERN), 0
    )
    join_key = struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )
    tokenized = documents.select(join_key.alias("key"), words.alias("words"))

    token_order = _sort_tokens_by_frequency(
        tokenized, {word for text in templates for word in words_by_text[text]}
    )
    compiled_templates = [
        _build_template(label, words_by_text[text], token_order, threshold)
        for text, label in templates.items()
    ]
    prefix_tokens = {
        token for template in compiled_templates for token in template.prefix
    }
    first_words = {words_by_text[text][0] for text in phrases}
    candidate_positions = _find_word_positions(
        col("words"), prefix_tokens | first_words
    )
    scanned = tokenized.withColumn("cues", candidate_positions).select(
        "key",
        size("words").cast("bigint").alias("n_words"),
        _find_phrases(
            {tuple(words_by_text[text]): label for text, label in phrases.items()}
        ).alias("places"),
        _find_candidate_blocks(compiled_templates, token_order).alias("blocks"),
    )
    scanned = store(scanned).rows
    return scanned.join(
        _match_templates(scanned, compiled_templates), "key", "left"
    ).select(
        col("key.id").alias(id_column),
        "n_words",
        "places",
        coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def split_words(text: str) -> list[str]:
    """Split a template or phrase into words using the same rules as for documents."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _sort_tokens_by_frequency(tokenized: DataFrame, tokens: set[str]) -> list[str]:
    """Sort template tokens by ascending corpus frequency. Other words cannot affect an overlap."""
    words = tokenized.select(explode_outer("words").alias("word"))
    template_token = when(col("word").isin(*tokens), col("word"))
    counts = dict(words.groupBy(template_token).count().collect())
    return sorted(tokens, key=lambda token: (counts.get(token, 0), token))


def _build_template(
    label: str, words: list[str], token_order: list[str], threshold: float
) -> _Template:
    tokens = [token for token in token_order if token in words]
    min_overlap = next(
        n for n in range(1, len(tokens) + 1) if n / len(tokens) >= threshold
    )
    return _Template(label, tokens, min_overlap, 1 << math.ceil(math.log2(len(words))))


def _find_word_positions(words: Column, target_words: set[str]) -> Column:
    return array_compact(
        transform(words, lambda word, i: when(word.isin(*target_words), i))
    )


def _find_phrases(phrases: Mapping[tuple[str, ...], str]) -> Column:
    def find_occurrences(phrase: tuple[str, ...]) -> Column:
        def is_start(i: Column) -> Column:
            return F.slice("words", i + 1, len(phrase)) == lit(list(phrase))

        starts = F.filter("cues", is_start)
        return transform(starts, lambda i: struct(i, lit(phrases[phrase]))).cast(
            _PHRASE_HITS_TYPE
        )

    return sort_array(
        concat(array().cast(_PHRASE_HITS_TYPE), *map(find_occurrences, phrases))
    )


def _find_candidate_blocks(
    templates: list[_Template], token_order: list[str]
) -> Column:
    """Return blocks containing a template prefix token, each with its template tokens in order."""

    def find_blocks_for_stride(stride: int) -> Column:
        stride_templates = [
            template for template in templates if template.stride == stride
        ]
        prefix_tokens = {
            token for template in stride_templates for token in template.prefix
        }
        tokens = lit(
            [
                token
                for token in token_order
                if any(token in t.tokens for t in stride_templates)
            ]
        )

        def get_block_starts(i: Column) -> Column:
            return array(greatest(i - i % stride - stride, lit(0)), i - i % stride)

        def build_block(start: Column) -> Column:
            block_tokens = array_intersect(
                tokens, F.slice("words", start + 1, 2 * stride)
            )
            return struct(
                lit(stride).alias("stride"),
                start.alias("word"),
                block_tokens.alias("tokens"),
            )

        hits = F.filter("cues", lambda i: col("words")[i].isin(*prefix_tokens))
        blocks = transform(
            array_distinct(flatten(transform(hits, get_block_starts))), build_block
        )
        return F.filter(
            blocks,
            lambda b: size(b["tokens"]) >= min(t.needed for t in stride_templates),
        )

    return concat(
        *map(
            find_blocks_for_stride, sorted({template.stride for template in templates})
        )
    )


def _build_prefix_index(spark: SparkSession, templates: list[_Template]) -> LookupTable:
    """Build an inverted index from (stride, prefix token) to templates."""
    postings = [
        {
            "stride": template.stride,
            "token": token,
            "template_place": position,
            "template_tokens": template.tokens,
            "needed": template.needed,
            "label": template.label,
        }
        for template in templates
        for position, token in enumerate(template.prefix)
    ]
    postings_array = from_json(
        lit(json.dumps(postings)), f"array<struct<{to_ddl(_POSTINGS_SCHEMA)}>>"
    )
    return LookupTable.of(
        spark.range(0, 1, 1, 1).select(inline(postings_array)), "stride", "token"
    )


def _match_templates(scanned: DataFrame, templates: list[_Template]) -> DataFrame:
    index = _build_prefix_index(scanned.sparkSession, templates)
    blocks = scanned.select("key", inline("blocks"))
    probes = blocks.select("*", posexplode("tokens").alias("place", "token"))

    min_overlap = col("needed")
    template_size = size("template_tokens")
    block_size = size("tokens")
    max_overlap = least(
        block_size - col("place"), template_size - col("template_place")
    )
    candidates = index.attach(probes, how="inner", stored=True)
    candidates = candidates.filter(
        (block_size >= min_overlap) & (max_overlap >= min_overlap)
    )
    overlap = size(array_intersect("tokens", "template_tokens"))
    match = struct("word", 2 * col("stride"), "label", overlap / template_size)
    matches = sort_array(collect_set(match)).cast(_MATCHES_TYPE)
    return (
        candidates.filter(overlap >= min_overlap)
        .groupBy("key")
        .agg(matches.alias("matches"))
    )
