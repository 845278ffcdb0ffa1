"""License detection using an exact set-similarity join between text blocks and templates, in pure Spark SQL.

A block matches a template if it contains at least a given fraction of the template's distinct words, in any order.
Blocks overlap by 50%, and the stride is the template's length rounded up to a power of two, so a notice is always
fully contained in some block regardless of its position.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Words are sorted
by ascending corpus frequency. A matching block must contain a word from the template's prefix in that order
(prefix filter), have enough words in total (length filter), and have enough words from the shared word onward
(positional filter). Only candidate pairs that pass these filters are verified. Words that appear in no template
cannot contribute to an overlap and are dropped during the single scan of the texts.
"""

from __future__ import annotations

import functools
import json
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.corpus import ascii_lower, texts_by_id, text_or_empty
from ringlake.llm.license_texts import NAMES, TEMPLATES
from ringlake.workspace import materialize

LabeledTexts = Sequence[tuple[str, str]]

# All non-alphanumeric ASCII characters. Java checks listed characters with one table lookup, but ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_NAME_SCORE = 0.5


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    names: LabeledTexts = NAMES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect the licenses each document mentions or quotes. `templates` and `names` are (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A name matches when its
    words appear consecutively, and a template when a block contains at least `threshold` of its words. Returns:

    - `doc_id` and `n_words`;
    - `n_base`, `first_word` and `last_word`: the name match count, and the first and last start positions or null;
    - `base_labels` from name matches, and `labels`, which also includes template matches; both sorted and distinct;
    - `score`: the highest containment of a matched template, 0.5 for a name-only match, otherwise 0.

    Null or empty text has no words and no labels. See `corpus` for how IDs are handled.
    """
    scanned = _scan(docs, templates, names)
    matches_by_doc = _similarity_join(scanned, templates, threshold).groupBy("doc_id")
    match_summary = matches_by_doc.agg(
        F.collect_set("label").alias("quoted"),
        F.max("containment").alias("containment"),
    )
    return scanned.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "bigint(array_min(named.place)) AS first_word",
        "bigint(array_max(named.place)) AS last_word",
        "array_sort(array_distinct(named.label)) AS base_labels",
        "array_sort(array_union(named.label, coalesce(quoted, array()))) AS labels",
        f"greatest(containment, if(size(named) > 0, {_NAME_SCORE}D, 0D)) AS score",
    )


def find_matching_blocks(
    docs: DataFrame, templates: LabeledTexts = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Return all matches: `doc_id`, the block's `first_word` and `width`, `template` index, `label`, `containment`."""
    return _similarity_join(_scan(docs, templates, ()), templates, threshold)


def _scan(docs: DataFrame, templates: LabeledTexts, names: LabeledTexts) -> DataFrame:
    """Return each document's `n_words`, in-vocabulary `tokens`, their positions (`places`) and name matches (`named`)."""
    vocabulary = sorted(
        {word for _, text in (*templates, *names) for word in _split_words(text)}
    )
    # Splitting on separators uses far less CPU than extracting each word with a regex match.
    all_words = F.array_remove(
        F.split(ascii_lower(text_or_empty()), f"[{_SEPARATORS}]+"), ""
    )
    words = texts_by_id(docs).select("doc_id", all_words.alias("words"))
    positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(vocabulary), pos))
    )
    empty_matches = F.array().cast("array<struct<place: int, label: string>>")
    return materialize(
        words.withColumn("places", positions).select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "places",
            F.transform("places", lambda pos: F.get("words", pos)).alias("tokens"),
            F.concat(
                empty_matches,
                *(
                    _find_name_positions(label, _split_words(text))
                    for label, text in names
                ),
            ).alias("named"),
        )
    )


def _find_name_positions(label: str, name: list[str]) -> Column:
    def matches_name_at(pos: Column) -> Column:
        conditions = (
            F.get("words", pos + offset) == word for offset, word in enumerate(name)
        )
        return functools.reduce(operator.and_, conditions)

    positions = F.filter("places", matches_name_at)
    return F.transform(
        positions, lambda pos: F.struct(pos.alias("place"), F.lit(label).alias("label"))
    )


def _similarity_join(
    scanned: DataFrame, templates: LabeledTexts, threshold: float
) -> DataFrame:
    """Join blocks to matching templates. Each broadcast table has at most one row per word of each template."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_tokens = _tokenize_templates(scanned.sparkSession, templates)
    ranks = materialize(_ranks(scanned, template_tokens))
    prefix_index = materialize(_build_prefix_index(template_tokens, ranks, threshold))
    probes = _build_candidate_blocks(scanned, ranks, prefix_index).selectExpr(
        "*", "posexplode(block_ranks) AS (position, rank)"
    )
    candidates = (
        probes.join(F.broadcast(prefix_index), ["half", "rank"])
        .filter("size(block_ranks) >= needed")
        .filter("size(block_ranks) - position >= needed")
    )
    return (
        candidates.withColumn(
            "shared", F.array_intersect("template_ranks", "block_ranks")
        )
        # The join emits a pair once per shared prefix word. Deduplicate by keeping only the lowest-ranked one.
        .filter("size(shared) >= needed AND array_min(shared) = rank").selectExpr(
            "doc_id",
            "block * half AS first_word",
            "2 * half AS width",
            "template",
            "label",
            "size(shared) / size(template_ranks) AS containment",
        )
    )


def _tokenize_templates(spark: SparkSession, templates: LabeledTexts) -> DataFrame:
    """Return one row per distinct `token` of each template. `half` is the block stride, or half the block width."""
    rows = [
        {
            "template": index,
            "label": label,
            "half": 1 << (len(_split_words(text)) - 1).bit_length(),
            "token": token,
        }
        for index, (label, text) in enumerate(templates)
        for token in sorted(set(_split_words(text)))
    ]
    schema = "array<struct<template: int, label: string, half: int, token: string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


def _ranks(scanned: DataFrame, template_tokens: DataFrame) -> DataFrame:
    """Rank all template words by ascending corpus frequency. Returns `token` and `rank`."""
    corpus_counts = (
        scanned.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    token_counts = (
        template_tokens.select("token")
        .distinct()
        .join(F.broadcast(corpus_counts), "token", "left")
    )
    return token_counts.selectExpr(
        "token", "row_number() OVER (ORDER BY count NULLS FIRST, token) AS rank"
    )


def _build_prefix_index(
    template_tokens: DataFrame, ranks: DataFrame, threshold: float
) -> DataFrame:
    """Index each template's rarest words, one per row. A matching block must contain at least one of them."""
    ranked_templates = (
        template_tokens.join(F.broadcast(ranks), "token")
        .groupBy("template", "label", "half")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("words"))
        .withColumn(
            "needed",
            F.greatest(
                F.lit(1), F.ceil(F.round(F.size("words") * threshold, 9)).cast("int")
            ),
        )
    )
    prefix_expr = "inline(slice(words, 1, size(words) - needed + 1))"
    return ranked_templates.selectExpr(
        "template",
        "label",
        "half",
        "needed",
        "words.rank AS template_ranks",
        prefix_expr,
    )


def _build_candidate_blocks(
    scanned: DataFrame, ranks: DataFrame, prefix_index: DataFrame
) -> DataFrame:
    """Return the sorted word ranks of each block containing a prefix word of a template with that block width."""
    words = scanned.selectExpr(
        "doc_id", "inline(arrays_zip(places, tokens)) AS (place, token)"
    )
    prefix_tokens = F.broadcast(prefix_index.select("token", "half").distinct())
    candidates = (
        words.join(prefix_tokens, "token")
        .selectExpr(
            "doc_id",
            "half",
            "explode(array(greatest(place DIV half - 1, 0), place DIV half)) AS block",
        )
        .distinct()
    )
    candidates = materialize(
        candidates.selectExpr("*", "explode(array(block, block + 1)) AS part")
    )
    strides = candidates.select("doc_id", "half").distinct()
    half_blocks = (
        scanned.join(strides, "doc_id")
        .selectExpr(
            "doc_id", "half", "inline(arrays_zip(places, tokens)) AS (place, token)"
        )
        .join(F.broadcast(ranks), "token")
        .selectExpr("doc_id", "half", "place DIV half AS part", "rank")
    )
    blocks = half_blocks.join(candidates, ["doc_id", "half", "part"]).groupBy(
        "doc_id", "half", "block"
    )
    return blocks.agg(F.array_sort(F.collect_set("rank")).alias("block_ranks"))


def _split_words(text: str) -> list[str]:
    if not (words := re.findall(f"[^{_SEPARATORS}]+", text.encode().lower().decode())):
        raise ValueError(f"{text!r} has no words")
    return words
