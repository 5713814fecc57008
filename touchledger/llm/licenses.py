"""Detect license texts and notices in documents using only built-in Spark functions.

A notice is a tiny part of its document, so a MinHash of the whole text would never match its template. Instead,
documents are split into short overlapping windows and templates into slightly shorter segments, so that any segment
occurring in a document is fully contained in one window. This gives a lower bound on their Jaccard similarity, which
determines the number of MinHash LSH bands needed for a collision. Each collision yields a candidate template and
position, which is then verified by exact shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from touchledger.llm.frames import (
    join_results,
    digest,
    checkpoint_to_parquet,
    text_or_empty,
    workspace,
)
from touchledger.llm.license_templates import common_licenses

# Lengths are measured in shingles (word bigrams).
WINDOW, STRIDE, SHORTEST_TEMPLATE = 4, 2, 2
SEGMENT_WIDTH = WINDOW - STRIDE + 1
ROWS_PER_BAND = 2
_MAX_TEMPLATE_CHARACTERS = 1 << 20
_MASK = (1 << 31) - 1


def required_bands(miss_probability: float) -> int:
    """Return the number of bands needed to miss the shortest template in a window with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability)
        / math.log(1 - (SHORTEST_TEMPLATE / WINDOW) ** ROWS_PER_BAND)
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, the hashes of its lowercased alphanumeric tokens."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    return df.withColumn("words", transform(words, lambda word: xxhash64(word))).drop(
        "text"
    )


def _shingle_hash(position: Column) -> Column:
    return xxhash64(get("words", position), get("words", position + 1))


def _multipliers(band: int) -> Column:
    """Return an odd multiplier for each row of a band. Each one permutes the 31-bit shingle hashes."""
    return struct(
        *(
            expr(f"xxhash64({band}, {row}) & {_MASK} | 1 AS m{row}")
            for row in range(ROWS_PER_BAND)
        )
    )


def _band_keys(df: DataFrame, width: int, stride: int, n_bands: int) -> DataFrame:
    """Return one row per band for each window of ``width`` shingles, advancing ``position`` by ``stride``.

    The last window may be shorter. Only column arithmetic is used, so Spark compiles it into a single loop.
    """
    last_position = size("words") - 2
    starts = sequence(
        lit(0), greatest(last_position - width + stride, lit(0)), lit(stride)
    )
    windows = df.withColumn("position", explode(when(last_position >= 0, starts)))
    shingles = {
        f"s{n}": _shingle_hash(least(col("position") + n, last_position)).bitwiseAND(
            _MASK
        )
        for n in range(width)
    }
    multipliers = array(*map(_multipliers, range(n_bands)))
    minhashes = [
        least(
            *((col(shingle) * col(f"m{row}")).bitwiseAND(_MASK) for shingle in shingles)
        )
        for row in range(ROWS_PER_BAND)
    ]
    passthrough_cols = df.drop("words").columns
    banded = windows.withColumns(shingles).select(
        *passthrough_cols, "position", *shingles, inline(multipliers)
    )
    return banded.select(
        *passthrough_cols, "position", xxhash64(*minhashes).alias("band_key")
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the distinct valid templates with their words and shingles. Total size is capped for broadcasting."""
    valid_templates = sorted(
        {(name, text) for name, text in templates if name and text}
    )
    if (
        sum(len(name) + len(text) for name, text in valid_templates)
        > _MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Scan for at most {_MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
        )
    template_array = array(
        *(
            struct(lit(index), lit(name), lit(text))
            for index, (name, text) in enumerate(valid_templates)
        )
    )
    template_array = template_array.cast(
        "array<struct<template int, license string, text string>>"
    )
    df = spark.sql("SELECT 1").select(inline(template_array))
    df = _with_word_hashes(df).where(size("words") > SHORTEST_TEMPLATE)
    shingles = array_distinct(
        transform(sequence(lit(0), size("words") - 2), _shingle_hash)
    )
    return checkpoint_to_parquet(
        df.withColumns({"shingles": shingles, "length": size("words")}), "templates"
    )


def _candidates(texts: DataFrame, catalogue: DataFrame, n_bands: int) -> DataFrame:
    """Return the candidate spans (``stretches``) to verify for each text with LSH collisions.

    A span has a template id and first and last shingle positions. It is padded to allow insertions of up to half the
    template's length, and aligned to that padding so that collisions from the same notice produce the same span.
    """
    segment_keys = _band_keys(
        catalogue.select("template", "length", "words"), SEGMENT_WIDTH, 1, n_bands
    )
    collisions = _band_keys(_with_word_hashes(texts), WINDOW, STRIDE, n_bands).join(
        broadcast(segment_keys.withColumnRenamed("position", "offset")), "band_key"
    )
    padding = ceil(col("length") / 2)
    start = floor((col("position") - col("offset")) / padding) * padding
    span = struct(
        "template",
        (start - padding).alias("first"),
        (start + col("length") + 2 * padding).alias("last"),
    )
    return collisions.groupBy("digest").agg(collect_set(span).alias("stretches"))


def _verified(
    texts: DataFrame,
    candidates: DataFrame,
    catalogue: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return a ``match`` for each span, or null if below ``min_containment``. Duplicate texts are verified once."""
    candidate_texts = texts.dropDuplicates(["digest"]).join(candidates, "digest")
    spans = _with_word_hashes(candidate_texts).select(
        "digest", "words", inline("stretches")
    )
    first = greatest("first", lit(0)).cast("int")
    last = least("last", size("words") - 2).cast("int")
    spans = spans.select(
        "digest",
        "template",
        first.alias("first"),
        transform(sequence(first, last), _shingle_hash).alias("found"),
    )
    joined = spans.join(
        broadcast(catalogue.select("template", "license", "shingles")), "template"
    )
    joined = joined.withColumn("shared", array_intersect("found", "shingles"))
    containment = size("shared") / size("shingles")

    def find_position(shingle: Column) -> Column:
        return col("first") + array_position("found", shingle) - 1

    match = struct(
        find_position(try_element_at("shared", lit(1))).alias("start"),
        (find_position(try_element_at("shared", lit(-1))) + 2).alias("end"),
        "license",
        containment.alias("containment"),
        (2 * size("shared") - size("shingles")).alias("support"),
    )
    return joined.select(
        "digest", when(containment >= min_containment, match).alias("match")
    )


def _keep_best_matches(matches: Column) -> Column:
    """Resolve overlapping matches from similar licenses by highest ``support`` (matched minus missing shingles)."""

    def supersedes(other: Column, match: Column) -> Column:
        overlap = least(other["end"], match["end"]) - greatest(other.start, match.start)
        return (2 * overlap > match["end"] - match.start) & (
            other.support > match.support
        )

    best_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
    return transform(
        sort_array(best_matches), lambda match: match.dropFields("support")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    text_col: str = "text",
) -> DataFrame:
    """Find document spans that contain at least ``min_containment`` of a template's word bigrams.

    ``templates`` are (license name, text) pairs and default to ``common_licenses``. Case, punctuation, comment markers
    and line breaks are ignored. Candidate retrieval misses a verbatim three-word notice with probability at most
    ``miss_probability``, and a notice with four consecutive intact words with less than the square of that.

    Adds ``has_license``, the sorted distinct ``licenses``, and ``license_matches`` with each match's ``start`` and
    ``end`` (zero-based word positions, end exclusive), ``license`` and ``containment``. Licenses tied for the same span
    are all reported. Null and empty texts have no matches, and texts are never truncated. Templates with a null field
    or fewer than three words are ignored. Duplicate rows get identical results, and empty input gives empty output.
    Input columns named like an output column are overwritten; all others pass through.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1."
        )
    join_key = digest(text_or_empty(text_col))
    with workspace(docs.sparkSession, "licenses") as persist_result:
        catalogue = _build_template_catalogue(
            docs.sparkSession, common_licenses() if templates is None else templates
        )
        texts = docs.select(
            join_key.alias("digest"), text_or_empty(text_col).alias("text")
        )
        candidates = checkpoint_to_parquet(
            _candidates(texts, catalogue, required_bands(miss_probability)),
            "candidates",
        )
        verified = _verified(texts, candidates, catalogue, min_containment)
        grouped = verified.groupBy("digest").agg(collect_set("match").alias("matches"))
        results = persist_result(
            grouped.select(
                "digest", _keep_best_matches(col("matches")).alias("matches")
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        matches = coalesce(
            result.matches, array().cast(results.schema["matches"].dataType)
        )
        return {
            "has_license": size(matches) > 0,
            "licenses": sort_array(array_distinct(matches.license)),
            "license_matches": matches,
        }

    return join_results(docs, join_key, results, build_output_columns)
