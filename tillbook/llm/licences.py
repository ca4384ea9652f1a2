"""Licence detection by hashing canonicalised text, using only built-in Spark expressions.

Canonicalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list markers, copyright lines and equivalent spellings. Digests are hash-joined to
those of the known licence variants, so matching is exact: changing one word prevents a match.
Each document is looked up as a whole, and also by paragraph and by line to detect notices embedded
in longer texts. To detect licence headers in source files, each run of paragraphs that starts with
a known variant's opening and covers that variant's length is looked up as well.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_max,
    array_repeat,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.functions.json_text import nested_literal
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    doc_id_from_key,
    materialize_result,
    text_or_empty,
)
from tillbook.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    OPENING_LENGTH,
    LICENCE_CATEGORIES,
    LicenceVariant,
    load_known_variants,
)
from tillbook.operators.groups import max_row_per_key
from tillbook.operators.rows import compute_once

# Limits the size of the broadcast digest table. The SPDX list has fewer than a thousand licences.
MAX_VARIANTS = 200_000

# Maps equivalent spellings, as stems without spaces, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LEADING_SYMBOLS = r"[^\p{L}\p{N}\n©(]*+"
_YEAR = r"(?:\d{4}|[\[<{](?:year|yyyy))"
# A wrapped line can also start with "copyright", so require a copyright symbol or a year after it.
_COPYRIGHT = rf"(?:copyright[ :\t]*+(?:\(c\)|©|{_YEAR})|©|\(c\) *+{_YEAR})"
# Keywords showing that the rest of a copyright line is an extra clause with terms, not a list of holders.
_TERMS_KEYWORDS = r"\b(?:licen[cs]|permi|commercial|use\b|redistribut|distributed|prohibit|forbid|restrict|confidential)"
_EXTRA_CLAUSE = (
    rf"all rights reserved|(?<=[.;,] )(?=[^.;,\n]{{0,200}}?{_TERMS_KEYWORDS})"
)
_COPYRIGHT_SENTENCE = (
    rf"(?dm)\n{_LEADING_SYMBOLS}{_COPYRIGHT}[^\n]*?(?={_EXTRA_CLAUSE}|$)"
)
_LIST_MARKER = (
    rf"\n{_LEADING_SYMBOLS}\(?(?:\d{{1,2}}[.)]|[a-z]\)|[ivx]{{2,4}}\))(?=[ \t])"
)
# Marks the start of an extra clause. It cannot collide with the text, which is lowercased first.
_EXTRA_CLAUSE_MARKER = "R"
_CANONICAL_RIGHTS_RESERVED = "allrightsreserved"

# Kinds of candidate segment: whole document, run of paragraphs, single paragraph, single line.
_ENTIRE, _RUN, _PARAGRAPH, _LINE = range(4)


def canonicalize_lines(text: Column) -> Column:
    """Return the canonical form of the text, keeping line breaks and extra-clause markers."""
    lines = regexp_replace(
        concat(lit("\n"), lower(text), lit("\n")),
        _COPYRIGHT_SENTENCE,
        f"\n{_EXTRA_CLAUSE_MARKER}",
    )
    lines = replace(regexp_replace(lines, _LIST_MARKER, "\n"), lit("&"), lit("and"))
    canonical = regexp_replace(lines, r"[^a-z\n\p{L}\p{N}]++", "")
    marker_replacements = {
        _EXTRA_CLAUSE_MARKER
        + _CANONICAL_RIGHTS_RESERVED: f"{_CANONICAL_RIGHTS_RESERVED}\n{_EXTRA_CLAUSE_MARKER}",
        f"{_EXTRA_CLAUSE_MARKER}\n": "\n",
    }
    for search, replacement in (EQUIVALENT_SPELLINGS | marker_replacements).items():
        canonical = replace(canonical, lit(search), lit(replacement))
    return canonical


def _strip_separators(lines: Column) -> Column:
    return replace(
        replace(lines, lit("\n"), lit("")), lit(_EXTRA_CLAUSE_MARKER), lit("")
    )


def _digest(lines: Column) -> Column:
    return sha2(_strip_separators(lines), 256)


def _build_variant_lookup(
    spark: SparkSession, variants: Sequence[LicenceVariant]
) -> DataFrame:
    """Build a lookup table of each variant's ``digest`` and ``length``, plus its ``opening`` if it can be embedded."""
    if len(variants) > MAX_VARIANTS:
        raise ValueError(f"At most {MAX_VARIANTS} wordings can be broadcast.")
    records = [
        variant._asdict() | {"strictness": LICENCE_CATEGORIES.index(variant.terms)}
        for variant in variants
    ]
    schema = "strictness int, licence string, text string, digest string, opening string, length int, titled boolean"
    variants_df = spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
    is_embeddable = f"NOT titled AND length(letters) > {2 * OPENING_LENGTH}"
    lookup_df = compute_once(
        variants_df, letters=_strip_separators(canonicalize_lines(text_or_empty()))
    ).selectExpr(
        "strictness",
        "licence",
        "coalesce(digest, sha2(nullif(letters, ''), 256)) AS digest",
        "coalesce(length, length(letters)) AS length",
        f"if({is_embeddable}, left(letters, {OPENING_LENGTH}), opening) AS opening",
    )
    return materialize_result(lookup_df.filter(isnotnull("digest")))


def _runs(
    lines: Column, lengths_by_opening: Mapping[str, list[int]], opening_pattern: str
) -> Column:
    """For each opening in the text, return the shortest run of paragraphs covering each matching variant's length."""
    max_length = max(
        (max(lengths) for lengths in lengths_by_opening.values()), default=0
    )
    # Capture three characters per letter, enough for a blank line after every letter.
    tails = regexp_extract_all(
        lines, lit(rf"(?s){opening_pattern}(?=(.{{0,{3 * max_length}}}+))"), 1
    )

    def extract_runs(tail: Column) -> Column:
        def take_paragraphs(length: Column) -> Column:
            def add_paragraph(acc: Column, paragraph: Column) -> Column:
                updated = array(
                    acc[0] + F.length(_strip_separators(paragraph)),
                    acc[1] + F.length(paragraph) + 2,
                )
                return when(acc[0] < length, updated).otherwise(acc)

            return left(
                tail, aggregate(split(tail, "\n\n"), lit([0, 0]), add_paragraph)[1]
            )

        opening = left(_strip_separators(tail), lit(OPENING_LENGTH))
        return transform(
            nested_literal(dict(lengths_by_opening), "map<string, array<int>>")[
                opening
            ],
            take_paragraphs,
        )

    return transform(tails, extract_runs)


def _candidate_digests(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the ``digest`` of each candidate segment. For a run, ``reaches`` indexes the last opening it covers."""
    lengths_by_opening = dict(
        lookup_df.dropna(subset="opening")
        .groupBy("opening")
        .agg(collect_set("length"))
        .collect()
    )
    opening_pattern = (
        r"\n(?="
        + (
            "|".join(r"\n*+".join(opening) for opening in sorted(lengths_by_opening))
            or "(?!)"
        )
        + ")"
    )
    canonical_df = compute_once(
        docs.select(*document_key_columns(), "text"),
        lines=canonicalize_lines(text_or_empty()),
    )
    lines = col("lines")
    kind = col("kind")
    segment = col("unit")
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n"))
    full_text = array(array(lines))
    runs = _runs(lines, lengths_by_opening, opening_pattern)
    segments_by_kind = array(
        full_text, runs, array(paragraphs), array(split(lines, "\n"))
    )
    kinds_df = canonical_df.select(
        *DOCUMENT_KEY, posexplode(segments_by_kind).alias("kind", "own")
    )
    segments_df = kinds_df.select(
        *DOCUMENT_KEY, "kind", posexplode("own").alias("place", "units")
    )
    return segments_df.select("*", explode("units").alias("unit")).select(
        *DOCUMENT_KEY,
        "kind",
        "place",
        _digest(segment).alias("digest"),
        when(
            kind == _RUN, col("place") + regexp_count(segment, lit(opening_pattern))
        ).alias("reaches"),
        ((kind == _LINE) & segment.startswith(_EXTRA_CLAUSE_MARKER)).alias("is_rider"),
    )


def scan_licences(
    docs: DataFrame, variants: Sequence[LicenceVariant] | None = None
) -> DataFrame:
    """Detect licences, returning ``doc_id, digest, licence, licences, terms, modified`` for each input row.

    ``digest`` is the digest of the full text, and ``licence`` is the licence matching it, if any.
    ``licences`` lists that licence or, failing that, the licences embedded in the text. "All rights
    reserved" is ignored when it accompanies a known licence text. ``terms`` is the most restrictive
    category among the listed licences, or null. If two variants share a digest, the more restrictive
    one is used. A text is flagged as ``modified``, with null ``terms``, if it starts a known opening
    but then diverges from the variant, or if a copyright line states unrecognised terms.

    Null text is treated as empty and matches nothing. Long texts are not truncated. Ids may be null
    or duplicated, other columns are ignored, and empty input returns no rows. Texts are read once and
    never shuffled.
    """
    lookup_df = _build_variant_lookup(
        docs.sparkSession, load_known_variants() if variants is None else variants
    )
    digests_df = broadcast(
        max_row_per_key(lookup_df, ["digest"], ["strictness", "licence"])
    )
    is_full_text = col("kind") == _ENTIRE
    is_run = col("kind") == _RUN
    is_known = isnotnull("licence")
    matches_df = (
        _candidate_digests(docs, lookup_df)
        .join(digests_df, "digest", "left")
        .filter(is_full_text | is_run | col("is_rider") | is_known)
    )
    match = when(is_known, struct("strictness", "licence"))
    matched_openings = flatten(
        collect_set(when(is_run & is_known, sequence("place", "reaches")))
    )
    summary_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        count_if(is_full_text).cast("int").alias("n_rows"),
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        F.max(when(is_full_text, match)).alias("whole"),
        collect_set(match).alias("within"),
        (size(matched_openings) > 0).alias("granted"),
        size(
            array_except(collect_set(when(is_run, col("place"))), matched_openings)
        ).alias("changed"),
        count_if(col("is_rider") & ~is_known).alias("riders"),
    )
    embedded_matches = F.filter(
        "within", lambda x: (x["licence"] != ALL_RIGHTS_RESERVED) | ~col("granted")
    )
    effective_matches = when(isnull("whole"), embedded_matches).otherwise(
        array("whole")
    )
    is_modified = expr("whole IS NULL AND changed + riders > 0")
    return summary_df.withColumn(
        "copy", explode(array_repeat(lit(0), "n_rows"))
    ).select(
        doc_id_from_key(),
        "digest",
        "whole.licence",
        sort_array(array_distinct(effective_matches["licence"])).alias("licences"),
        when(
            ~is_modified,
            get(
                lit(list(LICENCE_CATEGORIES)),
                array_max(effective_matches["strictness"]),
            ),
        ).alias("terms"),
        is_modified.alias("modified"),
    )
