"""Detect license statements by diagonal voting, using only built-in Spark functions.

Each n-gram shared by a document and a template votes for a diagonal: the word offset where the
template would start. An exact match puts all its votes on one diagonal. Each inserted or deleted
word shifts later votes to an adjacent diagonal, so nearby diagonals are merged into bands. A band
with enough votes yields candidate spans covering every word a match on its diagonals could include.
The match is the part of a span with the smallest edit distance to the template.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.expressions import CUMULATIVE_FRAME, aliased_exprs, over_clause
from dewline.llm.documents import (
    DOC_KEY_COLUMNS,
    unwrap_documents,
    attach_findings,
    wrap_documents,
)
from dewline.llm.license_templates import TEMPLATES, Template
from dewline.llm.words import (
    ngram_hash_expr,
    ngram_starts_expr,
    words_column,
    tokenize_text,
)

NGRAM_SIZE = 3

MAX_TEMPLATE_WORDS = 50_000
"""Maximum total word count across all templates. Limits the broadcast size."""

MIN_INEXACT_WORDS = 12
"""Shorter templates must match exactly, since every word matters (e.g. a version number)."""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    max_shift: int = 4,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of the template matches in each text.

    Case and punctuation are ignored; see :mod:`dewline.llm.words`. Each match has a ``start``
    and ``end`` (zero-based word offsets, end exclusive), a ``template`` index, a ``label`` and a
    ``score`` (1 - word edit distance / template length). All exact matches are reported. A fuzzy
    match must reach ``min_score`` and have no better match covering at least half of its span.
    It starts and ends on a matching word, and may be missed if a gap exceeds ``max_shift`` words.

    All rows are preserved regardless of id, including duplicates. A null text has zero words.
    The two output columns overwrite existing columns of the same name.
    """
    template_tokens = [tokenize_text(template.text) for template in templates]
    lengths = [len(tokens) for tokens in template_tokens]
    if min(lengths, default=0) < NGRAM_SIZE or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need {NGRAM_SIZE} words each, and at most {MAX_TEMPLATE_WORDS}"
        )
    catalog = F.array(
        *(
            F.struct(
                F.lit(template.label).alias("label"),
                F.split(F.lit(" ".join(tokens)), " ").alias("words"),
                F.lit(_allowed_edits(len(tokens), min_score)).alias("edits"),
            )
            for template, tokens in zip(templates, template_tokens)
        )
    )

    wrapped_df = wrap_documents(docs)
    diagonals_df = _count_diagonal_votes(
        wrapped_df, _build_template_ngrams(docs.sparkSession, catalog)
    )
    matches_df = (
        attach_findings(wrapped_df, _merge_diagonals(diagonals_df, max_shift), "span")
        .select("row", "span", words_column())
        .select(
            "row",
            *aliased_exprs(n_words="bigint(size(words))"),
            _verify_spans(catalog).alias("found"),
        )
    )
    overlap = "least(own.end, other.end) - greatest(own.start, other.start)"
    tie_breaker = (
        "other.score = own.score AND other.template = own.template AND other < own"
    )
    is_superseded = f"(other.score > own.score OR {tie_breaker}) AND 2 * ({overlap}) >= own.end - own.start"
    best_matches = f"filter(found, own -> own.score = 1 OR NOT exists(found, other -> {is_superseded}))"
    return unwrap_documents(
        matches_df.withColumn("licenses", F.expr(best_matches)), "n_words", "licenses"
    )


def _allowed_edits(n_words: int, min_score: float) -> int:
    return (
        int(round(n_words * (1 - min_score), 9)) if n_words >= MIN_INEXACT_WORDS else 0
    )


def _build_template_ngrams(spark: SparkSession, catalog: Column) -> DataFrame:
    """Return one row per template n-gram. Each edit can remove up to ``NGRAM_SIZE`` votes."""
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(catalog).alias("template", "entry"))
        .select("template", "entry.words", "entry.edits")
        .selectExpr("*", f"size(words) - {NGRAM_SIZE - 1} AS grams")
        .selectExpr("*", f"explode({ngram_starts_expr('words', NGRAM_SIZE)}) AS place")
        .selectExpr(
            f"{ngram_hash_expr('place', NGRAM_SIZE)} AS gram",
            "template",
            "place",
            "grams",
            f"grams - {NGRAM_SIZE} * edits AS least_votes",
            "edits",
        )
    )


def _count_diagonal_votes(
    wrapped_df: DataFrame, template_ngrams_df: DataFrame
) -> DataFrame:
    """Count the votes per document, template and diagonal."""
    return (
        wrapped_df.select(*DOC_KEY_COLUMNS, words_column())
        .selectExpr(
            "*", f"explode({ngram_starts_expr('words', NGRAM_SIZE)}) AS position"
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "position",
            f"{ngram_hash_expr('position', NGRAM_SIZE)} AS gram",
        )
        .join(F.broadcast(template_ngrams_df), "gram")
        .withColumn("diagonal", F.expr("position - place"))
        .groupBy(
            *DOC_KEY_COLUMNS, "template", "grams", "least_votes", "edits", "diagonal"
        )
        .agg(*aliased_exprs(votes="size(collect_set(place))"))
    )


def _merge_diagonals(diagonals_df: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands and return a ``span`` for each band with enough votes.

    A diagonal matching every template n-gram forms its own band. A span covers the template's
    expected range, padded for insertions. A band too wide for one match yields overlapping spans.
    """
    partition_cols = [*DOC_KEY_COLUMNS, "template", "complete"]
    shift = f"diagonal - lag(diagonal) {over_clause(partition_cols, 'diagonal')}"
    start = "bigint(greatest(diagonal - room, 0))"
    end = f"bigint(least(diagonal + edits, highest) + grams + {NGRAM_SIZE - 1} + room)"
    return (
        diagonals_df.withColumn("complete", F.expr("votes = grams"))
        .filter("complete OR least_votes < grams")
        .withColumn(
            "opens", F.expr(f"complete OR coalesce({shift} > {max_shift}, true)")
        )
        .withColumn(
            "band",
            F.expr(
                f"count_if(opens) {over_clause(partition_cols, 'diagonal', CUMULATIVE_FRAME)}"
            ),
        )
        .groupBy(*partition_cols, "band", "grams", "least_votes", "edits")
        .agg(
            *aliased_exprs(
                votes="sum(votes)", lowest="min(diagonal)", highest="max(diagonal)"
            )
        )
        .filter("votes >= least_votes")
        .withColumn("room", F.expr("if(complete, 0, edits)"))
        .withColumn("diagonal", F.expr("explode(sequence(lowest, highest, edits + 1))"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            f"struct({start} AS start, {end} AS end, template) AS span",
        )
    )


def _verify_spans(catalog: Column) -> Column:
    """Return the best match in each candidate span, if it is within the template's edit limit."""

    def encode_span(span: Column) -> Column:
        template_words = catalog[span.template].words
        span_words = F.slice(
            "words", (span.start + 1).cast("int"), (span.end - span.start).cast("int")
        )
        encoded = span.withField(
            "quoted", _encode_words_as_chars(span_words, template_words)
        )
        return encoded.withField(
            "known", _encode_words_as_chars(template_words, template_words)
        )

    def add_edit_distance(span: Column) -> Column:
        return span.withField(
            "edits", _min_substring_edit_distance(span.quoted, span.known)
        )

    def trim_end(span: Column) -> Column:
        return span.withField("quoted", _shortest_match(span, F.left))

    def locate_match(span: Column) -> Column:
        end = span.start + F.length(span.quoted)
        start = end - F.length(_shortest_match(span, F.right))
        return (
            span.withField("start", start)
            .withField("end", end)
            .dropFields("quoted", "known")
        )

    def add_label_and_score(span: Column) -> Column:
        template = catalog[span.template]
        labelled = span.dropFields("edits").withField("label", template.label)
        return labelled.withField("score", 1 - span.edits / F.size(template.words))

    candidates = F.transform(F.transform("span", encode_span), add_edit_distance)
    valid_spans = F.filter(
        candidates, lambda span: span.edits <= catalog[span.template].edits
    )
    matches = F.transform(F.transform(valid_spans, trim_end), locate_match)
    return F.sort_array(F.array_distinct(F.transform(matches, add_label_and_score)))


def _min_substring_edit_distance(text: Column, pattern: Column) -> Column:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    The padding never matches, so it costs its own length however many characters it aligns with.
    """
    padding = F.repeat(F.lit(" "), F.length(text))
    distance = F.levenshtein(text, F.concat(padding, pattern, padding)) - 2 * F.length(
        text
    )
    return F.when(text == pattern, 0).otherwise(distance)


def _shortest_match(
    span: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the span's shortest prefix or suffix (per ``slice_fn``) with equal edit distance."""

    def shorten(length: Column, exponent: Column) -> Column:
        new_length = length - F.pow(F.lit(2), exponent).cast("int")
        is_long_enough = new_length >= F.length(span.known) - span.edits
        has_same_distance = (
            _min_substring_edit_distance(slice_fn(span.quoted, new_length), span.known)
            == span.edits
        )
        return F.when(is_long_enough & has_same_distance, new_length).otherwise(length)

    full_length = F.length(span.quoted)
    exponents = F.sequence(F.ceil(F.log2(full_length)), F.lit(0))
    return slice_fn(span.quoted, F.aggregate(exponents, full_length, shorten))


def _encode_words_as_chars(words: Column, vocabulary: Column) -> Column:
    """Encode each word as one character. Words not in ``vocabulary`` share the same character."""
    code_points = F.transform(
        words, lambda word: F.hex(F.array_position(vocabulary, word) + 0x1000)
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-16BE")
