"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Documents and benchmark items are fingerprinted with the minimum k-gram hash of each
sliding window of the guarantee length. Identical windows select the same k-gram, so joining on
fingerprints has no false negatives. Each candidate match is then extended word by word, so hash
collisions cannot cause false positives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aliased_exprs,
    over_clause,
)
from dewline.llm.documents import (
    DOC_KEY_COLUMNS,
    text,
    unwrap_documents,
    attach_findings,
    wrap_documents,
)
from dewline.llm.staging import get_broadcast_row_limit, materialize_to_parquet
from dewline.llm.words import ngram_hash_expr, ngram_starts_expr, words_column
from dewline.operators.joins import lookup_join
from dewline.sources.scratch import discarding_materialized

# Approximate size of a fingerprint with its context words, measured in narrow rows.
_CONTEXT_ROWS = 8

# Counts the words covered by the sorted, possibly overlapping spans in ``leaks``.
_LEAKED_WORD_COUNT_SQL = """aggregate(
    leaks,
    named_struct('words', 0L, 'end', 0L),
    (seen, leak) -> named_struct(
        'words', seen.words + greatest(leak.end - greatest(leak.start, seen.end), 0L),
        'end', greatest(seen.end, leak.end)
    )
).words"""


@dataclass(frozen=True)
class _Winnowing:
    """Fingerprinting that detects every ``guarantee``-word match and extends it up to ``window``."""

    guarantee: int
    window: int

    @property
    def gram(self) -> int:
        return (self.guarantee + 1) // 2

    def fingerprints(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``fingerprint`` and ``position`` in its ``words``.

        A window's leftmost minimum hash is a new fingerprint if it just entered the window, or if
        a smaller or equal hash just left. This runs for every word, and array functions make the
        generated loop much smaller and faster than element-wise comparisons would.
        """
        width = self.guarantee - self.gram + 1
        hashes_expr = f"transform({ngram_starts_expr('words', self.gram)}, i -> {ngram_hash_expr('i', self.gram)})"
        window_expr = f"slice(hashes, first + 1, {width})"
        # Even a single-element generator stops the optimizer from inlining its input into filters.
        min_hash_expr = "struct(array_min(stretch), int(array_position(stretch, array_min(stretch)) - 1))"
        return (
            df.withColumn("hashes", F.expr(hashes_expr))
            .selectExpr("*", f"explode({ngram_starts_expr('hashes', width)}) AS first")
            .selectExpr("*", f"{window_expr} AS stretch")
            .selectExpr("*", f"inline(array({min_hash_expr})) AS (fingerprint, step)")
            .filter(
                f"first = 0 OR step = {width - 1} OR get(hashes, first - 1) <= fingerprint"
            )
            .selectExpr(*df.columns, "fingerprint", "first + step AS position")
        )

    def context(self) -> str:
        """Return SQL for the words ``before`` ``position`` (nearest first) and from it ``onwards``."""
        prefix_length = f"least(position, {self.window - self.gram})"
        before_expr = (
            f"reverse(slice(words, position + 1 - {prefix_length}, {prefix_length}))"
        )
        return f"struct({before_expr} AS before, slice(words, position + 1, {self.window}) AS onwards)"


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Annotate documents with the spans they share with ``benchmark`` (``item_id``, ``text``).

    A span consists of matches of ``window`` consecutive words from one item, or of the entire item
    if it is shorter. Case and punctuation are ignored; see :mod:`dewline.llm.words`. Adds the
    columns ``n_words``, ``n_hit`` (words in any span) and ``leaks``: the ``start``, ``end``
    (zero-based word offsets, end exclusive) and ``item_id`` of each maximal span.

    All rows are preserved regardless of id, including duplicates, and the new columns overwrite
    any with the same names. Null texts have no words and match nothing. Items with the same id,
    or a null id, are matched separately but reported together.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    wrapped_docs = wrap_documents(docs)
    with discarding_materialized(docs.sparkSession, keep_last=True):
        # Short items need a smaller guarantee. Round down to powers of 4 to limit the extra passes.
        rounded_guarantee = "shiftleft(1, int((length(bin(needed)) - 1) DIV 2 * 2))"
        items = materialize_to_parquet(
            benchmark.select("item_id", text())
            .select("item_id", words_column())
            .withColumn("needed", F.expr(f"least(size(words), {window})"))
            .filter("needed > 0")
            .withColumn(
                "guarantee",
                F.expr(f"if(needed = {window}, needed, {rounded_guarantee})"),
            )
        )
        guarantees = [
            row.guarantee for row in items.select("guarantee").distinct().collect()
        ]
        span_dfs = (
            _find_shared_spans(
                wrapped_docs,
                items.filter(f"guarantee = {guarantee}"),
                _Winnowing(guarantee, window),
            )
            for guarantee in guarantees or [window]
        )
        with_leaks = attach_findings(
            wrapped_docs, _merge_spans(reduce(DataFrame.union, span_dfs)), "leaks"
        )
    with_counts = with_leaks.withColumns(
        {
            "n_words": F.size(words_column()).cast("long"),
            "n_hit": F.expr(_LEAKED_WORD_COUNT_SQL),
        }
    )
    return unwrap_documents(with_counts, "n_words", "n_hit", "leaks")


def _find_shared_spans(
    wrapped_docs: DataFrame, items: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Join documents to benchmark items on fingerprint and extend the matches into spans.

    If the benchmark fingerprints fit the broadcast limit, matching runs map-side during the scan.
    Otherwise, fingerprints are first joined without context, which is then added only for matches.
    """
    item_fingerprints = materialize_to_parquet(
        winnowing.fingerprints(items)
        .selectExpr(
            "fingerprint", "item_id", "needed", f"{winnowing.context()} AS item_context"
        )
        .distinct()
    )
    lookup_keys = item_fingerprints.select("fingerprint").distinct()
    doc_fingerprints = winnowing.fingerprints(
        wrapped_docs.select(*DOC_KEY_COLUMNS, words_column())
    )
    context_exprs = [
        *DOC_KEY_COLUMNS,
        "position",
        "fingerprint",
        f"{winnowing.context()} AS context",
    ]
    if item_fingerprints.count() * _CONTEXT_ROWS <= get_broadcast_row_limit(
        wrapped_docs.sparkSession
    ):
        candidates = doc_fingerprints.join(
            F.broadcast(lookup_keys), "fingerprint", "left_semi"
        ).selectExpr(*context_exprs)
        return _extend_matches(
            candidates.join(F.broadcast(item_fingerprints), "fingerprint")
        )

    narrow_fingerprints = doc_fingerprints.select(
        *DOC_KEY_COLUMNS, "position", "fingerprint"
    )
    salt_columns = "text_key, position"
    match_positions = lookup_join(
        narrow_fingerprints,
        lookup_keys,
        ["fingerprint"],
        "left_semi",
        spread_by=salt_columns,
    )
    candidates = materialize_to_parquet(
        attach_findings(
            wrapped_docs.select(*DOC_KEY_COLUMNS, "text"), match_positions, "position"
        )
        .filter("size(position) > 0")
        .select(*DOC_KEY_COLUMNS, "position", words_column())
        .withColumn("position", F.explode("position"))
        .withColumn("fingerprint", F.expr(ngram_hash_expr("position", winnowing.gram)))
        .selectExpr(*context_exprs)
    )
    return _extend_matches(
        lookup_join(
            candidates,
            item_fingerprints,
            ["fingerprint"],
            "inner",
            spread_by=salt_columns,
        )
    )


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Return spans where ``context`` and ``item_context`` match for at least ``needed`` words."""

    def match_length_expr(side: str) -> str:
        word_matches = f"zip_with(context.{side}, item_context.{side}, (own, other) -> own <=> other)"
        return f"(array_position(array_append({word_matches}, false), false) - 1)"

    start = f"position - {match_length_expr('before')}"
    end = f"position + {match_length_expr('onwards')}"
    spans = candidates.select(
        *DOC_KEY_COLUMNS, "item_id", "needed", *aliased_exprs(start=start, end=end)
    )
    return spans.filter("end - start >= needed").drop("needed")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each document and benchmark item."""
    group_keys = [*DOC_KEY_COLUMNS, "item_id"]
    prev_max_end = (
        f"max(end) {over_clause(group_keys, 'start, end', PRECEDING_ROWS_FRAME)}"
    )
    return (
        spans.distinct()
        .withColumn("opens", F.expr(f"coalesce(start > {prev_max_end}, true)"))
        .withColumn(
            "run",
            F.expr(
                f"count_if(opens) {over_clause(group_keys, 'start, end', CUMULATIVE_FRAME)}"
            ),
        )
        .groupBy(*group_keys, "run")
        .agg(*aliased_exprs(start="min(start)", end="max(end)"))
        .selectExpr(*DOC_KEY_COLUMNS, "struct(start, end, item_id) AS leaks")
    )
