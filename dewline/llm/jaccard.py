"""Exact near-duplicate grouping using a size-aware similarity join on word shingle sets.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), with
the prefix filter of Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles
sorted by ascending frequency, two similar sets share at least two shingles in their prefixes.
Small sets generate candidates by enumerating the shingle pairs in their prefix. Large sets have
too many pairs, so they scan the posting lists of their prefix instead. The size boundary between
the two is chosen to minimize cost. Every candidate pair is verified against the full sets.

A large group of near duplicates would generate all of its pairs in every posting list. To avoid
this, each member of a long list is first compared with one central pivot, and the join only pairs
sets that are not yet known to be connected.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import tuning
from dewline.functions.expressions import aliased_exprs
from dewline.llm.documents import DOC_KEY_COLUMNS, unwrap_documents, wrap_documents
from dewline.llm.graphs import find_connected_components
from dewline.llm.shingles import build_shingle_sets
from dewline.llm.staging import get_broadcast_row_limit, materialize_to_parquet
from dewline.operators.joins import lookup_join
from dewline.operators.versions import first_per_key
from dewline.sources.scratch import discarding_materialized

_LONG_LIST_THRESHOLD = 8
# Pivot rounds continue while at least this fraction of the compared sets match their pivot.
_MIN_PROGRESS_RATIO = 0.1
_SIZE_CLASSES_PER_DOUBLING = 4

# A posting records that a set contains a signature: one or two shingles. ``reach`` is an upper
# bound on the set's overlap with another, assuming this is the second shingle that they share.
_POSTING_COLUMNS = ["signature", "set_id", "component", "size", "reach"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``percent``.

    Each document is represented by its set of ``shingle_words``-word shingles, compared by 64-bit
    hash; a shorter text is a single shingle. Words are split on ASCII whitespace, and A-Z is
    lowercased. A text that is null or has no words matches nothing. ``boundary`` overrides the
    maximum size of a small set and does not affect the result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component, for every row. Each row is a separate document, even if its id is duplicated. Null
    ids sort last, so ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, percent, boundary)
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows with the
    same id and text are deduplicated even if that text is empty.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, percent)
    leader_keys = groups.filter(
        "id_key = leader.id_key AND text_key = leader.text_key"
    ).select(DOC_KEY_COLUMNS)
    unique_docs = first_per_key(
        wrap_documents(docs).drop("text"), DOC_KEY_COLUMNS, order_by="id_key"
    )
    return unwrap_documents(
        unique_docs.join(leader_keys.distinct(), DOC_KEY_COLUMNS, "left_semi")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return each document's id, ``DOC_KEY_COLUMNS``, ``size`` and group ``leader``."""
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 51 to 100")
    with discarding_materialized(docs.sparkSession, keep_last=True):
        shingled_docs = build_shingle_sets(docs, shingle_words, percent)
        sets = materialize_to_parquet(
            first_per_key(
                shingled_docs.filter("size(shared) > 0"), ["twins"], order_by="size"
            )
            .select("twins", "size", "shared", "centrality")
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        components = _cluster_similar_sets(sets, percent, boundary)

        doc_identity = F.struct(*DOC_KEY_COLUMNS, "doc_id").alias("own")
        keyed_docs = shingled_docs.select(
            "doc_id", *DOC_KEY_COLUMNS, "size", "twins", doc_identity
        )
        labels = materialize_to_parquet(
            _with_components(sets, components).select("twins", "component")
        )
        labeled_docs = materialize_to_parquet(
            _broadcast_or_salted_join(
                keyed_docs.filter("twins IS NOT NULL"), labels, "twins", "text_key"
            )
        )
        leaders = materialize_to_parquet(
            labeled_docs.groupBy("component").agg(F.min("own").alias("leader"))
        )
        singletons = keyed_docs.filter("twins IS NULL").withColumnRenamed(
            "own", "leader"
        )
        output_columns = ["doc_id", *DOC_KEY_COLUMNS, "size", "leader"]
        docs_with_leader = _broadcast_or_salted_join(
            labeled_docs, leaders, "component", "text_key"
        )
        return materialize_to_parquet(
            docs_with_leader.select(output_columns).union(
                singletons.select(output_columns)
            )
        )


def _cluster_similar_sets(
    sets: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Map each set that matches another to the smallest set id in its connected component."""
    components = sets.selectExpr("set_id AS node", "set_id AS parent").limit(0)
    postings = _filter_unresolved_postings(
        _build_prefix_postings(sets, percent), percent
    )
    while _exceeds_task_capacity(
        long_lists := postings.filter(f"outsiders > {_LONG_LIST_THRESHOLD}")
    ):
        pairs = _build_pivot_pairs(long_lists, sets)
        edges = _verify_pairs(pairs, sets, percent)
        if not (num_edges := edges.count()):
            break
        components = find_connected_components(components.union(edges))
        postings = _filter_unresolved_postings(
            _with_components(postings, components), percent
        )
        if num_edges < _MIN_PROGRESS_RATIO * pairs.count():
            break

    boundary = _choose_size_boundary(postings) if boundary is None else boundary
    subset_pairs = _generate_candidate_pairs(
        _filter_unresolved_postings(
            _build_subset_postings(postings, boundary), percent
        ),
        percent,
    )
    list_pair_counts = (
        _generate_candidate_pairs(postings, percent, boundary)
        .groupBy("node", "parent")
        .count()
    )
    pairs = materialize_to_parquet(
        subset_pairs.distinct().union(
            list_pair_counts.filter("count >= 2").drop("count")
        )
    )
    return find_connected_components(
        components.union(_verify_pairs(pairs, sets, percent))
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build a posting for each shingle that passes its set's prefix filter."""
    prefix_length = f"int(size(shared) - ({percent} * size + 99) DIV 100 + 2)"
    return sets.selectExpr(
        "set_id",
        "size",
        "size(shared) AS overlap",
        f"posexplode(slice(shared, 1, {prefix_length}))",
    ).selectExpr(
        "col AS signature",
        "set_id",
        "set_id AS component",
        "size",
        "overlap - pos + 1 AS reach",
    )


def _meets_jaccard_threshold(
    overlap: str, size: str, other_size: str, percent: int
) -> str:
    """Return a SQL predicate for whether this overlap and these set sizes meet the threshold."""
    return f"{100 + percent}L * {overlap} >= {percent} * ({size} + {other_size})"


def _filter_unresolved_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep postings that could still connect two components, and add posting list statistics.

    These include the list's ``length``, its largest component (``main``) and the number of
    postings in other components (``outsiders``). The smaller set of a matching pair has enough
    ``reach`` to match a set of its own size, so every posting needs enough ``reach`` to match
    the smallest such set in its list.
    """
    postings = postings.select(_POSTING_COLUMNS)
    min_eligible_size = f"min(size) FILTER (WHERE {_meets_jaccard_threshold('reach', 'size', 'size', percent)})"
    list_stats = materialize_to_parquet(
        postings.groupBy("signature", "component")
        .agg(
            *aliased_exprs(
                members="count(*)", least="min(size)", smaller=min_eligible_size
            )
        )
        .groupBy("signature")
        .agg(
            *aliased_exprs(
                length="sum(members)",
                outsiders="sum(members) - max(members)",
                main="max_by(component, members)",
                least_size="min(least)",
                smaller="min(smaller)",
            )
        )
        .filter("outsiders > 0 AND smaller IS NOT NULL")
    )
    with_stats = _broadcast_or_salted_join(postings, list_stats, "signature", "set_id")
    return materialize_to_parquet(
        with_stats.filter(
            _meets_jaccard_threshold("reach", "size", "smaller", percent)
        ).drop("smaller")
    )


def _exceeds_task_capacity(postings: DataFrame) -> bool:
    """Return whether scanning these posting lists would exceed the per-task row limit."""
    (estimated_pairs,) = postings.selectExpr(
        "coalesce(sum(double(outsiders)), 0)"
    ).first()
    return estimated_pairs > tuning.group_rows(postings.sparkSession)


def _build_pivot_pairs(long_lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each set in long posting lists with their most central pivot from another component."""
    postings = long_lists.select("signature", "set_id", "component")
    with_centrality = _broadcast_or_salted_join(
        postings, sets.select("set_id", "centrality"), "set_id", "signature"
    )
    pivots = materialize_to_parquet(
        with_centrality.groupBy("signature").agg(
            *aliased_exprs(pivot="max(struct(centrality, set_id, component))")
        )
    )
    return materialize_to_parquet(
        _broadcast_or_salted_join(postings, pivots, "signature", "set_id")
        .filter("component != pivot.component")
        .groupBy(F.col("set_id").alias("node"))
        .agg(*aliased_exprs(parent="max(pivot).set_id"))
    )


def _choose_size_boundary(postings: DataFrame) -> int:
    """Return the size boundary that minimizes the total cost of pair enumeration and list scans."""
    costs = (
        postings.groupBy("set_id", "size")
        .agg(
            *aliased_exprs(
                n="count(*)", scanned="sum(if(component = main, outsiders, length))"
            )
        )
        .groupBy(F.expr(f"floor({_SIZE_CLASSES_PER_DOUBLING} * log2(size))"))
        .agg(
            *aliased_exprs(largest="max(size)", extra="sum(n * (n - 1) / 2 - scanned)")
        )
        .select("largest", "extra")
        .collect()
    )
    sizes, cost_deltas = zip((0, 0), *sorted(costs))
    return min(zip(accumulate(cost_deltas), sizes))[1]


def _build_subset_postings(postings: DataFrame, boundary: int) -> DataFrame:
    """Build a posting for each pair of shingles in a small set's existing postings."""
    set_columns = ["set_id", "component", "size"]
    return materialize_to_parquet(
        postings.filter(f"size <= {boundary}")
        .groupBy(*set_columns)
        .agg(
            *aliased_exprs(
                prefix="sort_array(collect_list(struct(reach, signature)), false)"
            )
        )
        .selectExpr(
            *set_columns,
            "prefix.signature AS shingles",
            "posexplode(prefix) AS (place, later)",
        )
        .selectExpr(
            *set_columns, "later", "explode(slice(shingles, 1, place)) AS earlier"
        )
        .selectExpr(
            *set_columns,
            "later.reach",
            "xxhash64(earlier, later.signature) AS signature",
        )
    )


def _generate_candidate_pairs(
    postings: DataFrame, percent: int, boundary: int = 0
) -> DataFrame:
    """Emit each cross-component pair once per shared posting list where it has enough ``reach``.

    Only postings outside the main component probe a list. Pairs where both sizes are at most
    ``boundary`` are skipped. Long lists are split into buckets that are scanned in separate tasks.
    """
    num_tasks = (
        f"length * double(outsiders) / {tuning.group_rows(postings.sparkSession)}"
    )
    with_bucket_count = postings.withColumn(
        "stretches", F.expr(f"ceil(least({num_tasks}, sqrt(length)))")
    )
    probes_small_sets = f"size > {boundary} AND least_size <= {boundary}"
    probe_side = (
        with_bucket_count.filter("component != main")
        .withColumn(
            "large",
            F.expr(
                f"explode(if({probes_small_sets}, array(true, false), array(true)))"
            ),
        )
        .selectExpr(
            *_POSTING_COLUMNS, "large", "explode(sequence(0, stretches - 1)) AS stretch"
        )
    )
    index_side = with_bucket_count.selectExpr(
        *_POSTING_COLUMNS,
        f"size > {boundary} AS large",
        "pmod(xxhash64(set_id), stretches) AS stretch",
        "component = main AS inside",
    )
    max_overlap = "least(a.reach, b.reach, a.size, b.size)"
    return (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["signature", "large", "stretch"])
        .filter("b.inside OR a.component < b.component")
        .filter(_meets_jaccard_threshold(max_overlap, "a.size", "b.size", percent))
        .selectExpr(
            "greatest(a.set_id, b.set_id) AS node",
            "least(a.set_id, b.set_id) AS parent",
        )
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized candidate pairs to those that meet the Jaccard threshold.

    Pairs are salted to spread a skewed parent, such as a pivot. Its set is replicated per salt.
    """
    spark = pairs.sparkSession
    can_broadcast = pairs.count() <= get_broadcast_row_limit(spark)
    salt = f"pmod(xxhash64(node), {tuning.shuffle_partitions(spark)}) AS salt"
    salted = pairs.selectExpr("node", "parent", salt)

    def join_sets(df: DataFrame, id_column: str) -> DataFrame:
        keyed_sets = sets.selectExpr(
            f"set_id AS {id_column}", f"struct(size, shared) AS {id_column}_set"
        )
        return keyed_sets.join(F.broadcast(df) if can_broadcast else df, id_column)

    parents = join_sets(salted.select("parent", "salt").distinct(), "parent")
    overlap = "size(array_intersect(node_set.shared, parent_set.shared))"
    return materialize_to_parquet(
        join_sets(salted, "node")
        .join(parents.hint("merge"), ["parent", "salt"])
        .filter(
            _meets_jaccard_threshold(
                overlap, "node_set.size", "parent_set.size", percent
            )
        )
        .select("node", "parent")
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = _broadcast_or_salted_join(
        df, components.withColumnRenamed("node", "set_id"), "set_id", "size", "left"
    )
    return joined.withColumn("component", F.coalesce("parent", "set_id")).drop("parent")


def _broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, otherwise salt the join."""
    if lookup_df.count() <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, [key], how, spread_by)
