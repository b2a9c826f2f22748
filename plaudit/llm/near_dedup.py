"""Near-duplicate document clustering with MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Band the signatures into LSH buckets. Each member is compared only with one member of its bucket,
   the hub, so a bucket of ``n`` yields ``n - 1`` candidate pairs. Verify these on the full sets.
3. Step 2 misses members that are similar to each other but not to the hub. For buckets that still
   span several connected components, run an exact prefix filter (Xiao et al., 2008) that searches
   only for edges between components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, dense_rank, desc, explode, expr, struct

from plaudit.functions.sql import to_aliased_columns
from plaudit.llm.components import connected_components
from plaudit.llm.frames import documents, no_broadcast, unwrap_rows, wrap_rows
from plaudit.llm.minhash import Banding, compute_shingle_sets, compute_signatures
from plaudit.llm.scratch import ScratchStore, stored
from plaudit.llm.skew import salted_join, with_group_aggregates
from plaudit.llm.texts import make_struct, text_udf
from plaudit.runtime.workspace import checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``min_similarity``. The false negative rate of LSH
    banding is below 1 in 100,000. Each connected component is identified by its smallest id, and
    that document is kept. Shingles are compared by their 64-bit hashes.

    A text shorter than a shingle counts as one shingle, and long texts are never truncated. Texts
    that are null or have no words never match. Neither do rows with a null id, which are kept with
    a null component. Rows that share an id count as one document and are kept or dropped together.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator()
    texts = documents(docs)
    with ScratchStore(docs.sparkSession) as scratch:
        banding = Banding.for_similarity(min_similarity)
        sketches = scratch.store(
            _compute_sketches(texts, shingle_words, banding), "sketches"
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = checkpoint(_find_exact_duplicates(valid_sketches))
        unique_sketches = valid_sketches.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )
        members = scratch.store(_find_shared_buckets(unique_sketches), "buckets")
        candidates = texts.join(
            no_broadcast(members.select("doc_id").distinct()), "doc_id", "semi"
        )
        shingle_sets = scratch.store(
            _compute_shingles(candidates, shingle_words), "shingles"
        )

        hub_pairs = checkpoint(_pair_with_hubs(members))
        pairs = hub_pairs.select("doc_id", "hub").distinct()
        edges = _verify_pairs(pairs, shingle_sets, threshold).union(
            exact_duplicates.select("doc_id", "hub")
        )
        components = connected_components(edges.toDF("a", "b"))
        unresolved = checkpoint(
            shingle_sets.join(_find_unresolved_members(hub_pairs, components), "doc_id")
        )
        missed_edges = checkpoint(
            _verify_pairs(
                _prefix_filter_pairs(unresolved, threshold), shingle_sets, threshold
            )
        )
        if not missed_edges.isEmpty():
            components = connected_components(
                components.union(missed_edges).toDF("a", "b")
            )

        clusters = _with_component(sketches, components).selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        return stored(clusters, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with their original columns."""
    clusters = find_near_duplicates(docs, shingle_words, min_similarity)
    duplicate_ids = no_broadcast(clusters.filter("NOT kept").select("doc_id"))
    return unwrap_rows(
        wrap_rows(docs, doc_id="bigint(doc_id)").join(
            duplicate_ids, "doc_id", "left_anti"
        )
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return make_struct(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            buckets=list(banding.buckets(compute_signatures(shingle_sets))),
        )

    sketch_col = text_udf(sketch_batch, _SKETCH_TYPE)(col("text").cast("binary"))
    return texts.withColumn("sketch", sketch_col).select("doc_id", "sketch.*")


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(batch, shingle_words)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingles_col = text_udf(shingle_batch, "array<bigint>")(col("text").cast("binary"))
    return texts.select("doc_id", shingles_col.alias("shingles"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(digest, doc_id, hub)`` for duplicate shingle sets; ``hub`` is the smallest id."""
    digests = sketches.select("digest", "doc_id")
    aggregates = {"hub": "min(doc_id)", "n": "count(*)"}
    return with_group_aggregates(
        digests, ["digest"], "doc_id", "n > 1", **aggregates
    ).filter("doc_id > hub")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets; ``company`` sums those buckets' sizes per doc."""
    banded = sketches.select("doc_id", explode("buckets").alias("bucket"))
    members = with_group_aggregates(banded, ["bucket"], "doc_id", "n > 1", n="count(*)")
    return members.selectExpr(
        "bucket", "doc_id", "sum(n) OVER (PARTITION BY doc_id) AS company"
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, hub)`` for every bucket member other than the hub.

    The hub is the member with the most LSH collisions (highest ``company``). Among edited copies it
    is the closest to the original, so it matches the most members.
    """
    with_hub = with_group_aggregates(
        members, ["bucket"], "doc_id", centre="max(struct(company, doc_id))"
    )
    return with_hub.selectExpr("bucket", "doc_id", "centre.doc_id AS hub").filter(
        "doc_id <> hub"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``(doc_id, hub)`` pairs whose exact Jaccard similarity meets ``threshold``."""
    hub_sets = shingle_sets.toDF("hub", "hub_shingles")
    joined = salted_join(
        pairs.join(shingle_sets, "doc_id"), hub_sets, ["hub"], spread_by="doc_id"
    )
    overlap = "size(array_intersect(shingles, hub_shingles))"
    is_match = f"size(hub_shingles) <= {_max_candidate_size('size(shingles)', overlap, threshold)}"
    return joined.filter(is_match).select("doc_id", "hub")


def _max_candidate_size(size: str, overlap: str, threshold: Fraction) -> str:
    """Build integer-only SQL for the largest matching set size, given ``size`` and ``overlap``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({numerator + denominator}L * {overlap} div {numerator} - {size})"


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_members(hub_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(doc_id, component)`` for a bucket's non-hub members if their components differ."""
    labelled = checkpoint(_with_component(hub_pairs, components))
    aggregates = {"lowest": "min(component)", "highest": "max(component)"}
    unresolved = with_group_aggregates(
        labelled, ["bucket"], "doc_id", "highest > lowest", **aggregates
    )
    return unresolved.select("doc_id", "component").distinct()


def _prefix_filter_pairs(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component candidate pairs ``(doc_id, hub)``, with no false negatives.

    For each shingle, only documents outside the largest component probe for candidates, and only
    among sets of compatible size. This avoids generating pairs within a large cluster.
    """
    prefixes = checkpoint(_prefix_shingles(shingle_sets, threshold))
    shared_shingles = (
        prefixes.groupBy("shingle", "component")
        .agg(*to_aliased_columns(n="count_if(size <= max_partner)"))
        .groupBy("shingle")
        .agg(
            *to_aliased_columns(
                largest="max(struct(n, component)).component", n_components="count(*)"
            )
        )
        .filter("n_components > 1")
    )
    sizes = (
        prefixes.groupBy("shingle", "size")
        .agg(*to_aliased_columns(max_partner="max(max_partner)"))
        .groupBy("shingle")
        .agg(*to_aliased_columns(sizes="collect_list(struct(size, max_partner))"))
    )
    size_filter = "other.size <= max_partner AND size <= other.max_partner"
    probe_sizes = f"if(component = largest, NULL, filter(sizes, other -> {size_filter}).size) AS sought"
    enriched = salted_join(
        prefixes, shared_shingles.join(sizes, "shingle"), ["shingle"], "doc_id"
    )
    candidates = checkpoint(enriched.selectExpr(*prefixes.columns, probe_sizes))
    other = struct("doc_id", "component", "size", "max_partner").alias("other")
    probes = candidates.select("shingle", other, explode("sought")).withColumnRenamed(
        "col", "size"
    )
    return (
        salted_join(candidates, probes, ["shingle", "size"], "doc_id")
        .filter(f"(sought IS NULL OR component < other.component) AND {size_filter}")
        .select("doc_id", col("other.doc_id").alias("hub"))
        .distinct()
    )


def _prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest one shared with a matching set.

    For such a shingle, the overlap is at most ``n_left``, the number of the set's shingles that are
    at least as frequent. This bounds the other set's size by ``max_partner``.
    """
    exploded = shingle_sets.selectExpr(
        "doc_id",
        "component",
        "size(shingles) AS size",
        "xxhash64(shingles) AS set_key",
        "shingles",
    ).withColumn("shingle", explode("shingles"))
    with_stats = with_group_aggregates(
        exploded.drop("shingles"),
        ["shingle"],
        spread_by="doc_id",
        having="highest > lowest",
        frequency="count(*)",
        smallest="min(size)",
        lowest="min(component)",
        highest="max(component)",
    )
    set_window = Window.partitionBy("doc_id", "set_key").orderBy(
        desc("frequency"), "shingle"
    )
    return (
        with_stats.withColumn("n_left", dense_rank().over(set_window))
        .withColumn(
            "max_partner", expr(_max_candidate_size("size", "n_left", threshold))
        )
        .filter("max_partner >= greatest(n_left, smallest)")
        .select("shingle", "doc_id", "component", "size", "max_partner")
    )
