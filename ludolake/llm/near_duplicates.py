"""Near-duplicate document clustering using b-bit MinHash LSH and exact Jaccard verification."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from ludolake.llm.frames import (
    utf8_bytes,
    settle,
    materialize_and_observe,
    materialize_and_clean_up,
)
from ludolake.llm.minhash import MinHasher
from ludolake.operators.components import components
from ludolake.operators.joins import join_lookup
from ludolake.sources.scratch import release

MIN_PERCENT = 80
SMALL_BUCKET_SIZE = 8

# Pairs estimated at more than this many standard errors below the threshold are pruned unverified.
SAFETY_MARGIN = 6


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    hasher: MinHasher = MinHasher(),
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    Matches form connected components, each identified by its minimum id. Only that document is
    kept.

    Identical sets are first deduplicated into one node. Nodes that share an LSH band become
    candidates, which are pruned by signature and then verified on the full sets. All pairs are
    generated only for buckets of up to ``small_bucket_size`` nodes. Nodes in a larger bucket are
    compared with its most central node and, if the bucket still spans multiple components, go
    through an exact prefix filter. Bucket size therefore never causes a missed match.

    Edge cases: a text that is null or has no words matches nothing. Long texts are not truncated.
    Duplicate rows produce duplicate results, and texts sharing a ``doc_id`` may link that id to
    several groups. A row with a null id is excluded from matching: it has no component and is kept.
    Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the similarity must be a percentage above 0")
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    sketches = settle(texts.select("doc_id", inline(array(hasher.sketch(col("text"))))))
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    nodes = settle(
        sketches.filter(is_eligible)
        .groupBy("digest", "size", "bands", "signature")
        .agg(F.min("doc_id").alias("node"))
    )
    groups = _SimilaritySearch(texts, nodes, hasher, min_percent).groups(
        small_bucket_size
    )
    digest_components = nodes.join(groups, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return join_lookup(sketches, digest_components, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return the rows whose id :func:`near_duplicate_groups` keeps, preserving all columns."""
    duplicate_ids = materialize_and_clean_up(
        docs.sparkSession,
        lambda: near_duplicate_groups(docs, min_percent, hasher)
        .filter("NOT kept")
        .select("doc_id"),
    )
    return docs.join(duplicate_ids, "doc_id", "anti")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity self-join over ``nodes``. Pairs are stored as ``node`` and ``hub`` columns."""

    texts: DataFrame
    nodes: DataFrame
    hasher: MinHasher
    percent: int

    def groups(self, small_bucket_size: int) -> DataFrame:
        """Return each matched ``node`` with its connected ``component``."""
        members = self._bucket_members()
        large = members.filter(col("members") > small_bucket_size)
        small = members.filter(col("members") <= small_bucket_size)
        hubs = small.select("band", col("node").alias("hub"))
        pairs = (
            small.join(hubs, "band")
            .filter(col("hub") < col("node"))
            .select("node", "hub")
        )
        candidates = settle(self._likely(pairs.union(_link_to_bucket_hubs(large))))
        sets = self._sets(_get_endpoints(candidates).union(large.select("node")))
        groups = settle(components(self._confirmed(candidates, sets)).drop("size"))

        unresolved, count = materialize_and_observe(
            _filter_multi_component_buckets(large, groups), F.count("*")
        )
        if count:
            candidates = self._likely(
                self._prefix_candidates(unresolved.join(sets, "node"))
            )
            edges = self._confirmed(candidates, sets).union(
                groups.select("node", "component")
            )
            groups = settle(components(edges).drop("size"))
        release(members, sets, unresolved)
        return groups

    def _bucket_members(self) -> DataFrame:
        """Return each ``node`` that shares a ``band``, with the bucket size as ``members``."""
        node_bands = self.nodes.select("node", explode("bands").alias("band"))
        buckets = node_bands.groupBy("band").agg(F.count("*").alias("members"))
        return settle(
            join_lookup(node_bands, buckets.filter(col("members") > 1), "band")
        )

    def _likely(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs whose MinHash signatures do not rule out a match."""
        threshold = self.percent / 100
        min_estimate = threshold - SAFETY_MARGIN * self.hasher.standard_error(threshold)
        distinct_pairs = pairs.filter(col("hub") != col("node")).distinct()
        estimate = self.hasher.similarity(col("of_node"), col("of_hub"))
        with_signatures = _join_endpoint_values(distinct_pairs, self.nodes, "signature")
        return with_signatures.filter(estimate >= min_estimate).select("node", "hub")

    def _sets(self, node_ids: DataFrame) -> DataFrame:
        """Compute ``shingles`` for the given nodes. Only these texts are shingled a second time."""
        node_texts = self.texts.withColumnRenamed("doc_id", "node")
        subset = node_texts.join(settle(node_ids.distinct()), "node", "semi")
        return settle(
            subset.select("node", self.hasher.shingles(col("text")).alias("shingles"))
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        overlap = size(array_intersect("of_node", "of_hub")).cast("long")
        total_size = size("of_node").cast("long") + size("of_hub")
        is_match = (100 + self.percent) * overlap >= self.percent * total_size
        return (
            _join_endpoint_values(pairs, sets, "shingles")
            .filter(is_match)
            .select("node", "hub")
        )

    def _prefix_candidates(self, sets: DataFrame) -> DataFrame:
        """Return all pairs of sets that may match but are not yet in the same ``component``.

        Implements the positional prefix filter of Xiao et al. (2008), with shingles ordered rarest
        first. The overlap of two sets cannot exceed either one's suffix length from their first
        common shingle. This gives an upper bound, ``reach``, on the size of a set that can match
        at that shingle. A widely shared passage is therefore pruned for every set with enough
        unique text. Nodes in a shingle's largest component are never paired with each other.
        """
        set_columns = {
            "variant": xxhash64("shingles"),
            "size": size("shingles").cast("long"),
        }
        postings = sets.withColumns(set_columns).withColumn(
            "shingle", explode("shingles")
        )
        shingle_counts = postings.groupBy("shingle").count().filter(col("count") > 1)
        by_count_desc = Window.partitionBy("node", "variant").orderBy(
            desc("count"), "shingle"
        )
        suffix_length = dense_rank().over(by_count_desc).cast("long")
        max_total = call_function(
            "div", col("left") * (100 + self.percent), lit(self.percent)
        )
        prefixes = settle(
            join_lookup(postings, shingle_counts, "shingle")
            .withColumn("left", suffix_length)
            .filter(100 * col("left") >= self.percent * col("size"))
            .select(
                "shingle",
                "node",
                "component",
                "size",
                (max_total - col("size")).alias("reach"),
            )
        )
        cross_component = settle(
            join_lookup(
                prefixes, _find_cross_component_shingles(prefixes), "shingle"
            ).filter(col("reach") >= col("least_size"))
        )
        left = cross_component.filter(col("component") != col("largest")).alias("one")
        right = cross_component.alias("other")
        is_candidate = (
            (col("one.component") != col("other.component"))
            & (col("one.size") <= col("other.reach"))
            & (col("other.size") <= col("one.reach"))
        )
        endpoints = col("one.node"), col("other.node")
        pairs = left.join(right, "shingle").filter(is_candidate)
        return pairs.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("hub")
        )


def _link_to_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its bucket's ``hub``, the member with the largest total bucket size.

    Edited copies may all match their original but rarely each other. The original is in the
    largest bucket of every band, so it becomes their hub regardless of its id.
    """
    centrality = members.groupBy("node").agg(F.sum("members").alias("company"))
    central_node = min_by("node", struct(-col("company"), "node"))
    hubs = (
        members.join(centrality, "node").groupBy("band").agg(central_node.alias("hub"))
    )
    return join_lookup(members, hubs, "band").select("node", "hub")


def _find_cross_component_shingles(prefixes: DataFrame) -> DataFrame:
    """Return prefix shingles shared by multiple components, with the ``largest`` component of each.

    The smaller set in a match has a ``reach`` of at least its own size. ``least_size`` is the size
    of the smallest such set, and is a lower bound on the ``reach`` of any matching set.
    """
    eligible_size = when(col("reach") >= col("size"), col("size"))
    return (
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("sets"), F.min(eligible_size).alias("least_size"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("components"),
            F.min("least_size").alias("least_size"),
            F.max(struct("sets", "component")).component.alias("largest"),
        )
        .filter((col("components") > 1) & col("least_size").isNotNull())
    )


def _filter_multi_component_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that span multiple components."""
    labelled = members.join(groups, "node", "left").select(
        "band", "node", coalesce("component", "node").alias("component")
    )
    spans_components = F.min("component") < F.max("component")
    buckets = (
        labelled.groupBy("band")
        .agg(spans_components.alias("divided"))
        .filter("divided")
    )
    return join_lookup(labelled, buckets, "band").select("node", "component").distinct()


def _join_endpoint_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto both endpoints, as ``of_hub`` and ``of_node``."""
    for endpoint in ("hub", "node"):
        values = nodes.select(
            col("node").alias(endpoint), col(column).alias(f"of_{endpoint}")
        )
        pairs = join_lookup(pairs, values, endpoint)
    return pairs


def _get_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "hub")).alias("node"))
