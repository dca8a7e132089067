"""Exact near-duplicate detection using a grouped prefix join on word shingle sets.

Sets are grouped by size and prefix. The groups are joined on their prefixes and filtered, and only
the remaining candidate pairs are expanded into their members and verified (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins").

The output is the connected components of the similarity graph, so pairs within a known component
can be skipped. To find large components early, each set with a frequent prefix token is first
compared with a hub set for that token. The join then only pairs groups from different components.
This makes the number of comparisons linear rather than quadratic for a large cluster of near
duplicates, while still finding every edge between components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from burstwatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    whole_text,
    wrap_documents,
)
from burstwatch.llm.shingle_sets import BLOCK_BYTES, PARITY_WORDS, build_ordered_sets
from burstwatch.operators.graphs import connected_components
from burstwatch.operators.hot_keys import null_safe_join
from burstwatch.sources.folders import ScratchSpace, materialize

# Tokens shared by fewer sets than this produce too few pairs to justify a hub comparison.
_FREQUENT_TOKEN_THRESHOLD = 4
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least the threshold.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words never match. Shingles are
    compared by their 64-bit hashes.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        threshold: Minimum similarity (inclusive), interpreted as a decimal fraction.
        block_bytes: Bytes of text that a task shingles at once, using about 25 times as much
            memory. Does not affect the result. Above roughly 100 GB, increase it towards
            sqrt(200 * corpus bytes) so that shingle counts are still shuffled in batches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

        ``component_id`` is the minimum id in the connected component, or null if all its ids are
        null. Rows are matched on text only; sharing an id does not connect them.
        """
        has_words = col("size") > 0
        return self._classify(docs).select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(has_words, col("least_id"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            when(has_words, col("rows")).otherwise(1).alias("component_size"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component. If rows tie, keep only one."""
        is_canonical = struct(*DOCUMENT_KEY) == col("first")
        canonical_docs = self._classify(docs).where(is_canonical | (col("size") == 0))
        keys = materialize(canonical_docs.select(*DOCUMENT_KEY).distinct())
        unique_docs = wrap_documents(docs).dropDuplicates(DOCUMENT_KEY)
        return unique_docs.join(keys, list(DOCUMENT_KEY)).select("row.*")

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, key and set size, and its component's min key, min id and size."""
        text_id = unhex(sha2(whole_text(), 256)).alias("text_id")
        row_bytes = (octet_length(whole_text()) + _BYTES_PER_ROW).alias("bytes")
        with ScratchSpace() as scratch:
            doc_metadata = scratch.store(
                docs.select("doc_id", *document_key(), text_id, row_bytes)
            )
            n_blocks = (
                doc_metadata.agg(F.sum("bytes")).first()[0] or 0
            ) // self.block_bytes + 1
            texts = docs.select(text_id, whole_text().alias("text"))
            sets = scratch.store(
                build_ordered_sets(texts, n_blocks, self.shingle_words, self._fraction)
            )
            edges = self._spanning_links(sets.where(size("prefix") > 0), scratch)
            labeled_sets = _with_component_labels(
                sets.select("text_id", "set_id", "size"), edges
            )
            members = null_safe_join(doc_metadata, labeled_sets, ["text_id"])
            members = materialize(
                members.select("doc_id", *DOCUMENT_KEY, "size", "class")
            )
        component_stats = members.groupBy("class").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            F.min("doc_id").alias("least_id"),
            count("*").alias("rows"),
        )
        return null_safe_join(members, component_stats, ["class"])

    def _spanning_links(self, sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return enough verified edges to span every component of the similarity graph."""
        hub_edges = scratch.store(
            self._verified(_pairs_with_hubs(sets), sets, just_one=True)
        )
        group_cols = ["size", "unshared", "prefix", "class"]
        labeled_sets = _with_component_labels(sets, hub_edges)
        # Hash collisions are safe: both prefixes are indexed, and the groups just share candidates.
        group_id = xxhash64(*group_cols).alias("group")
        # Members that differ only in shingles unique to them are interchangeable, so keep just one.
        members = labeled_sets.groupBy(*group_cols, "shared_sum").agg(
            F.min("set_id").alias("set_id")
        )
        members = scratch.store(members.select("set_id", *group_cols, group_id))
        pairs = self._group_pairs(members.drop("set_id").distinct())
        for side in ("node", "other"):
            side_members = members.select(
                col("group").alias(f"{side}_group"), col("set_id").alias(side)
            )
            pairs = pairs.join(side_members, f"{side}_group")
        return hub_edges.union(scratch.store(self._verified(pairs, sets)))

    def _group_pairs(self, groups: DataFrame) -> DataFrame:
        """Return cross-component group pairs that pass the prefix, length and position filters."""
        postings = _build_prefix_index(groups)
        cross_component_tokens = (
            postings.groupBy("token", "class")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "class")).alias("most"),
                count("*").alias("classes"),
            )
            .where(col("classes") > 1)
            .select("token", col("most.class").alias("majority"))
        )
        postings = null_safe_join(postings, cross_component_tokens, ["token"], "inner")
        in_majority = col("class") == col("majority")
        # The smaller set of a pair needs enough remaining shingles to match a set of equal size.
        smaller = postings.where(self._is_enough(col("remaining"), 2 * col("size")))
        smaller = smaller.withColumn("side", in_majority)
        # Add "side" to the join key so pairs within a token's largest component are never built.
        sides = when(in_majority, lit([False])).otherwise(lit([False, True]))
        larger = postings.withColumn("side", explode(sides))
        is_candidate = (
            expr("s.class != l.class AND (s.size, s.class) < (l.size, l.class)")
            # Skip pairs that were already generated for the previous token.
            & expr("coalesce(s.token_before != l.token_before, true)")
            & self._is_enough(
                least("s.remaining", "l.remaining"), expr("s.size + l.size")
            )
        )
        return (
            smaller.alias("s")
            .join(larger.alias("l"), ["token", "side"])
            .where(is_candidate)
            .select(
                col("s.group").alias("node_group"), col("l.group").alias("other_group")
            )
            .distinct()
        )

    def _verified(
        self, pairs: DataFrame, sets: DataFrame, just_one: bool = False
    ) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the similarity threshold.

        Full sets are joined only for pairs that pass the bitmap filter. With ``just_one``, only
        each node's remaining pair with the highest token frequency (``crowd``) is verified.
        """
        pairs = _join_pair_sets(pairs, sets, "size", "unshared", "parity")
        total_size = expr("node_set.size + other_set.size")
        hamming_distances = (
            expr(f"bit_count(node_set.parity[{i}] ^ other_set.parity[{i}])")
            for i in range(PARITY_WORDS)
        )
        min_difference = sum(
            hamming_distances, expr("node_set.unshared + other_set.unshared")
        )
        pairs = pairs.where(
            self._is_enough(shiftright(total_size - min_difference, 1), total_size)
        )
        if just_one:
            top_candidate = F.max(struct("crowd", "other"))
            pairs = pairs.groupBy("node").agg(top_candidate["other"].alias("other"))
        pairs = _join_pair_sets(pairs.select("node", "other"), sets, "size", "shared")
        overlap = size(array_intersect("node_set.shared", "other_set.shared")).cast(
            "long"
        )
        return pairs.where(self._is_enough(overlap, total_size)).select("node", "other")

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the threshold for sets whose sizes sum to ``total_size``."""
        return (
            overlap * self._fraction.denominator
            >= (total_size - overlap) * self._fraction.numerator
        )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Explode prefixes into a row per ``token``, with the shingles ``remaining`` (inclusive)."""
    return (
        sets.select("*", posexplode("prefix").alias("place", "token"))
        .withColumn("token_before", get("prefix", col("place") - 1))
        .withColumn("remaining", expr("size - unshared - place"))
        .drop("prefix", "unshared", "place")
    )


def _pairs_with_hubs(sets: DataFrame) -> DataFrame:
    """Pair each frequent token's sets with its hub, the set with the fewest rarer shingles."""
    postings = _build_prefix_index(sets.select("set_id", "size", "unshared", "prefix"))
    hub_id = F.min(struct(expr("size - remaining"), "set_id"))["set_id"]
    hubs = postings.groupBy("token").agg(
        hub_id.alias("other"), count("*").alias("crowd")
    )
    return (
        null_safe_join(
            postings,
            hubs.where(col("crowd") >= _FREQUENT_TOKEN_THRESHOLD),
            ["token"],
            "inner",
        )
        .where(col("set_id") != col("other"))
        .groupBy(col("set_id").alias("node"), "other")
        .agg(F.max("crowd").alias("crowd"))
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *fields: str) -> DataFrame:
    for side in ("node", "other"):
        side_sets = sets.select(
            col("set_id").alias(side), struct(*fields).alias(f"{side}_set")
        )
        pairs = pairs.join(side_sets, side)
    return pairs


def _with_component_labels(sets: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    labeled_sets = sets.join(components, "set_id", "left")
    return labeled_sets.withColumn("class", coalesce("component", "set_id")).drop(
        "component"
    )
