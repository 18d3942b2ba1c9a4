"""Near-duplicate document clustering using an inverted index of bottom-k sketch values.

Documents with identical shingle sets are deduplicated first. Prefix filtering then indexes each
set under its rarest sketch values, just enough that any two sets whose union sketch could meet
the threshold share a posting list. Documents with enough original text are therefore never
indexed under boilerplate.

Posting lists are never expanded into pairs. Their members are compared in bounded *tiles*, where
a task estimates similarity from sketches and then verifies the candidates against the texts. A
tile emits at most one edge per member. There are two passes:

1. Compare each set with a few hundred of its posting list neighbours. This connects nearly all
   of a duplicate group, at a cost linear in its size.
2. In each posting list that still spans several groups, compare every member outside the largest
   group with all others. No list is truncated and no edge is lost, while comparisons within
   known groups are not repeated.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName
from rosterlake.llm.bottom_k import Similarity, label_components
from rosterlake.llm.corpus import with_row_key, row_key
from rosterlake.llm.offsets import with_offsets
from rosterlake.llm.spans import mix64
from rosterlake.llm.workers import map_groups, map_texts
from rosterlake.operators.graph import connected_components
from rosterlake.operators.joins import Lookup, Salting, BloomFilter, with_scan_position
from rosterlake.sources.scratch import materialize, short_lived

# For block sizing, a set counts as one member per this many shingles, rounded up.
_SHINGLES_PER_MEMBER = 1024


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the document with that id
    is `kept`. Null or blank texts have no shingles and match nothing. Rows are compared only by
    their full text, so duplicate rows get the same result and a shared id does not imply a match.
    Null ids sort last. No other columns are returned. A tile holds at most two blocks of
    `block_size` members; `block_size` does not affect the result.
    """
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("first.doc_id")
    return _assign_duplicate_groups(docs, similarity, block_size).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, even on ties, preserving all columns."""
    duplicate_keys = (
        _assign_duplicate_groups(docs, similarity, block_size)
        .groupBy("row_key", F.expr("row_key != first AS is_copy"))
        .count()
        .filter("is_copy OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys)
    bloom_filter = BloomFilter(duplicate_keys, ["row_key"])
    keyed_docs = with_row_key(docs)
    candidates = bloom_filter.passed(keyed_docs).dropDuplicates(["row_key"])
    deduplicated = candidates.join(
        duplicate_keys.filter("is_copy"), "row_key", "left_anti"
    )
    return bloom_filter.stopped(keyed_docs).union(deduplicated).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and group representative's key (`first`)."""
    texts = docs.select(row_key(docs).alias("row_key"), docs["text"].cast("string"))
    with short_lived():
        schema = "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>"
        summary = map_texts(similarity.sketch, F.col("text"), schema).alias("summary")
        sketches = materialize(
            texts.select("row_key", summary).select("row_key", "summary.*")
        )
        sets = _distinct_sets(sketches)
        candidates = _select_candidate_sets(sets, similarity)
        labels = _SimilaritySearch(
            candidates, _fetch_set_texts(candidates, texts), similarity
        ).labels(block_size)
        joined = _representatives_by_digest(sets, labels).join(
            with_scan_position(sketches.drop("sketch"))
        )
        representative = F.coalesce("first", "row_key").alias("first")
        return materialize(
            joined.select("row_key", "n_shingles", representative), lasting=True
        )


def _representatives_by_digest(sets: DataFrame, labels: DataFrame) -> Lookup:
    """Build a lookup from set digest to group representative (`first`) for multi-row groups."""
    label = F.coalesce("label", "set_id").alias("label")
    labeled = sets.join(labels, "set_id", "left").select(
        "digest", "row_key", "copies", label
    )
    labeled = materialize(labeled)
    representatives = labeled.groupBy("label").agg(
        _representative_row("row_key")["row_key"].alias("first"),
        F.sum("copies").alias("rows"),
    )
    joined = Lookup(representatives.filter("rows > 1"), ["label"], weight="rows").join(
        labeled, "inner"
    )
    return Lookup(
        joined.select("digest", "first", "copies"), ["digest"], weight="copies"
    )


def _representative_row(*columns: str) -> Column:
    """Aggregate `columns` from the group's row with the smallest id; `row_key` must come first."""
    return F.min(F.struct(F.isnull("row_key.doc_id").alias("nameless"), *columns))


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, giving each a `set_id`, first `row_key` and `copies`."""
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            _representative_row("row_key", "n_shingles", "sketch").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    set_id = F.monotonically_increasing_id().alias("set_id")
    return materialize(
        sets.select(set_id, "digest", "copies", "first.*").drop("nameless")
    )


def _select_candidate_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sets that may have a match, with the sketch `values` to index them under.

    Uses prefix filtering: two sketches that share n values still share one after each drops its
    n - 1 most frequent. Values unique to one sketch are the rarest and need no posting list.
    """
    postings = sets.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").agg(F.count("*").alias("holders"))
    shared_values = materialize(value_counts.filter("holders > 1"))
    set_size = F.col("n_shingles")
    sketch_size = similarity.sketch_size
    # Any match for a set this small fits entirely in its sketch, so the exact overlap applies.
    min_overlap = F.when(
        100 * set_size <= similarity.percent * sketch_size,
        F.ceil(set_size * similarity.percent / 100),
    ).otherwise(
        F.ceil(F.least(set_size, F.lit(sketch_size)) * similarity.least_estimate)
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "value")))["value"]
    prefix = F.slice("values", 1, F.size("values") - min_overlap.cast("int") + 1)
    candidates = (
        Salting(shared_values, ["value"], weight="holders")
        .join(
            BloomFilter(shared_values, ["value"]).passed(postings),
            shared_values,
            "inner",
        )
        .groupBy("set_id", "n_shingles")
        .agg(by_frequency.alias("values"))
        .filter(F.size("values") >= min_overlap)
        .select("set_id", F.sort_array(prefix).alias("values"))
    )
    candidates = materialize(candidates)
    return materialize(
        BloomFilter(candidates, ["set_id"]).passed(sets).join(candidates, "set_id")
    )


def _fetch_set_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one `text` per `set_id`. Other documents' texts are scanned but not shuffled."""
    candidate_texts = (
        BloomFilter(sets, ["row_key"]).passed(texts).dropDuplicates(["row_key"])
    )
    return materialize(candidate_texts.join(sets, "row_key").select("set_id", "text"))


class _SimilaritySearch:
    """Two-pass search of the inverted index. Sets sharing a `label` are known to be connected."""

    def __init__(self, candidates: DataFrame, texts: DataFrame, similarity: Similarity):
        self._listed = candidates
        self._texts = texts
        self._similarity = similarity

    def labels(self, block_size: int) -> DataFrame:
        """Return the final component `label` for each candidate `set_id`."""
        sets = self._listed.select(
            "set_id", "n_shingles", "values", F.col("set_id").alias("label")
        )
        for build_tiles in (self._neighbour_tiles, self._remaining_tiles):
            components = connected_components(
                self._links(build_tiles(sets, block_size), sets)
            )
            sets = Lookup(components, ["id"]).join(sets, on=["label"])
            sets = sets.withColumn("label", F.coalesce("component", "label")).drop(
                "component"
            )
            sets = materialize(sets)
        return sets.select("set_id", "label")

    def _neighbour_tiles(self, sets: DataFrame, block_size: int) -> DataFrame:
        """Assign each set to blocks by two of its posting lists, so that the blocks overlap."""
        values = F.col("values")
        blocking_keys = F.array(values[0], F.coalesce(F.get(values, 1), values[0]))
        exploded = sets.select(
            "set_id", "n_shingles", F.posexplode(blocking_keys).alias("deal", "of")
        )
        sort_keys = ["deal", "of", F.xxhash64("deal", "set_id")]
        blocks = _assign_blocks(exploded, sort_keys, block_size).groupBy(
            F.col("block").alias("tile")
        )
        return blocks.agg(F.collect_set("set_id").alias("members"))

    def _remaining_tiles(self, sets: DataFrame, block_size: int) -> DataFrame:
        """Build a tile per pair of blocks whose members share a posting list but differ in label.

        A *cell* is the intersection of a block and a posting list. A set has the same block in
        every list, so two blocks are compared once, however many lists they share. Sets are
        sorted by their longest list, so that it spans few cells, and then by group or size, so
        that cells are homogeneous.
        """
        postings = sets.select(
            "set_id", "n_shingles", "label", F.explode("values").alias("value")
        )
        largest_group = F.max(F.struct("count", "label")).alias("main")
        mixed_lists = (
            postings.groupBy("value", "label")
            .count()
            .groupBy("value")
            .agg(largest_group, F.sum("count").alias("length"))
            .filter("main.count < length")
        )
        posting = F.struct("length", "value", F.expr("label != main.label AS is_stray"))
        unresolved_sets = (
            Lookup(mixed_lists, ["value"])
            .join(postings, "inner")
            .groupBy("set_id", "n_shingles", "label")
            .agg(
                F.collect_list(posting).alias("entries"),
                F.max(posting).alias("longest"),
            )
        )
        sort_keys = ["longest", F.nullif("label", "set_id"), "n_shingles"]
        cells = (
            _assign_blocks(materialize(unresolved_sets), sort_keys, block_size)
            .select("*", F.inline("entries"))
            .groupBy("value", "block", "is_stray")
            .agg(
                F.collect_list("set_id").alias("members"),
                F.min("n_shingles").alias("smallest"),
                F.max("n_shingles").alias("largest"),
                F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                    "only_label"
                ),
            )
        )
        cells = materialize(cells)
        minority_cells = cells.filter("is_stray").select(
            "value", F.struct("*").alias("stray")
        )
        percent = self._similarity.percent
        join_condition = F.expr(f"""(NOT is_stray OR block <= stray.block)
            AND (only_label != stray.only_label) IS NOT FALSE
            AND 100 * largest >= {percent} * stray.smallest
            AND 100 * stray.largest >= {percent} * smallest""")
        block_pair = F.sort_array(F.array("block", "stray.block"))
        pair_members = F.concat("members", "stray.members")
        return (
            Salting(cells, ["value"])
            .join(cells, minority_cells, "inner", join_condition)
            .groupBy(F.xxhash64(block_pair).alias("tile"))
            .agg(
                F.array_distinct(F.flatten(F.collect_list(pair_members))).alias(
                    "members"
                )
            )
        )

    def _links(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges between labels that span the connected components within each tile."""
        members = materialize(
            tiles.select("tile", F.explode("members").alias("set_id"))
        )
        # Salt for skew: a set outside a huge group but in its posting lists is in many tiles.
        salting = Salting(members, ["set_id"])
        sketches = sets.drop("values").join(
            self._listed.select("set_id", "sketch"), "set_id"
        )
        with_sketches = salting.join(members, sketches, "inner")
        estimate = partial(_split_candidate_tiles, similarity=self._similarity)
        candidates = map_groups(
            with_sketches, "tile", estimate, "tile bigint, set_id bigint, label bigint"
        )
        with_texts = salting.join(candidates.distinct(), self._texts, "inner")
        verify = partial(_spanning_links, similarity=self._similarity)
        return map_groups(with_texts, "tile", verify, "src bigint, dst bigint")


def _assign_blocks(
    sets: DataFrame, sort_keys: Sequence[ColumnOrName], block_size: int
) -> DataFrame:
    """Add a `block` column that splits the sorted sets into blocks of `block_size` members."""
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER)
    sets_with_offsets, _ = with_offsets(sets, "place", weight, [*sort_keys, "set_id"])
    return sets_with_offsets.withColumn("block", F.expr(f"place div {block_size}"))


def _split_candidate_tiles(
    tile: pa.RecordBatch, similarity: Similarity
) -> pa.RecordBatch:
    """Split a tile into one sub-tile per connected component of the estimated matches.

    A sub-tile's id is a hash of its members, so one produced by several tiles is verified once.
    """
    set_ids = tile["set_id"].to_numpy()
    labels = tile["label"].to_numpy()
    adjacency = similarity.may_link(tile["sketch"], tile["n_shingles"].to_numpy())
    adjacency &= labels[:, None] != labels
    components = label_components(adjacency)
    tile_ids = np.zeros(len(set_ids), np.uint64)
    np.add.at(tile_ids, components, mix64(set_ids.view(np.uint64)))
    columns = {
        "tile": tile_ids[components].view(np.int64),
        "set_id": set_ids,
        "label": labels,
    }
    return pa.record_batch(columns).filter(adjacency.any(axis=1))


def _spanning_links(tile: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    labels = tile["label"].to_numpy()
    root_labels = labels[label_components(similarity.links(tile["text"]))]
    return pa.record_batch({"src": labels, "dst": root_labels}).filter(
        labels != root_labels
    )
