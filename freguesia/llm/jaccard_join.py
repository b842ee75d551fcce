"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Compute PartEnum signatures for every document and count them across the corpus. Most documents share too
   few to have a match and are pruned. The rest keep their rarest shared signatures as *probes*.
2. Link documents with identical shingle sets to the one with the smallest id, and continue with only that
   representative.
3. Documents that share a probe form a *bucket* of candidates. Partition them into *cells* of bounded size,
   co-locating likely matches. A document is compared exactly in its assigned cell, where it is *resident*,
   and in any cell it is replicated to.
4. The first pass replicates all members of a bucket to its first cell. This connects a large cluster of
   near-duplicates in linear time.
5. The second pass replicates members still outside their bucket's largest component to its other cells.
   Every candidate pair has then been compared or is transitively connected, so no match is missed.

Candidate pairs are never materialised. The second pass is quadratic (divided by the cell size) only in the
number of documents that overlap heavily but fall below the similarity threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freguesia.llm.frames import (
    hash_partition_id,
    repartition_and_group,
    count_partitions,
    materialise,
    with_group_aggregates,
)
from freguesia.llm.key_counts import WordBlocks
from freguesia.llm.shingle_sets import EDGE_SCHEMA, SKETCH_SCHEMA, Similarity
from freguesia.operators.components import connected_components

NEAR_DUPLICATE_SIMILARITY = Similarity(width=5, percent=80)
CELL_SHINGLES = 400_000

# Fixed overhead added to each document's shingle count, which bounds the number of documents per cell.
_DOCUMENT_WEIGHT = 200


def _build_sketches(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    blocks = WordBlocks(docs, id_column, text_column)
    signatures = blocks.count(
        similarity.signatures, blocks.buckets_for(keys_per_word=2)
    )
    sketches = materialise(
        blocks.finish(signatures.joined_to_itself(), similarity.sketch, SKETCH_SCHEMA)
    )
    blocks.discard()
    return sketches


def _get_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return ``probe``, ``id``, ``weight`` and the bucket's ``first`` id, deduplicating buckets by membership."""
    members = unique_sketches.select(
        "id",
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        F.xxhash64("fingerprint").alias("mark"),
        F.explode("probes").alias("probe"),
    )
    buckets = (
        members.groupBy("probe")
        .agg(
            F.min("id").alias("first"),
            F.count("*").alias("n_members"),
            F.bit_xor("mark").alias("marks"),
        )
        .where(F.col("n_members") > 1)
        .groupBy("first", "n_members", "marks")
        .agg(F.min("probe").alias("probe"))
    )
    return materialise(
        members.join(buckets, "probe").select("probe", "id", "weight", "first")
    )


class _CandidateCells:
    """Partitions candidate documents into cells and runs exact comparisons within each cell."""

    def __init__(
        self,
        members: DataFrame,
        shingle_sets: DataFrame,
        similarity: Similarity,
        capacity: int,
    ):
        self._sets = shingle_sets
        self._similarity = similarity
        self._capacity = capacity
        doc_groups = members.groupBy("id").agg(
            F.min("first").alias("home"), F.max("weight").alias("weight")
        )
        doc_groups = materialise(doc_groups)
        self._n_cells = count_partitions(
            doc_groups.agg(F.sum("weight")).first()[0], capacity
        )
        sized_groups = with_group_aggregates(
            doc_groups, "home", F.ceil(F.sum("weight") / capacity).alias("n_wings")
        )
        cell = hash_partition_id(
            self._n_cells, "home", hash_partition_id(F.col("n_wings"), "id")
        )
        self.residents = materialise(
            sized_groups.select("id", "weight", cell.alias("cell"))
        )

    def links(self, residents: DataFrame, replicas: DataFrame) -> DataFrame:
        """Return similarity edges among each cell's residents, and between its residents and replicas.

        Cells with too many replicas are split into tiles, using the ``shift`` column as a salt.
        """
        n_salts = F.ceil(F.sum("weight") / self._capacity).alias("n_shifts")
        salt_counts = materialise(replicas.groupBy("cell").agg(n_salts))
        n_tiles = self._n_cells + (
            salt_counts.agg(F.sum(F.col("n_shifts") - 1)).first()[0] or 0
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce("n_shifts", F.lit(1)) - 1)
        )
        replica_salt = hash_partition_id(F.col("n_shifts"), "id", "cell")
        salted_residents = residents.join(salt_counts, "cell", "left").select(
            "id", "cell", all_salts, F.lit(True)
        )
        salted_replicas = replicas.join(salt_counts, "cell").select(
            "id", "cell", replica_salt, F.lit(False)
        )
        assignments = salted_residents.union(salted_replicas).toDF(
            "id", "cell", "shift", "resident"
        )
        tiles = repartition_and_group(
            assignments.join(self._sets, "id"), n_tiles, "cell", "shift"
        )
        similarity = self._similarity
        return materialise(
            tiles.applyInArrow(
                lambda tile: similarity.link(tile), from_arrow_schema(EDGE_SCHEMA)
            )
        )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple cells and components, with the bucket's ``largest`` component."""
    by_component = members.groupBy("probe", "component").agg(
        F.count("*").alias("n_members"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    buckets = by_component.groupBy("probe").agg(
        F.max_by("component", F.struct("n_members", "component")).alias("largest"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
    )
    return materialise(members.join(materialise(buckets.where("is_open")), "probe"))


def _find_near_duplicate_edges(members: DataFrame, cells: _CandidateCells) -> DataFrame:
    member_cells = members.select("probe", "id").join(cells.residents, "id")
    member_cells = with_group_aggregates(
        member_cells, "probe", F.min("cell").alias("first_cell")
    )
    remote_members = materialise(
        member_cells.where(F.col("cell") != F.col("first_cell"))
    )
    replicas = remote_members.select(
        "id", "weight", F.col("first_cell").alias("cell")
    ).distinct()
    edges = cells.links(cells.residents, replicas)
    if remote_members.isEmpty():
        return edges

    components = connected_components(edges)
    # Materialise because there is one row per document and probe, and the result is read twice.
    unresolved = _find_unresolved_members(
        materialise(_with_components(remote_members, components))
    )
    if unresolved.isEmpty():
        return components
    outside_largest = unresolved.where(
        F.col("component") != F.col("largest")
    ).withColumnRenamed("cell", "own_cell")
    target_cells = outside_largest.join(
        materialise(unresolved.select("probe", "cell").distinct()), "probe"
    )
    replicas = (
        target_cells.where(F.col("cell") != F.col("own_cell"))
        .select("id", "weight", "cell")
        .distinct()
    )
    return components.union(
        cells.links(unresolved.select("id", "cell").distinct(), materialise(replicas))
    )


def near_copy_groups(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle width
    forms one shingle. Null or blank texts have no shingles and match nothing. Rows with a null id also match
    nothing and get a null component. Rows with the same id share a component. Shingles are compared by 64-bit
    hash. ``cell_shingles`` controls memory use per task and does not affect the result.
    """
    sketches = _build_sketches(docs, similarity, id_column, text_column)
    candidates = sketches.where(F.col("fingerprint").isNotNull())
    with_probes = candidates.where(F.col("probes").isNotNull())
    min_ids = materialise(
        candidates.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    exact_match_edges = candidates.join(
        min_ids.withColumnRenamed("id", "other"), "fingerprint"
    ).select("id", "other")

    unique_sketches = with_probes.join(
        min_ids, min_ids.columns, "left_semi"
    ).dropDuplicates(min_ids.columns)
    members = _get_bucket_members(unique_sketches)
    cells = _CandidateCells(
        members,
        with_probes.select("id", "probes", "shingles"),
        similarity,
        cell_shingles,
    )
    components = connected_components(
        exact_match_edges.union(_find_near_duplicate_edges(members, cells))
    )
    grouped = _with_components(sketches.select("id", "n_shingles"), components)
    return grouped.toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicate_docs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_copy_groups` cluster, preserving all columns.

    For duplicate ids, the row whose text sorts last is kept. All rows with a null id are kept.
    """
    groups = near_copy_groups(docs, similarity, id_column, text_column)
    duplicate_ids = groups.where(F.col(id_column) != F.col("component_id")).select(
        id_column
    )
    representatives = docs.where(F.col(id_column).isNotNull()).join(
        duplicate_ids, id_column, "left_anti"
    )
    rank = F.row_number().over(
        Window.partitionBy(id_column).orderBy(F.desc(text_column))
    )
    deduped = (
        representatives.select(F.struct("*").alias("row"), rank.alias("place"))
        .where("place = 1")
        .select("row.*")
    )
    return docs.where(F.col(id_column).isNull()).unionByName(deduped)
