"""Exact top-k inner product search over a forest of M-trees, stored as a table of pages.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors are distributed evenly.
Queries are partitioned into blocks of bounded size, and each task searches one tree for one block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from placetally.llm.arrays import enumerate_elements, from_list_array
from placetally.llm.metric_tree import Page, best_first_search, bulk_load
from placetally.plans.lineage import materialize


def build_index(
    vectors: DataFrame, tree_rows: int = 50_000, page_size: int = 128
) -> DataFrame:
    """Build an index over (``vec_id``, ``embedding``) rows. The returned pages can be saved and searched repeatedly.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the
    lexicographically smallest vector. Integer vectors stay integers, so their scores are exact.
    """
    if page_size < 2 or tree_rows < 1:
        raise ValueError(
            f"need two entries a page and a row a tree, got {page_size} and {tree_rows}"
        )
    valid = _filter_valid_vectors(vectors)
    num_trees = max(
        math.ceil(valid.count() / tree_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType.fromDDL(
        f"tree INT, page_no INT, is_leaf BOOLEAN, targets ARRAY<BIGINT>, vectors ARRAY<{_get_element_type(valid)}>,"
        " heights ARRAY<DOUBLE>, radii ARRAY<DOUBLE>, parent_distances ARRAY<DOUBLE>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        pages = bulk_load(
            group["vec_id"].to_numpy(), _to_matrix(group["embedding"]), page_size
        )
        fields = zip(*[page._replace(vectors=page.vectors.ravel()) for page in pages])
        key_columns = [[group["tree"][0].as_py()] * len(pages), range(len(pages))]
        return pa.table(list(map(list, [*key_columns, *fields])), schema=arrow_schema)

    return (
        _assign_partitions(valid, num_trees, "tree")
        .groupBy("tree")
        .applyInArrow(build_tree, schema)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 4_000
) -> DataFrame:
    """Find the ``k`` indexed vectors with the largest inner product for each (``vec_id``, ``embedding``) query.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; fewer rows if there are fewer vectors, and none
    if either input is empty. The smaller id wins ties, and a query never matches its own id. Queries are filtered
    and deduplicated as in ``build_index``, and shorter vectors are treated as zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    index = materialize(index)
    queries = _filter_valid_vectors(queries)
    max_tree_id = index.agg(F.max("tree")).first()[0] or 0
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    score_type = (
        "BIGINT"
        if _get_element_type(queries) == _get_element_type(index, "vectors") == "BIGINT"
        else "DOUBLE"
    )
    schema = StructType.fromDDL(f"query_id BIGINT, vec_id BIGINT, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not tree.num_rows or not block.num_rows:
            return arrow_schema.empty_table()
        pages = _deserialise_pages(tree)
        query_ids = block["vec_id"].to_numpy()
        matches = best_first_search(
            pages,
            query_ids,
            _to_matrix(block["embedding"], pages[-1].vectors.shape[1]),
            k,
        )
        return pa.table(
            [query_ids[matches.query], matches.ids, matches.scores], schema=arrow_schema
        )

    tree_groups = index.withColumn("block", _explode_range(num_blocks - 1)).groupBy(
        "tree", "block"
    )
    query_groups = (
        _assign_partitions(queries, num_blocks, "block")
        .withColumn("tree", _explode_range(max_tree_id))
        .groupBy("tree", "block")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        tree_groups.cogroup(query_groups)
        .applyInArrow(search_tree, schema)
        .withColumn("rank", rank)
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    return valid.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"ARRAY<{_get_element_type(vectors)}>"),
    )


def _get_element_type(vectors: DataFrame, column: str = "embedding") -> str:
    return (
        "BIGINT"
        if isinstance(vectors.schema[column].dataType.elementType, IntegralType)
        else "DOUBLE"
    )


def _assign_partitions(
    vectors: DataFrame, num_partitions: int, partition_column: str
) -> DataFrame:
    """Deduplicate vectors by id and add each one's hash partition number as ``partition_column``."""
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn(
        partition_column, F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
    )


def _explode_range(max_value: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max_value)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    offsets, values = from_list_array(vectors.combine_chunks())
    lengths = np.diff(offsets)
    values = values.to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[enumerate_elements(lengths)] = values
    return matrix[:, :width]


def _deserialise_pages(tree: pa.Table) -> list[Page]:
    tree = tree.sort_by("page_no")
    fields = [
        [entries.values.to_numpy() for entries in tree[name]]
        for name in Page._fields[1:]
    ]
    pages = map(Page, tree["is_leaf"].to_pylist(), *fields)
    return [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
        for page in pages
    ]
