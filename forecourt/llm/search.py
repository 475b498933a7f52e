"""Exact top-k search by inner product, in paged M-trees.

Vectors are dealt by the hash of their id into shards of bounded size, so equal vectors make no hot spot. Each shard
is indexed once, and its pages are kept as rows of a table. Every block of queries then searches every shard's tree,
and the shards' best are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import parent_indices, concat_ranges
from forecourt.llm.metric_trees import (
    NO_SCORE,
    OVERFLOW_MESSAGE,
    UNDERFLOW_SCORE,
    Page,
    Search,
    build_tree,
    group_queries_by_root_entry,
)
from forecourt.llm.tables import (
    deduplicate_by_key,
    materialize,
    materialize_with_metrics,
)

PAGE_SCHEMA = (
    "shard bigint, page bigint, is_leaf boolean, targets array<bigint>, vectors array<bigint>, "
    "lifts array<double>, radii array<double>, parent_distances array<double>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, which is ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Embeddings that are null or hold a null or non-finite component are left out. A component that doesn't fit
    64 bits once it is scaled is an error.
    """

    def integer(x: Column) -> Column:
        scaled = x.cast("double") * scale
        error = F.format_string(
            "A scaled component of vector %d overflows 64 bits", "vec_id"
        )
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(F.raise_error(error))

    rows = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    # NaN is above every number, and a null component makes the condition null.
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return rows.filter(usable).select(
        "vec_id", F.transform("embedding", integer).alias("vector")
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of ``width`` components, by default the longest's. Missing components are 0."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 0)), np.int64)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1)))


@dataclass(frozen=True)
class MetricIndex:
    """The ``pages`` of the trees of all ``shards``."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16_384, page_size: int = 256
    ) -> "MetricIndex":
        """Index every row of ``quantize``'s result."""

        def index_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            pages = build_tree(
                rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size
            )
            columns = dict(
                zip(
                    Page._fields,
                    zip(
                        *(page._replace(vectors=page.vectors.ravel()) for page in pages)
                    ),
                )
            )
            return pa.table(
                {
                    "shard": pa.repeat(rows["shard"][0], len(pages)),
                    "page": range(len(pages)),
                    **columns,
                }
            )

        vectors, measured = materialize_with_metrics(vectors.select("vec_id", "vector"))
        shards = max(math.ceil(measured["rows"] / shard_rows), 1)
        sharded = vectors.withColumn("shard", _hash_partition_id(shards)).groupBy(
            "shard"
        )
        return cls(materialize(sharded.applyInArrow(index_shard, PAGE_SCHEMA)), shards)

    def top_k(
        self,
        queries: DataFrame,
        k: int = 5,
        skip_own_id: bool = True,
        block_rows: int = 4096,
    ) -> DataFrame:
        """The ``k`` highest inner products, or all if there are fewer, for each row of ``quantize``'s result.

        One row per hit: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the lower ``vec_id``.
        Of two vectors of unequal length the shorter is filled up with zeros. A hit whose score overflows is an error.
        """

        def search_shard(stored: pa.Table, block: pa.Table) -> pa.Table:
            hits = [np.empty((3, 0), np.int64)]
            if stored.num_rows and block.num_rows:
                stored = stored.sort_by("page")
                pages = [
                    Page(*fields)
                    for fields in zip(
                        *(stored[name].to_numpy() for name in Page._fields)
                    )
                ]
                width = len(pages[0].vectors) // len(pages[0].targets)
                pages = [
                    page._replace(
                        vectors=page.vectors.reshape(len(page.targets), width)
                    )
                    for page in pages
                ]
                ids = block["vec_id"].to_numpy()
                matrix = _to_matrix(block["vector"], width)
                for group in group_queries_by_root_entry(pages[0], matrix):
                    search = Search(
                        pages, matrix[group], ids[group] if skip_own_id else None, k
                    ).run()
                    row, place = np.nonzero(search.scores != NO_SCORE)
                    hits.append(
                        np.array(
                            [
                                ids[group][row],
                                search.ids[row, place],
                                search.scores[row, place],
                            ]
                        )
                    )
            return pa.table(
                list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
            )

        queries, measured = materialize_with_metrics(queries.select("vec_id", "vector"))
        blocks = max(math.ceil(measured["rows"] / block_rows), 1)
        trees = self.pages.withColumn("block", _explode_partition_ids(blocks)).groupBy(
            "shard", "block"
        )
        asked = queries.withColumn("block", _hash_partition_id(blocks)).withColumn(
            "shard", _explode_partition_ids(self.shards)
        )
        hits = trees.cogroup(asked.groupBy("shard", "block"))
        hits = hits.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        best = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )
        fits = (F.col("rank") > k) | (F.col("score") > UNDERFLOW_SCORE)
        return best.filter(
            F.isnull(F.assert_true(fits, F.format_string(OVERFLOW_MESSAGE, "vec_id")))
        )
