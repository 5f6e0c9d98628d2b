"""Scalable connected components for edge lists and for occupied grid cells."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.kernels.batches import structs_to_matrix, nest, unnest
from gableworks.kernels.grids import label_connected_cells, least_connected
from gableworks.operators.frames import derive, top_n_per_key, summarise
from gableworks.sources.workspace import get_bucket_key, materialise

LINKS_PER_CHUNK = 500_000
BLOCK_CELLS = 256


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(links: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.r_[links["rank_a"].to_numpy(), links["rank_b"].to_numpy()]
    order = np.argsort(rank)
    roots = least_connected(len(order), *np.split(np.argsort(order)[codes], 2))
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def connected_components(
    links: DataFrame, chunk_size: int = LINKS_PER_CHUNK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the links ``(a, b)`` with a representative node of its ``component``.

    Each task contracts bounded chunks of links locally, so dense clusters are never shuffled.
    When a node gets different roots in different chunks, those roots are linked and the much
    smaller graph is solved recursively. Roots are chosen by hash, so the number of passes is
    logarithmic in the length of a chain.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _chunk_batches(batches, chunk_size))

    node_type = links.schema["a"].dataType.simpleString()
    ranked = links.selectExpr(
        "a", "b", *(f"xxhash64({end}, {seed}) AS rank_{end}" for end in "ab")
    )
    roots = materialise(
        ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}"),
        "roots",
    )
    labels = summarise(
        roots, ["node"], component=f"min(struct(xxhash64(root, {seed}), root)).root"
    )
    if (
        summarise(roots, ["node"], torn="min(root) != max(root)")
        .filter("torn")
        .isEmpty()
    ):
        return labels
    root_links = roots.join(labels, "node").filter("root != component")
    root_links = (
        root_links.selectExpr("root AS a", "component AS b")
        .distinct()
        .hint("rebalance", "b")
    )
    merged = connected_components(root_links, chunk_size, seed + 1)
    merged = merged.selectExpr("node AS component", "component AS merged")
    return labels.join(merged, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _label_edge_lists(links: pa.Array) -> pa.Array:
    pairs, link_rows = unnest(links)
    node_ids, codes = np.unique(structs_to_matrix(pairs, "ab").T, return_inverse=True)
    nodes, endpoints = np.unique(link_rows * len(node_ids) + codes, return_inverse=True)
    node_rows, node_codes = np.divmod(nodes, max(len(node_ids), 1))
    labels = [
        node_ids[node_codes],
        node_ids[node_codes[least_connected(len(nodes), *endpoints)]],
    ]
    return nest(
        pa.StructArray.from_arrays(labels, ["node", "component"]), node_rows, len(links)
    )


def _connected_components_by_key(links: DataFrame, key: str) -> DataFrame:
    """Compute :func:`connected_components` in one lazy pass, for links confined to ``key`` groups of bounded size."""
    node_type = links.schema["a"].dataType.simpleString()
    label_udf = F.arrow_udf(
        _label_edge_lists, f"array<struct<node: {node_type}, component: {node_type}>>"
    ).asNondeterministic()
    return summarise(links, [key], links="collect_list(struct(a, b))").select(
        key, F.inline(label_udf("links"))
    )


def with_component(df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``; an isolated node is its own component."""
    key = get_bucket_key(links)
    labels = (
        _connected_components_by_key(links, key) if key else connected_components(links)
    ).withColumnRenamed("node", node_col)
    return derive(
        df.join(labels, labels.columns[:-1], "left"),
        component=f"coalesce(component, {node_col})",
    )


def deduplicate_with_links(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on ``keys``, returning the retained rows and links from their duplicates to them.

    Searching for further links among only the retained rows avoids a self-join of the duplicates.
    """
    deduplicated = top_n_per_key(df, keys, node_col)
    all_nodes = df.selectExpr(f"{node_col} AS a", *keys)
    links = all_nodes.join(
        deduplicated.selectExpr(f"{node_col} AS b", *keys), list(keys)
    )
    return deduplicated, links.filter("a != b")


def _label_blocks(
    cells: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[tuple[int, int]],
    block_size: int,
) -> DataFrame:
    """Add ``piece``, the label of each cell's connected component within its square block."""
    stride = block_size + 1

    @F.arrow_udf("array<bigint>")
    def label_block_cells(codes: pa.Array) -> pa.Array:
        flat_codes, row_indices = unnest(codes)
        local_codes = flat_codes.to_numpy()
        roots = label_connected_cells(
            row_indices * stride**2 + local_codes,
            [dx * stride + dy for dx, dy in offsets],
        )
        return nest(local_codes[roots], row_indices, len(codes))

    payload = ", ".join(column for column in cells.columns if column not in keys)
    cell_code = f"pmod(cx, {block_size}) * {stride} + pmod(cy, {block_size})"
    blocks = summarise(
        derive(
            cells,
            block_x=f"floor(cx / {block_size})",
            block_y=f"floor(cy / {block_size})",
        ),
        [*keys, "block_x", "block_y"],
        cell=f"sort_array(collect_list(struct({cell_code} AS code, {payload})))",
    )
    labelled = blocks.withColumn("piece", label_block_cells("cell.code"))
    labelled = labelled.selectExpr(
        *keys, "block_x", "block_y", "inline(arrays_zip(cell, piece))"
    )
    return labelled.select(*keys, "block_x", "block_y", "piece", "cell.*").drop("code")


def cell_clusters(
    cells: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    diagonal: bool,
    block_size: int = BLOCK_CELLS,
) -> DataFrame:
    """Return one row per connected component of cells ``(cx, cy)`` with equal ``keys``.

    A cluster is identified by its minimum cell and has ``n_cells`` and the ``aggregates``, which must
    support re-aggregation of their own results, such as ``n="sum(n)"``. Cells are labelled within
    bounded blocks; only components that touch across a block boundary are merged globally.
    """
    offsets = [(1, 0), (0, 1), *([(1, 1), (1, -1)] if diagonal else [])]
    labelled = materialise(_label_blocks(cells, keys, offsets, block_size), "pieces")
    local_keys = [*keys, "block_x", "block_y", "piece"]
    node_id = f"to_json(struct({', '.join(local_keys)}))"

    boundary_cells = labelled.filter(
        f"pmod(cx + 1, {block_size}) < 2 OR pmod(cy + 1, {block_size}) < 2"
    )
    neighbours = ", ".join(
        f"struct(cx + {dx} AS cx, cy + {dy} AS cy)" for dx, dy in offsets
    )
    links = boundary_cells.selectExpr(
        *keys, f"{node_id} AS a", f"inline(array({neighbours}))"
    ).join(
        boundary_cells.selectExpr(*keys, f"{node_id} AS b", "cx", "cy"),
        [*keys, "cx", "cy"],
    )

    local_clusters = summarise(
        labelled,
        local_keys,
        first="min(struct(cx, cy))",
        n_cells="count(*)",
        **aggregates,
    )
    local_clusters = with_component(
        derive(local_clusters, node=node_id), "node", links.filter("a != b")
    )
    clusters = summarise(
        local_clusters,
        [*keys, "component"],
        first="min(first)",
        n_cells="sum(n_cells)",
        **aggregates,
    )
    return clusters.select(*keys, "first.cx", "first.cy", "n_cells", *aggregates)
