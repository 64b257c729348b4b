"""Resolve parent links to their root nodes, for chains of any length.

Most links point to the preceding row, so a single window pass first collapses each contiguous
segment to its head (first row). Pointer doubling then resolves the segments in a logarithmic number
of iterations, and each row leaves the active set once its root is found.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.operators.ordered import OrderedBlocks
from quayside.operators.schemas import union_all
from quayside.workspace import materialize


def find_roots(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``root``, ``depth`` and ``is_broken`` for each (keys, ``node``, ``link``) row.

    ``link`` references a smaller node with the same key, or is null. A chain is broken if its root
    has a dangling link, meaning the referenced row does not exist.
    """
    segmented = materialize(_assign_segments(nodes, keys))
    parents = segmented.select(
        *keys, F.col("node").alias("link"), F.struct("head", "offset").alias("parent")
    )
    has_parent = F.col("parent").isNotNull()
    heads = join_lookup(
        segmented.filter(F.col("offset") == 0), parents, [*keys, "link"]
    ).select(
        *keys,
        "head",
        F.coalesce("parent.head", "head").alias("ancestor"),
        F.zeroifnull(F.col("parent.offset") + 1).alias("distance"),
        # Null until the ancestor is known to be the root.
        F.when(~has_parent, F.col("link").isNotNull()).alias("is_broken"),
    )
    return join_lookup(
        segmented, _resolve_segment_roots(heads, keys), [*keys, "head"]
    ).select(
        *keys,
        "node",
        F.col("ancestor").alias("root"),
        (F.col("distance") + F.col("offset")).alias("depth"),
        "is_broken",
    )


def _assign_segments(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each node's segment ``head`` and its ``offset`` from that head."""
    blocks = OrderedBlocks(nodes, keys, ["node"])
    links_to_previous = F.coalesce(
        F.lag("node").over(blocks.window) == F.col("link"), F.lit(False)
    )
    numbered = blocks.rows.withColumns(
        {
            "number": F.row_number().over(blocks.window).cast("long"),
            "continues": links_to_previous,
        }
    )

    def get_head_value(col_name: str) -> Column:
        return F.max(F.when(~F.col("continues"), F.col(col_name))).over(blocks.window)

    head = get_head_value("node")
    offset = F.col("number") - get_head_value("number")
    return numbered.select(
        *keys, "node", "link", head.alias("head"), offset.alias("offset")
    )


def _resolve_segment_roots(heads: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_resolved = F.col("is_broken").isNotNull()
    resolved, active = [], materialize(heads)
    while not active.filter(~is_resolved).isEmpty():
        ancestor_lookup = union_all([*resolved, active]).select(
            *keys,
            F.col("head").alias("ancestor"),
            F.struct("ancestor", "distance", "is_broken").alias("next"),
        )
        resolved.append(active.filter(is_resolved))
        active = materialize(
            join_lookup(
                active.filter(~is_resolved), ancestor_lookup, [*keys, "ancestor"]
            ).select(
                *keys,
                "head",
                "next.ancestor",
                (F.col("distance") + F.col("next.distance")).alias("distance"),
                "next.is_broken",
            )
        )
    return union_all([*resolved, active])
