"""Build a trie of shared conversation prefixes by van Emde Boas recursion. Runs entirely in the JVM.

To build a forest of a given height, every sequence is split at half that height. The prefix above
the split is hashed, and the rest becomes a sequence of the lower tree keyed by that hash. The upper
and lower trees then form one forest of half the height, which a single recursive call builds.
Afterwards each lower tree's totals are added to the path above its split. The number of passes is
therefore logarithmic in the longest conversation, and a pass moves only data that reaches its split.

Each turn is hashed to a 128-bit symbol before any shuffle, and a prefix's hash is the XOR of its
symbols. Among a trillion nodes, the probability of a hash collision is below 1e-14.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.llm.documents import NULL_ID_SENTINEL, restore_doc_id
from lulltrack.llm.steps import salted_left_join, materialize
from lulltrack.operators.ordered import KeyedWindow, running_sum

# Maximum turns per row, so that no conversation has to fit in one task. Must be a power of two.
TURNS_PER_BLOCK = 1_024

# The two 64-bit fields of a turn symbol or prefix hash.
_HASH_FIELDS = ("high", "low")
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """A trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


class _Forest(NamedTuple):
    """Each conversation's node at each depth (``paths``) and partial node totals (``shares``)."""

    paths: DataFrame
    shares: DataFrame


def build_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> Trie:
    """Build a conversation trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of ``depth`` turns is a node, with the root at depth 0. The conversations
    that start with that prefix are its members. A node has its hash ``node``, its ``parent``, its
    smallest member ``conv_id``, its ``parent_conv_id``, ``n_convs`` members and ``n_children``.
    ``n_leaves`` and ``saved_tokens`` cover its subtree, itself included; the latter counts the
    tokens saved if members share each node's last turn. ``tokens`` gives a turn's size and defaults
    to the number of code points in its text.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows
    count as repeated turns. A null role or text is treated as empty, and all null ids form one
    conversation that sorts last. The ``conv_id`` column of ``members`` may list additional
    conversations that have no turns. Other columns are ignored. If there are no conversations, the
    trie is empty and has no root.
    """
    if block_turns < 1 or block_turns & (block_turns - 1):
        raise ValueError("a block's number of turns must be a power of two")
    blocks = materialize(
        _build_turn_blocks(turns, members, tokens, block_turns), "turn-blocks"
    )
    max_length = blocks.agg(F.max(F.col("start") + F.size("turns"))).first()[0] or 1
    forest = _build_forest(blocks, 1 << (max_length - 1).bit_length(), block_turns)

    nodes = materialize(_aggregate_node_totals(forest.shares), "trie-nodes")
    # A single-member parent has the same conv as its child, so only shared parents need a lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv AS parent_conv"
    )
    has_parent = F.col("depth") > 0
    nodes = salted_left_join(
        nodes, shared_parents, "parent", spread_by="conv"
    ).withColumn("parent_conv", F.when(has_parent, F.coalesce("parent_conv", "conv")))
    terminal_nodes = forest.paths.groupBy("conv").agg(
        F.struct(
            *[F.max_by(f"node.{field}", "depth").alias(field) for field in _HASH_FIELDS]
        ).alias("node")
    )
    return Trie(
        nodes.select(
            restore_doc_id("conv").alias("conv_id"),
            "depth",
            restore_doc_id("parent_conv").alias("parent_conv_id"),
            *_TOTAL_COLUMNS,
            _hash_to_hex("node").alias("node"),
            F.when(has_parent, _hash_to_hex("parent")).alias("parent"),
            "content",
        ),
        terminal_nodes.select(
            restore_doc_id("conv").alias("conv_id"), _hash_to_hex("node").alias("node")
        ),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, null at the root.

    Together with ``Trie.ends``, these rows encode all conversations, storing each shared turn once.
    """
    texts = turns.select(
        _content().alias("content"), _null_to_empty("role"), _null_to_empty("text")
    )
    return salted_left_join(
        nodes, texts.dropDuplicates(["content"]), "content", spread_by="node"
    )


def _build_turn_blocks(
    turns: DataFrame, members: DataFrame | None, tokens: Column | None, block_turns: int
) -> DataFrame:
    """Split conversations into rows of consecutive ``turns`` from ``start``, all in one ``tree``.

    Every conversation begins with the same empty turn at depth 0, which becomes the root.
    """
    conv = F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
        "conv"
    )
    size = F.zeroifnull(F.length("text") if tokens is None else tokens).cast("bigint")
    hashed = turns.select(conv, "turn", _content().alias("content"), size.alias("size"))
    hashed = materialize(hashed, "turns")
    conv_window = KeyedWindow.of(hashed, ["turn", "content"], key="conv")
    numbered = conv_window.scan(depth=running_sum(F.lit(1))).rows.drop("turn")

    conv_ids = hashed.select("conv")
    conv_ids = (
        conv_ids if members is None else conv_ids.union(members.select(conv))
    ).distinct()
    roots = conv_ids.withColumns({"depth": F.lit(0), "size": F.lit(0)})
    symbol = [
        F.xxhash64(F.lit(field), "depth", "content").alias(field)
        for field in _HASH_FIELDS
    ]
    turn = F.struct("depth", "content", "size", F.struct(*symbol).alias("symbol"))
    return (
        numbered.unionByName(roots, allowMissingColumns=True)
        .groupBy("conv", (F.col("depth") - F.col("depth") % block_turns).alias("start"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn(
            "tree",
            F.struct(*[F.lit(0).cast("bigint").alias(field) for field in _HASH_FIELDS]),
        )
    )


def _build_forest(pieces: DataFrame, height: int, block_turns: int) -> _Forest:
    """Build trees from sequences of at most ``height`` turns that start at multiples of it."""
    if height == 1:
        return _build_leaf_forest(pieces)
    half = height // 2
    split_fn = _split_within_rows if half < block_turns else _split_across_rows
    return _merge_subtrees(
        _build_forest(split_fn(pieces, half), half, block_turns), half, block_turns
    )


def _split_within_rows(pieces: DataFrame, half: int) -> DataFrame:
    def make_piece(start: Column, tree: Column, turns: Column) -> Column:
        return F.struct(start.alias("start"), tree.alias("tree"), turns.alias("turns"))

    start = F.col("start")
    tree = F.col("tree")
    prefix_turns = F.slice("turns", 1, half)
    upper = make_piece(start, tree, prefix_turns)
    prefix_hash = F.aggregate(prefix_turns["symbol"], tree, _extend_hash)
    lower = make_piece(start + half, prefix_hash, F.slice("turns", half + 1, half))
    halves = F.when(F.size("turns") > half, F.array(upper, lower)).otherwise(
        F.array(upper)
    )
    return pieces.select("conv", F.inline(halves))


def _split_across_rows(blocks: DataFrame, half: int) -> DataFrame:
    """Split multi-row sequences, keying the rows below a split by the hash of the rows above."""
    offset = F.col("start") % (2 * half)
    blocks = blocks.withColumn("top", F.col("start") - offset)
    upper = blocks.filter(offset < half)
    lower = blocks.filter(offset >= half)
    zero_hash = _extend_hash(F.col("tree"), F.col("tree"))
    prefix_hashes = (
        upper.join(lower.filter(offset == half), ["conv", "top"], "left_semi")
        .withColumn("own", F.aggregate("turns.symbol", zero_hash, _extend_hash))
        .groupBy("conv", "top")
        .agg(
            F.struct(
                *[F.bit_xor(f"own.{field}").alias(field) for field in _HASH_FIELDS]
            ).alias("above")
        )
    )
    lower = lower.join(materialize(prefix_hashes, "cut-names"), ["conv", "top"])
    lower = lower.withColumn("tree", _extend_hash(F.col("tree"), F.col("above"))).drop(
        "above"
    )
    return materialize(upper.unionByName(lower).drop("top"), "turn-blocks")


def _build_leaf_forest(pieces: DataFrame) -> _Forest:
    """Build trees of height 1, with one leaf per distinct turn under each prefix hash."""
    turn = F.col("turns")[0]
    paths = pieces.select(
        "conv",
        *[turn[name].alias(name) for name in ("depth", "content", "size")],
        F.col("tree").alias("parent"),
        _extend_hash(F.col("tree"), turn["symbol"]).alias("node"),
    )
    paths = materialize(paths, "trie-paths")
    leaves = paths.groupBy("node", "parent", "depth", "content").agg(
        F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"),
        F.lit(0).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"),
        (F.sum("size") - F.max("size")).alias("saved_tokens"),
    )
    return _Forest(paths, materialize(leaves, "trie-shares"))


def _merge_subtrees(forest: _Forest, half: int, block_turns: int) -> _Forest:
    """Attach each lower tree to its split node and add its totals to the upper path ending there.

    The path can be looked up through any member of the lower tree. Contributions to the same node
    are partially aggregated before the shuffle, so a common prefix does not cause skew.
    """
    depth = F.col("depth")
    subtree_roots = forest.shares.filter((depth >= half) & (depth % (2 * half) == half))
    lower_trees = subtree_roots.groupBy("parent", (depth - 1).alias("cut")).agg(
        F.min("conv").alias("conv"),
        F.count_if(F.col("n_convs") > 0).alias("children"),
        # The split node was counted as a leaf but now has children.
        (F.sum("n_leaves") - 1).alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
    )
    stride = min(half, block_turns)
    segment_starts = F.sequence(F.col("cut") - half + 1, F.col("cut"), F.lit(stride))
    lower_trees = lower_trees.drop("parent").withColumn(
        "stretch", F.explode(segment_starts)
    )
    child_count = F.when(depth == F.col("cut"), F.col("children")).otherwise(0)
    increments = (
        forest.paths.filter(depth % (2 * half) < half)
        .withColumn("stretch", depth - depth % stride)
        .join(lower_trees, ["conv", "stretch"])
        .withColumns({"n_convs": F.lit(0), "n_children": child_count})
    )
    partial_totals = forest.shares.unionByName(
        materialize(_aggregate_node_totals(increments), "trie-shares")
    )
    return forest._replace(shares=partial_totals)


def _aggregate_node_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("node", "parent", "depth", "content").agg(
        F.min("conv").alias("conv"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
    )


def _null_to_empty(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def _content() -> Column:
    """Hash a turn's role and text. Prefixing the role's length makes their boundary unambiguous."""
    role = _null_to_empty("role")
    text = _null_to_empty("text")
    return F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16
    )


def _extend_hash(name: Column, symbol: Column) -> Column:
    return F.struct(
        *[name[field].bitwiseXOR(symbol[field]).alias(field) for field in _HASH_FIELDS]
    )


def _hash_to_hex(name: str) -> Column:
    return F.lower(
        F.concat(*[F.lpad(F.hex(f"{name}.{field}"), 16, "0") for field in _HASH_FIELDS])
    )
