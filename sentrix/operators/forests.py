"""Tree ensembles as data: flattening, scoring and importance.

A forest is held as a *node table*, one row per node:

    tree_id, node_id, depth, is_leaf, leaf_value, attr, split_type,
    split_value, left_categories, left_child, right_child

``split_type`` is ``numeric`` (left when value <= split_value) or
``categorical`` (left when the trimmed value is one of left_categories).
A missing value goes left.  ``leaf_value`` is what a leaf contributes: a 0/1
vote for stored JSON trees, the class-1 share for Spark forests.  The
forest's output is the mean leaf value over its trees.

Stored JSON trees are flattened with ``from_json`` one level at a time: each
level parses a node and keeps its two children as raw JSON text for the
next level, so no driver-side walk is needed and any number of trees is
flattened in parallel.  Scoring compiles the (small, size-checked) node
table into one nested ``CASE WHEN`` per tree, which stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.operators.frames import collect_small

#: More nodes than this in one forest is treated as an error: the forest is
#: compiled into expressions on the driver.
MAX_NODES = 200_000

NUMERIC_SPLIT = "CLASSIFICATION_NUMERICAL_SPLIT"
CATEGORICAL_SPLIT = "CLASSIFICATION_CATEGORICAL_SPLIT"

_JSON_NODE = ("struct<id_:int, maxDepth_:int, label_:string, "
              "split_:struct<attr_:string, type_:string, splitValue_:double, "
              "leftCategories_:array<string>, score_:double>, "
              "leftChild_:string, rightChild_:string>")


def json_tree_nodes(trees: DataFrame, tree_col: str = "tree", keys=("model_version", "tree_id")) -> DataFrame:
    """One row per node of nested JSON trees.

    Columns: keys, node_id, depth, is_leaf, label, attr, split_type,
    split_value, left_categories, score, left_child, right_child.
    """
    keys = list(keys)
    max_depth = trees.select(F.max(F.from_json(tree_col, _JSON_NODE)["maxDepth_"])).first()[0]
    level = trees.select(*keys, F.col(tree_col).alias("_json"), F.lit(0).alias("depth"))
    parts = []
    for _ in range((max_depth or 0) + 1):
        parsed = level.select(*keys, "depth", F.from_json("_json", _JSON_NODE).alias("n"))
        parts.append(parsed)
        level = parsed.select(
            *keys, (F.col("depth") + 1).alias("depth"),
            F.explode(F.array_compact(F.array("n.leftChild_", "n.rightChild_"))).alias("_json"))
    nodes = reduce(DataFrame.unionByName, parts)
    leaf = F.col("n.maxDepth_") == 0
    left_id = F.from_json("n.leftChild_", "struct<id_:int>")["id_"]
    right_id = F.from_json("n.rightChild_", "struct<id_:int>")["id_"]

    def split(field):
        return F.when(~leaf, F.col(f"n.split_.{field}"))

    return nodes.select(
        *keys, F.col("n.id_").alias("node_id"), F.col("depth").cast("int"), leaf.alias("is_leaf"),
        F.col("n.label_").try_cast("int").alias("label"), split("attr_").alias("attr"),
        split("type_").alias("split_type"),
        F.when(~leaf & (F.col("n.split_.type_") == NUMERIC_SPLIT), F.col("n.split_.splitValue_")).alias("split_value"),
        F.when(~leaf & (F.col("n.split_.type_") == CATEGORICAL_SPLIT), F.col("n.split_.leftCategories_"))
        .alias("left_categories"),
        split("score_").alias("score"),
        F.when(~leaf, left_id).alias("left_child"), F.when(~leaf, right_id).alias("right_child"))


def json_forest_table(nodes: DataFrame) -> DataFrame:
    """The generic node table of flattened JSON trees (leaf value = 0/1 vote)."""
    kind = (F.when(F.col("split_type") == NUMERIC_SPLIT, "numeric")
            .when(F.col("split_type") == CATEGORICAL_SPLIT, "categorical"))
    return nodes.select("tree_id", "node_id", "depth", "is_leaf",
                        F.when(F.col("is_leaf"), F.col("label").cast("double")).alias("leaf_value"),
                        "attr", kind.alias("split_type"), "split_value", "left_categories",
                        "left_child", "right_child")


def split_importance(nodes: DataFrame) -> DataFrame:
    """(attr, importance): summed split scores per attribute / number of trees,
    highest first, ties by attribute name."""
    n_trees = nodes.select(F.count_distinct("tree_id")).first()[0]
    return (nodes.where(~F.col("is_leaf")).groupBy("attr")
            .agg((F.sum("score") / F.lit(float(n_trees))).alias("importance"))
            .orderBy(F.col("importance").desc(), "attr"))


# --------------------------------------------------------------------------
# Driver-side description of a (small) forest


@dataclass(frozen=True)
class Node:
    node_id: int
    is_leaf: bool
    leaf_value: float | None
    attr: str | None
    split_type: str | None
    split_value: float | None
    left_categories: tuple
    left_child: int | None
    right_child: int | None


@dataclass(frozen=True)
class Forest:
    """Nodes per tree, keyed by node id; roots are the nodes at depth 0."""

    trees: dict
    roots: dict

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    @property
    def attributes(self) -> list:
        """Attributes used by any split, sorted."""
        return sorted({n.attr for t in self.trees.values() for n in t.values() if not n.is_leaf})

    def categorical_attributes(self) -> set:
        return {n.attr for t in self.trees.values() for n in t.values()
                if not n.is_leaf and n.split_type == "categorical"}

    def leaves(self):
        """(tree_id, leaf value, path) per leaf; the path lists
        (node, went_left) from the root down."""
        for tid, nodes in sorted(self.trees.items()):
            stack = [(self.roots[tid], [])]
            while stack:
                nid, path = stack.pop()
                n = nodes[nid]
                if n.is_leaf:
                    yield tid, n.leaf_value or 0.0, path
                else:
                    stack.append((n.right_child, path + [(n, False)]))
                    stack.append((n.left_child, path + [(n, True)]))


def collect_forest(table: DataFrame) -> Forest:
    """Bring a node table to the driver, checking its size."""
    rows = collect_small(table, MAX_NODES, "forest nodes")
    trees: dict = {}
    roots: dict = {}
    for r in rows:
        n = Node(int(r["node_id"]), bool(r["is_leaf"]), r["leaf_value"], r["attr"], r["split_type"],
                 r["split_value"], tuple(r["left_categories"] or ()), r["left_child"], r["right_child"])
        trees.setdefault(r["tree_id"], {})[n.node_id] = n
        if r["depth"] == 0:
            roots[r["tree_id"]] = n.node_id
    if not trees:
        raise ValueError("the forest has no nodes")
    return Forest(trees, roots)


def goes_left(node: Node, value) -> "F.Column":
    """Routing rule of a split node as a column expression."""
    if node.split_type == "categorical":
        test = F.trim(value.cast("string")).isin(list(node.left_categories))
    else:
        test = value.cast("double") <= F.lit(float(node.split_value))
    return value.isNull() | test


def tree_expression(forest: Forest, tree_id, value_of) -> "F.Column":
    """Leaf value reached by a row in one tree, as a nested CASE WHEN."""
    nodes = forest.trees[tree_id]

    def build(nid):
        n = nodes[nid]
        if n.is_leaf:
            return F.lit(float(n.leaf_value or 0.0))
        return F.when(goes_left(n, value_of(n.attr)), build(n.left_child)).otherwise(build(n.right_child))

    return build(forest.roots[tree_id])


def forest_probability(forest: Forest, value_of=F.col) -> "F.Column":
    """Mean leaf value over the trees."""
    exprs = [tree_expression(forest, t, value_of) for t in sorted(forest.trees)]
    return reduce(lambda a, b: a + b, exprs) / F.lit(float(len(exprs)))
