"""A random forest trained with Spark ML and evaluated as a SQL expression, so that it can run inside a lambda."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.arrays import let

_NODES = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: int>>"
)
_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Trees stored as a flat list of `nodes`. Splits point to `low` and `high`; leaves self-loop and hold a `vote`."""

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> "Forest":
        """Train a forest on a DataFrame with a `features` array and a boolean `label`."""
        train_df = examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        nodes: list[dict] = []
        roots = [
            _add_tree(nodes, _SPLIT_OR_LEAF.finditer(tree.toDebugString))
            for tree in classifier.fit(train_df).trees
        ]
        return cls(nodes, roots, max_depth)

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def vote(self, features: Column) -> Column:
        """Return the fraction of trees that predict the positive class for a feature array."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES)

        def descend(values: Column, node_idx: Column) -> Column:
            def select_child(node: Column) -> Column:
                return F.when(
                    values[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            return let(nodes[node_idx], select_child)

        def find_leaf(values: Column, root: Column) -> Column:
            return nodes[
                F.aggregate(
                    F.array_repeat(F.lit(0), self.depth),
                    root,
                    lambda idx, _: descend(values, idx),
                )
            ]

        def count_votes(values: Column) -> Column:
            return F.aggregate(
                F.lit(list(self.roots)),
                F.lit(0),
                lambda acc, root: acc + find_leaf(values, root)["vote"],
            )

        return let(features, count_votes) / len(self.roots)


def _add_tree(nodes: list[dict], node_matches: Iterator[re.Match]) -> int:
    """Parse a tree from pre-order `node_matches`, append it to `nodes`, and return the index of its root."""
    feature, threshold, prediction = next(node_matches).groups()
    index = len(nodes)
    nodes.append(
        {
            "feature": 0,
            "threshold": 0.0,
            "low": index,
            "high": index,
            "vote": int(float(prediction or 0)),
        }
    )
    if prediction is None:
        left = _add_tree(nodes, node_matches)
        right = _add_tree(nodes, node_matches)
        nodes[index] |= {
            "feature": int(feature),
            "threshold": float(threshold),
            "low": left,
            "high": right,
        }
    return index
