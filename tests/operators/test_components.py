import random
from itertools import pairwise

import pytest

from hashmark.operators.components import connected_components
from hashmark.runtime import literal_table

RNG = random.Random(3)
GRAPHS = {
    "one shuffled chain": list(pairwise(RNG.sample(range(150), 150))),
    "sparse with loops": [(RNG.randrange(200), RNG.randrange(200)) for _ in range(110)]
    + [(999, 999)],
    "a hub that is not least": [(50, node) for node in range(100)] * 2,
    "no edges": [],
}


def reference_component_labels(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_labels_each_node_with_minimum_id_in_its_component(spark, edges):
    components_df = connected_components(literal_table(spark, edges, "a int, b int"))
    assert sorted(map(tuple, components_df.collect())) == sorted(
        reference_component_labels(edges).items()
    )
