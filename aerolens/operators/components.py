"""Connected components of an edge list by min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` (columns ``src``, ``dst``) with the
    smallest vertex id of its component.

    Each round a vertex takes the smallest label among its own and its
    neighbours'. The vertex that a label names also takes the smallest label
    that any bearer of its own was offered, so that all of them follow it.
    Then each takes the label of the vertex which its label names. Labels so
    travel in leaps, whatever the order of the ids: a chain of 200,000
    vertices needs about 20 rounds. Rounds go on until no label changes; each
    is checkpointed, which keeps the plan short.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label")).select(
        F.col("src").alias("id"), "label"
    ).checkpoint()
    while True:
        offers = both.join(labels, both["dst"] == labels["id"]).groupBy("src").agg(F.min("label").alias("offer"))
        nearer = labels.join(offers, labels["id"] == offers["src"]).select(
            "id", F.col("label").alias("old"), F.least("label", "offer").alias("near")
        )
        passed_on = nearer.groupBy(F.col("old").alias("bearer")).agg(F.min("near").alias("passed"))
        nearer = nearer.join(passed_on, F.col("id") == F.col("bearer"), "left").select(
            "id", "old", F.least("near", "passed").alias("near")
        )
        named = labels.select(F.col("id").alias("named"), F.col("label").alias("far"))
        updated = nearer.join(named, nearer["near"] == named["named"]).select(
            "id", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("old")).alias("changed")
        ).checkpoint()
        labels = updated.select("id", "label")
        if updated.where("changed").isEmpty():
            return labels
