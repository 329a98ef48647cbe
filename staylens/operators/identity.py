"""Patient ids linked through shared medical record numbers.

Every patient id is linked to the smallest patient id with the same trimmed record
number, and the connected components of these links are the clusters. A record number
shared by many patients adds one link per patient, never one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.operators.corpus import strip
from staylens.session import write_stage


def identity_edges(patients: DataFrame) -> DataFrame:
    return (
        patients.where(F.col("mrn").isNotNull())
        .select("patient_id", strip(F.col("mrn")).alias("mrn"))
        .distinct()
    )


def connected_labels(edges: DataFrame) -> DataFrame:
    """(patient_id, label): the smallest patient id of each cluster of two or more."""
    first = edges.groupBy("mrn").agg(F.min("patient_id").alias("first_id"))
    links = edges.join(first, "mrn").select("patient_id", "first_id")
    return connected_components(links, "patient_id", "first_id").select(
        F.col("node").alias("patient_id"), F.col("component").alias("label")
    )


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    edges = write_stage(identity_edges(patients), "identities")
    labels = connected_labels(edges)
    sizes = (
        edges.join(labels, "patient_id")
        .groupBy("label")
        .agg(F.count_distinct("patient_id").alias("cluster_size"), F.count_distinct("mrn").alias("mrn_count"))
    )
    return labels.join(sizes, "label").select(
        "patient_id", F.col("label").alias("cluster_id"), "cluster_size", "mrn_count"
    )
