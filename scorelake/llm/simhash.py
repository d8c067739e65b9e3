"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorelake.llm.batches import map_texts
from scorelake.llm.popcount_join import link_fingerprints
from scorelake.operators.components import connected_components
from scorelake.operators.frames import broadcast_if_small
from scorelake.operators.scratch import ScratchDir, materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
# A hash table of one million integer pairs takes a few tens of megabytes.
_MAX_BROADCAST_IDS = 1_000_000


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Shingles are ``shingle`` consecutive words with ASCII letters lowercased, and are not
    deduplicated. A shorter text is a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(partial(_compute_fingerprints, shingle=shingle), "bigint", text)


def group_near_duplicates(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, including duplicates.

    Documents are linked when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Rows with
    a null id are linked as usual but never supply the component id. Identical fingerprints are
    deduplicated before linking.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        doc_fingerprints = scratch.keep(
            docs.select("doc_id", simhash("text", shingle).alias("fingerprint"))
        )
        vertices = scratch.keep(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        edges = scratch.keep(
            link_fingerprints(vertices, scratch, max_distance=max_distance)
        )
        components = connected_components(edges, scratch).toDF(
            "fingerprint", "component"
        )

        members = scratch.keep(vertices.join(components, "fingerprint"))
        canonical_ids = scratch.keep(
            members.groupBy("component").agg(F.min("first").alias("name"))
        )
        groups = scratch.keep(
            vertices.join(
                members.drop("first").join(canonical_ids, "component"),
                "fingerprint",
                "left",
            ).selectExpr("fingerprint", "coalesce(name, first) AS component_id")
        )
        # Both sides are materialized, so Spark can split partitions skewed by heavy duplication.
        grouped = doc_fingerprints.join(groups, "fingerprint")
        return materialize(grouped.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified, so
    all are kept. The texts are shuffled only if there are too many dropped ids to broadcast.
    """
    dedup_flags = (
        group_near_duplicates(docs, **options)
        .groupBy("doc_id")
        .agg(
            F.expr("any(doc_id = component_id) AS stays"),
            F.expr("count(*) > 1 AS repeated"),
        )
    )
    duplicate_ids = materialize(dedup_flags.filter("NOT stays OR repeated"))

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), _MAX_BROADCAST_IDS)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    deduplicated = join_on_doc_id(
        duplicate_ids.filter("stays"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_doc_id(duplicate_ids, "left_anti").union(deduplicated)


def _compute_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    fingerprints = np.zeros((len(texts), 64), bool)
    for text, fingerprint in zip(texts, fingerprints):
        words = text.lower().split()
        shingles = zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(batch)
        fingerprint[:] = 2 * bit_counts > num_shingles
    return np.packbits(fingerprints, bitorder="little").view("<i8")
