"""Near-duplicate document detection using a chosen-path similarity join on word shingles.

Identical shingle sets are deduplicated first, so any number of exact copies costs one row. Trees
over the MinHash signatures generate candidates. Full shingle sets are computed only for candidates
and used to verify every link, so no document is dropped based on estimated similarity alone.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.chosen_paths import ChosenPathForest, candidates
from tillroll.llm.components import connected_components
from tillroll.llm.confirmation import verify_candidate_links
from tillroll.llm.selection import (
    selective_join,
    semi_join_docs,
    row_key,
    anti_join_docs,
)
from tillroll.llm.shingles import SKETCH_SCHEMA, Shingler
from tillroll.llm.tasks import with_kernel_columns, sanitise_text
from tillroll.sources.scratch import materialize

_DIGEST_COLUMNS = ["sum_a", "sum_b"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked when the Jaccard similarity of their ``words``-word shingle sets reaches
    ``similarity``. ``recall`` is the probability of finding a pair at that threshold; it is higher
    for more similar pairs. The other settings only affect performance: ``leaf_size`` and
    ``block_shingles`` limit the comparisons per task, and more ``levels`` separate texts that only
    share a long template sooner.
    """

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 64
    levels: int = 3
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if self.words < 1 or not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "words must be positive, similarity in (0, 1] and recall in (0, 1)"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is kept.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. A row with
    a null id joins the component of a document with an identical shingle set, or is otherwise kept
    with a null component. Duplicate rows are each returned, and texts with the same id may share
    their links. Other columns are ignored.
    """
    return _assign_components(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    key_counts = _assign_components(docs, config).groupBy("row_key", "kept").count()
    duplicates = materialize(
        key_counts.where(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    deduplicated = semi_join_docs(docs, duplicates.where("kept")).dropDuplicates(
        ["doc_id", "text"]
    )
    return anti_join_docs(docs, duplicates).union(deduplicated)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingler = Shingler(config.words)
    doc_id = F.col("row_key.doc_id")
    texts = docs.select(row_key(), "text")
    sketches = with_kernel_columns(
        texts, sanitise_text(), shingler.sketches, SKETCH_SCHEMA
    ).drop("text")
    sketches = materialize(sketches, "sketches")
    distinct_sets = (
        sketches.where((F.col("n_shingles") > 0) & doc_id.isNotNull())
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("row_key").alias("row_key"),
            F.any_value("signature").alias("signature"),
        )
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("id", doc_id), "different-sets"
    )

    forest = ChosenPathForest(
        config.similarity, config.recall, config.leaf_size, config.levels
    )
    edges, large_buckets = candidates(distinct_sets.select("id", "signature"), forest)
    groups = connected_components(edges).withColumnRenamed("root", "group")
    groups = materialize(
        groups.join(distinct_sets.select("id", "row_key"), "id"), "candidates"
    )

    candidate_docs = selective_join(texts, groups, "row_key").dropDuplicates(
        ["row_key"]
    )
    shingle_sets = with_kernel_columns(
        candidate_docs, sanitise_text(), shingler.listed, "shingles array<long>"
    )
    shingle_sets = materialize(
        shingle_sets.select("group", "id", "shingles"), "candidate-sets"
    )
    threshold = Fraction(config.similarity).limit_denominator(1_000_000)
    links = verify_candidate_links(
        shingle_sets, large_buckets, threshold, config.block_shingles
    )

    roots = distinct_sets.join(connected_components(links), "id", "left")
    roots = materialize(
        roots.select(*_DIGEST_COLUMNS, F.coalesce("root", "id").alias("root")), "roots"
    )
    component_id = F.coalesce("root", doc_id)
    return sketches.join(roots, _DIGEST_COLUMNS, "left").select(
        "row_key",
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )
