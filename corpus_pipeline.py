"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the previous stage's output, and
``sf_dir`` is the data directory containing the ``labels`` and ``benchmark`` tables. Every stage
except the last preserves its input columns, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from burstwatch.llm.decontamination import Decontaminator
from burstwatch.llm.importance_resampling import Resampler
from burstwatch.llm.jaccard_join import JaccardJoin
from burstwatch.llm.queries import approved_ids, packing_manifest, read_table
from burstwatch.llm.sentence_spans import SentenceSpanDeduplicator
from burstwatch.sources.folders import ScratchSpace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled good and harmless, dropping null or blank texts.

    Duplicate rows are kept or dropped together. If there are no such labels, all documents with
    text are kept.
    """
    return Resampler.fit(
        docs, approved_ids(read_table(spark, sf_dir, "labels"))
    ).select(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate
    rows are kept once. Texts with no words never match and are kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage and recompute ``n_chars``.

    Documents that lose all of their text are dropped. Null and empty texts are left unchanged.
    """
    deduplicated = SentenceSpanDeduplicator().remove(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words are at least 5% benchmark text. Those with no words are kept."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return a manifest of each chunk's position."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        previous_outputs = []
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)
