"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    size,
    sqrt,
    when,
)

from burstwatch.functions.columns import let
from burstwatch.llm.decontamination import Decontaminator
from burstwatch.llm.documents import whole_text
from burstwatch.llm.importance_resampling import Resampler
from burstwatch.llm.jaccard_join import JaccardJoin
from burstwatch.llm.language_model import LanguageModel
from burstwatch.llm.language_profiles import LanguageProfiles
from burstwatch.llm.order_minhash import OrderMinHash
from burstwatch.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from burstwatch.llm.sentence_spans import SentenceSpanDeduplicator
from burstwatch.llm.url_templates import ALLOW, BLOCK, Rule, TemplateTree
from burstwatch.llm.warc import WarcArchive
from burstwatch.operators.hot_keys import skew_aware_join
from burstwatch.sources.folders import materialize, resolve_output_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
_FOLDS = 5
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def result_sql(job_name: str) -> str:
    """Load the equivalent DuckDB query for a job expressible in SQL. Assumes unique ids."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def approved_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents with at least one good label and no bad or toxic labels."""
    is_approved = (F.min("quality") == 1) & (count_if(col("toxic") == 1) == 0)
    return (
        labels.groupBy("doc_id")
        .agg(is_approved.alias("is_approved"))
        .where("is_approved")
    )


def packing_manifest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each piece's sequence assignment, with a CRC-32 checksum in place of its token ids.

    The default tokenizer is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    pieces = tokenize_and_split(docs, tokenizer_file)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_file)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    jaccard_join = JaccardJoin(shingle_words=3, threshold=0.9)
    return jaccard_join.components(read_table(spark, data_dir, "documents"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, whose similarity tracks edit distance."""
    docs = read_table(spark, data_dir, "documents")
    return (
        OrderMinHash()
        .fingerprint(docs, {"fingerprint": "text"})
        .select("doc_id", "fingerprint")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov model on 80% of the documents and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive.write(pages, f"{resolve_output_folder(spark, output)}/warc")
    records = materialize(
        archive.read().select(
            "page_id",
            "record_type",
            coalesce("refers_to", "record_id").alias("response_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit).drop("record_type").distinct()
    responses = responses.withColumnRenamed("page_id", "response_page")
    response_refs = records.select("page_id", "record_type", "response_id")
    return skew_aware_join(response_refs, responses, ["response_id"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_page")).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by static rules, falling back to its path template's low-quality rate."""
    pages = read_table(spark, data_dir, "pages")
    visible_text = regexp_replace(whole_text("html"), _MARKUP, " ")
    is_bad = when(col("html").isNotNull(), let(visible_text, _is_low_quality))
    tree = TemplateTree.fit(pages.select("url", is_bad.alias("is_bad")))
    return tree.judge(pages.select("page_id", "url"), URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected by importance resampling towards good, non-toxic examples."""
    docs = read_table(spark, data_dir, "documents")
    return Resampler.fit(
        docs, approved_ids(read_table(spark, data_dir, "labels"))
    ).judge(docs)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on 80% of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    prediction = LanguageProfiles.fit(docs.where(~held_out)).identify()
    classified_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    )
    return classified_docs.select("doc_id", "held_out", "nearest.*")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from all documents, keeping the first occurrence."""
    return SentenceSpanDeduplicator().find(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontaminator().report(docs, items)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


JOBS = (
    packed_pieces,
    near_duplicate_components,
    text_fingerprints,
    language_model_scores,
    archived_pages,
    url_verdicts,
    quality_verdicts,
    predicted_languages,
    texts_without_repeats,
    benchmark_overlap,
)


def _in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold. Always false for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def _is_low_quality(text: Column) -> Column:
    """Flag very short, repetitive or symbol-heavy text. A heuristic, since pages have no labels."""

    def apply_heuristics(words: Column) -> Column:
        is_repetitive = size(array_distinct(words)) < 3 * sqrt(size(words))
        is_noisy = 4 * regexp_count(text, lit("[!#$%&*|]+")) > size(words)
        return (size(words) < 20) | is_repetitive | is_noisy

    return let(regexp_extract_all(text, lit(r"\S+"), 0), apply_heuristics)
