"""Benchmark decontamination using a prefix-filtered set similarity join in native Spark expressions.

Each window of a benchmark item is a set of shingles at fixed offsets. A document span can reach the
containment threshold only if it has one of the window's rarest shingles (its prefix), so only
prefixes are joined with the corpus. Each match gives a candidate start position. Candidates that
fit within the document are then verified against the window's words.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from burstwatch.functions.addresses import lower_ascii
from burstwatch.functions.columns import let, coalesce_zero, expand_struct
from burstwatch.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    whole_text,
    join_findings,
)
from burstwatch.sources.folders import ScratchSpace, materialize

# Matches runs of ASCII letters, digits and non-ASCII characters in lowercased text.
_LOWERCASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Matching ignores ASCII case, punctuation and whitespace. Null text has no words, and an item
    without words produces no windows. Items with the same ID are treated as one. An item with a
    null ID still produces hits, but is omitted from ``item_ids``.

    Attributes:
        window_words: Number of words per window. A shorter item forms a single window.
        containment: Minimum fraction of a window's shingles that must match at their offsets.
            A value of 1 requires an exact word-for-word match.
        min_hit_share: Minimum fraction (inclusive) of a document's words that hits must cover for
            it to be flagged as contaminated.
        max_broadcast_bytes: Broadcast threshold for tables derived from the benchmark. Larger
            tables use a shuffle join, with the same result.
    """

    window_words: int = 13
    containment: float = 1.0
    min_hit_share: float = 0.05
    max_broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "a window needs a word, and containment must lie in (0, 1]"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a contamination report with one row per input row.

        Columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``hits`` and ``contaminated``.
        ``hits`` lists each matched window's ``start`` and ``length`` in words, and its ``item_id``.
        ``n_hit`` counts the words covered by any hit, and ``item_ids`` are sorted as strings.
        """
        hits_df = self._check(docs.select("doc_id", "text"), benchmark)
        item_ids = array_sort(array_distinct(array_compact("hits.item_id")))
        n_words = _count_words().alias("n_words")
        report_df = hits_df.select(
            "row.doc_id", n_words, "n_hit", item_ids.alias("item_ids"), "hits"
        )
        return report_df.withColumn(
            "contaminated", self._is_contaminated(col("n_words"))
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all input columns."""
        hits_df = self._check(docs, benchmark)
        return hits_df.where(~self._is_contaminated(_count_words())).select("row.*")

    def _is_contaminated(self, n_words: Column) -> Column:
        return (col("n_hit") > 0) & (
            col("n_hit") >= n_words * _decimal_literal(self.min_hit_share)
        )

    def _check(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each input ``row`` with its verified ``hits`` and ``n_hit``."""

        def verify_candidates(words: Column) -> Column:
            verified = F.filter(
                "candidates", lambda window: self._is_contained(window, words)
            )
            return transform(verified, lambda window: window.dropFields("words"))

        def summarize_hits(hits: Column) -> Column:
            spans = transform(
                hits, lambda hit: sequence(hit.start + 1, hit.start + hit.length)
            )
            n_hit = size(array_distinct(flatten(spans))).cast("long")
            return struct(hits.alias("hits"), n_hit.alias("n_hit"))

        joined_df = join_findings(docs, self._candidates(docs, benchmark))
        hits = when(
            col("candidates").isNotNull(), let(_tokenize("row.text"), verify_candidates)
        )
        return joined_df.select(
            "row", expand_struct(let(coalesce(hits, array()), summarize_hits))
        )

    def _candidates(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the candidate windows and start positions for each document key that has any."""
        with ScratchSpace() as scratch:
            window_shingles = scratch.store(self._window_sets(benchmark))
            row_bytes = (
                octet_length(concat_ws(" ", "item_id", "words")) + _BYTES_PER_ROW
            )
            widths, size_bytes = window_shingles.agg(
                collect_set("width"), coalesce_zero(F.sum(row_bytes))
            ).first()

            def maybe_broadcast(df: DataFrame) -> DataFrame:
                """Broadcast ``df`` if small enough, using ``window_shingles`` as its size bound."""
                return broadcast(df) if size_bytes <= self.max_broadcast_bytes else df

            benchmark_shingles = maybe_broadcast(
                scratch.store(window_shingles.select("shingle").distinct())
            )
            doc_shingles = _document_shingles(docs, sorted(widths) or [1])
            matches = scratch.store(
                doc_shingles.join(benchmark_shingles, "shingle", "semi")
            )
            prefixes = maybe_broadcast(
                scratch.store(self._prefixes(window_shingles, matches))
            )
            start = col("position") - col("offset")
            in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
            window = struct(start.alias("start"), "length", "item_id", "words")
            return materialize(
                matches.join(prefixes, "shingle")
                .where(in_bounds)
                .groupBy(*DOCUMENT_KEY)
                .agg(sort_array(collect_set(window)).alias("candidates"))
            )

    def _window_sets(self, benchmark: DataFrame) -> DataFrame:
        """Explode each item's distinct windows into one row per ``shingle`` and ``offset``."""

        def build_windows(words: Column) -> Column:
            last_start = greatest(size(words) - self.window_words + 1, lit(1))
            starts = sequence(lit(1), last_start)
            return transform(
                starts, lambda start: F.slice(words, start, self.window_words)
            )

        item_id = col("item_id").cast("string")
        return (
            benchmark.select(
                item_id, explode(let(_tokenize("text"), build_windows)).alias("words")
            )
            .distinct()
            .withColumn("length", size("words"))
            .where(col("length") > 0)
            .withColumn("width", least("length", lit(_SHINGLE_WORDS)))
            .withColumn("offset", explode(sequence(lit(0), expr("length - width"))))
            .withColumn(
                "shingle", xxhash64(F.slice("words", col("offset") + 1, "width"))
            )
        )

    def _prefixes(self, window_shingles: DataFrame, matches: DataFrame) -> DataFrame:
        """Select each window's k + 1 rarest shingles in the corpus, given k allowed mismatches."""
        frequencies = matches.groupBy("shingle").agg(count("*").alias("frequency"))
        by_frequency = Window.partitionBy("item_id", "words").orderBy(
            coalesce_zero("frequency"), "offset"
        )
        return (
            window_shingles.join(frequencies, "shingle", "left")
            .withColumn("rank", row_number().over(by_frequency))
            .where(col("rank") <= self._may_miss(expr("length - width + 1")) + 1)
            .where(col("frequency").isNotNull())
            .select("shingle", "offset", "length", "item_id", "words")
        )

    def _is_contained(self, window: Column, words: Column) -> Column:
        width = least(window.length, lit(_SHINGLE_WORDS))
        n_shingles = window.length - width + 1

        def is_mismatch(pos: Column) -> Column:
            return F.slice(words, window.start + pos, width) != F.slice(
                window.words, pos, width
            )

        return size(
            F.filter(sequence(lit(1), n_shingles), is_mismatch)
        ) <= self._may_miss(n_shingles)

    def _may_miss(self, n_shingles: Column) -> Column:
        return n_shingles - ceil(n_shingles * _decimal_literal(self.containment))


def _decimal_literal(value: float) -> Column:
    return lit(Decimal(str(value)))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(whole_text(text_col)), lit(_LOWERCASE_WORD_PATTERN), 0
    )


def _count_words() -> Column:
    return regexp_count(whole_text("row.text"), lit(_MIXED_CASE_WORD_PATTERN)).cast(
        "long"
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the ``shingle`` hash for each width and ``position``, along with the document key.

    Passing words as separate arguments gives the same hash as their array, and supports codegen.
    """
    words = [get("words", col("position") + offset) for offset in range(max(widths))]
    hashes = array(*(xxhash64(*words[:width]) for width in widths))
    return (
        docs.select(*document_key(), _tokenize("text").alias("words"))
        # With a plain posexplode, Spark would infer a filter that tokenizes each text again.
        .select("*", posexplode_outer("words").alias("position", "word")).select(
            *DOCUMENT_KEY,
            size("words").alias("n_words"),
            "position",
            explode(hashes).alias("shingle"),
        )
    )
