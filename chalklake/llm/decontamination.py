"""Benchmark decontamination using a set similarity join with prefix filtering (Xiao et al., WWW 2008).

Each benchmark passage is treated as a set of word shingles. It matches a document window of the same word
count if the window contains a given fraction of those shingles. A matching window must contain one of the
passage's prefix tokens: its k + 1 rarest shingles, where k is the number allowed to be missing. Only prefix
tokens generate candidates, so a common phrase never pairs every passage with every document.

Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. Null text has no words.
Documents are keyed by id and text hash, so rows with null or duplicate ids are each evaluated on their
own text. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chalklake.execution import prevent_inlining, materialize
from chalklake.llm.expressions import ascii_lower
from chalklake.llm.grouping import (
    broadcast_if_small,
    join_salted,
    broadcast_or_salted_join,
    with_unique_ids,
)
from chalklake.llm.sieve import Sieve
from chalklake.llm.words import (
    chunk_ranges,
    iter_chunks,
    split_words,
    window_hashes,
    window_starts,
    word_lists,
)
from chalklake.operators.joins import join_null_safe

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def benchmark_passages(
    benchmark: DataFrame, window_words: int | None = None
) -> DataFrame:
    """Return distinct (`item_id`, `passage`) pairs from whole items or sliding windows of `window_words` words.

    An item shorter than the window yields one passage, and an item without words yields none.
    """
    items_df = benchmark.select(
        "item_id", prevent_inlining(_words(col("text"))).alias("words")
    ).filter(size("words") > 0)
    length = least(size("words"), lit(window_words).cast("int"))
    windows_df = items_df.withColumn(
        "start", explode(sequence(lit(1), size("words") - length + 1))
    )
    passage = array_join(F.slice("words", col("start"), length), " ")
    return materialize(
        windows_df.select("item_id", passage.alias("passage")).distinct()
    )


def find_passages(
    docs: DataFrame, passages: DataFrame, percent: int = 100, shingle_words: int = 5
) -> DataFrame:
    """Find all document windows that contain at least `percent` percent of a passage's distinct shingles.

    Returns `doc_id`, `text_hash`, `passage`, the window's `start` and `length` in words, a `containment` score
    from 0 to 1, and a `verbatim` flag for exact matches. A document shorter than the passage is treated
    as one window, and a passage shorter than a shingle as one shingle.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    probes_df = with_unique_ids(_passage_probes(passages, percent, shingle_words))
    widths = [row.width for row in probes_df.select("width").distinct().collect()]
    tokens_df = _hashed_shingles(
        probes_df.select("serial", "needed", col("passage").alias("text")), widths
    )
    tokens_df = tokens_df.filter(
        col("width") == least("n_words", lit(shingle_words))
    ).drop("position")
    tokens_df = materialize(tokens_df.withColumnRenamed("n_words", "length").distinct())

    texts_df = _select_with_text_hash(docs)
    # The prefilter drops nearly all non-benchmark shingles before the join, regardless of benchmark size.
    # Broadcast a plain tuple: broadcasts pickle classes by reference, and executors may not have the module installed.
    prefilter = docs.sparkSession.sparkContext.broadcast(
        tuple(Sieve.of(tokens_df.select("shingle")))
    )
    prefiltered_df = materialize(
        _hashed_shingles(texts_df, widths, prefilter).drop("width")
    )
    occurrences_df = materialize(
        broadcast_or_salted_join(
            prefiltered_df, tokens_df, ["shingle"], _DOCUMENT_KEY, "semi"
        ).distinct()
    )

    max_passage_words = probes_df.agg(F.max("length")).first()[0] or 0
    candidates_df = materialize(
        _candidate_windows(
            occurrences_df, _prefix_tokens(tokens_df, occurrences_df), max_passage_words
        )
    )
    return materialize(_verify_candidates(candidates_df, probes_df, texts_df))


def contamination_report(
    docs: DataFrame, passages: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by matches), sorted `item_ids` and `contaminated` per row.

    Items with a null id count toward `n_hit` but are omitted from `item_ids`.
    """
    end = col("start") + col("length")
    preceding_matches = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        end - greatest("start", F.max(end).over(preceding_matches)), lit(0)
    )
    hits_df = (
        join_salted(matches, passages, ["passage"], _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, "item_id", newly_covered_words.alias("n_hit"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts_df = _select_with_text_hash(docs).select(
        *_DOCUMENT_KEY, _word_count(col("text")).alias("n_words")
    )
    return join_null_safe(
        word_counts_df, materialize(hits_df), _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        zeroifnull("n_words").alias("n_words"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` that do not appear in `matches`, preserving all columns."""
    contaminated_df = broadcast_if_small(
        materialize(matches.select(*_DOCUMENT_KEY).distinct())
    )
    keyed_df = _select_with_text_hash(docs, struct("*").alias("row")).drop("text")
    return join_null_safe(keyed_df, contaminated_df, _DOCUMENT_KEY, "anti").select(
        "row.*"
    )


def _select_with_text_hash(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", *extra_cols
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def _word_count(text: Column) -> Column:
    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        word_chunks = (
            word_lists(texts[row_range], lower=False, at_punctuation=True)
            for row_range in chunk_ranges(texts)
        )
        return pa.concat_arrays(
            [words.value_lengths().cast(pa.int64()) for words in word_chunks]
        )

    return count_words(text)


def _shingles(words_col: str) -> Column:
    starts = sequence(lit(1), size(words_col) - col("width") + 1)
    return array_distinct(
        transform(
            starts,
            lambda start: array_join(F.slice(words_col, start, col("width")), " "),
        )
    )


def _passage_probes(passages: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Return distinct passages with `length`, shingle `width`, shingle set `size` and minimum overlap (`needed`)."""
    return (
        passages.select("passage")
        .distinct()
        .withColumn("words", prevent_inlining(split("passage", " ")))
        .withColumn("width", least(size("words"), lit(shingle_words)))
        .select(
            "passage",
            size("words").alias("length"),
            "width",
            size(_shingles("words")).alias("size"),
        )
        .withColumn("needed", ceil(col("size").cast("long") * percent / 100))
    )


def _hashed_shingles(
    texts: DataFrame, widths: Sequence[int], prefilter: Broadcast | None = None
) -> DataFrame:
    """Explode `text` into one hashed `shingle` per `width` and `position`, replacing `text` with `n_words`."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = split_words(batch["text"], at_punctuation=True)
            hashes = words.hashes()
            row_indices = words.owners()
            batch_with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts(), pa.int32())
            )
            for width in widths:
                starts = window_starts(words, width)
                shingles = window_hashes(hashes, width)
                starts = (
                    starts[Sieve(*prefilter.value).passing(shingles[starts])]
                    if prefilter
                    else starts
                )
                yield (
                    batch_with_counts.take(row_indices[starts])
                    .append_column(
                        "width", pa.repeat(pa.scalar(width, pa.int32()), len(starts))
                    )
                    .append_column(
                        "position",
                        pa.array(
                            starts - words.bounds[row_indices[starts]], pa.int32()
                        ),
                    )
                    .append_column("shingle", pa.array(shingles[starts].view("int64")))
                )

    schema = f"{texts.drop('text').schema.toDDL()}, n_words int, width int, position int, shingle long"
    return texts.mapInArrow(hash_texts, schema)


def _prefix_tokens(tokens: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each passage's rarest shingles by corpus frequency. Any matching window contains at least one."""
    frequencies_df = tokens.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    by_passage = Window.partitionBy("serial")
    rarity_rank = row_number().over(
        by_passage.orderBy(asc_nulls_first("count"), "shingle")
    )
    in_prefix = rarity_rank <= count("*").over(by_passage) - col("needed") + 1
    return materialize(
        frequencies_df.withColumn("in_prefix", in_prefix)
        .filter("in_prefix")
        .select(*tokens.columns)
    )


def _candidate_windows(
    occurrences: DataFrame, prefix_tokens: DataFrame, max_passage_words: int
) -> DataFrame:
    """Return the windows around prefix tokens that pass the length and positional filters.

    The length filter requires the document to have at least `needed` shingles. The positional filter requires
    the window to lie within the document and span at least that many occurrences of benchmark shingles.
    """
    position = col("position")
    width = col("width")
    min_overlap = col("needed")
    nearby_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("position")
        .rangeBetween(-max_passage_words, max_passage_words)
    )
    length = least("length", "n_words")
    starts = sequence(
        greatest(position + width - length, lit(0)),
        least(position, col("n_words") - length),
    )

    def passes_positional_filter(start: Column) -> Column:
        return (
            size(
                F.filter(
                    "nearby", lambda pos: pos.between(start, start + length - width)
                )
            )
            >= min_overlap
        )

    with_nearby_df = occurrences.withColumn(
        "nearby", collect_list("position").over(nearby_window)
    )
    return (
        broadcast_or_salted_join(
            with_nearby_df, prefix_tokens, ["shingle"], _DOCUMENT_KEY
        )
        .filter(col("n_words") - width + 1 >= min_overlap)
        .select(
            *_DOCUMENT_KEY,
            "serial",
            explode(F.filter(starts, passes_positional_filter)).alias("start"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, probes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Keep the candidate windows that meet the minimum shingle overlap, comparing words rather than hashes."""
    windows = join_salted(candidates, probes, ["serial"], _DOCUMENT_KEY).groupBy(
        *_DOCUMENT_KEY
    )
    windows = windows.agg(
        collect_set(struct("start", "passage", "width", "size", "needed")).alias(
            "windows"
        )
    )
    candidate_docs_df = join_null_safe(
        texts,
        broadcast_if_small(candidates.select(*_DOCUMENT_KEY).distinct()),
        _DOCUMENT_KEY,
        "semi",
    )
    is_verbatim = col("window") == col("words")
    overlap = size(array_intersect(_shingles("window"), _shingles("words")))
    return (
        join_null_safe(candidate_docs_df.distinct(), windows, _DOCUMENT_KEY)
        .withColumn("text_words", prevent_inlining(_words(col("text"))))
        .select(*_DOCUMENT_KEY, "text_words", inline("windows"))
        .withColumn("words", prevent_inlining(split("passage", " ")))
        .withColumn(
            "window",
            prevent_inlining(F.slice("text_words", col("start") + 1, size("words"))),
        )
        .withColumn(
            "held", prevent_inlining(when(is_verbatim, col("size")).otherwise(overlap))
        )
        .filter(col("held") >= col("needed"))
        .select(
            *_DOCUMENT_KEY,
            "passage",
            "start",
            size("window").alias("length"),
            (col("held") / col("size")).alias("containment"),
            is_verbatim.alias("verbatim"),
        )
    )
