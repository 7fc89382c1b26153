"""Detect benchmark contamination in documents using only built-in functions.

1. Select each item's highest-weight shingles as anchors, taking enough that the rest cannot reach
   the similarity threshold. A document with no anchors is therefore clean.
2. For the remaining documents, compute a SimHash over sliding windows of roughly each item's size.
3. Probe a broadcast index of fingerprint blocks for all item windows within a Hamming radius.
4. Treat each fingerprint or anchor match as a candidate position for the item, and verify it with
   the exact weighted-shingle similarity.

Item lengths are rounded down to a small set of window sizes. Edits can push every window of a copy
outside the radius. Its anchors still locate the whole copy, provided the edits shift its words by
at most a fifth of its length. Document shingles and windows are never shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfold.llm import simhash
from claimfold.llm.documents import (
    DOC_KEY,
    ROW_TEXT,
    pack_rows,
    evaluate_once,
    text_or_empty,
    unpack_with_results,
)
from claimfold.storage import materialize

ITEM_ID = "item_id"

# Maps each window size to the minimum item length, in words, that it applies to.
_WINDOWS = {1: 2, 3: 5, 7: 9, 11: 14, 17: 21, 25: 30, 39: 47, 63: 75}
_SHORT_WORD_BYTES = 3
_SIMILARITY_DECIMALS = 9


@dataclass(frozen=True)
class ContaminationSettings:
    """Matching thresholds and index limits for contamination detection.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items are skipped because they cannot
            be distinguished from ordinary text.
        min_similarity: Minimum fraction of an item's shingle weight that a passage must contain.
            Weights are inverse item frequencies, so shared instructions contribute little.
        radius: Maximum Hamming distance between the fingerprints of matching windows.
        max_index_rows: Maximum number of index entries per broadcast. A larger benchmark is
            searched in blocks, with one scan of the documents per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 7
    max_index_rows: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"These settings are out of range: {self}")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their maximum ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and spacing. A clean document has no ids and similarity 0.
    Items are deduplicated, items without text are ignored, and items without an id are reported
    as null.
    """
    packed_docs = pack_rows(docs)
    texts = packed_docs.select(*DOC_KEY, text_or_empty(ROW_TEXT).alias("text"))
    items = (
        benchmark.select(ITEM_ID, _extract_words(text_or_empty()).alias("words"))
        .filter(F.size("words") >= settings.shingle_words)
        .distinct()
        .withColumn("item", F.xxhash64(ITEM_ID, "words"))
    )
    items = materialize(items)
    anchor_positions = materialize(_find_anchor_positions(texts, items, settings))
    candidate_docs = materialize(texts.join(anchor_positions, DOC_KEY, "left_semi"))
    candidate_positions = anchor_positions.union(
        find_candidate_positions(candidate_docs, items, settings)
    )
    positions = materialize(
        _collect_positions(
            [candidate_positions.select(*DOC_KEY, F.explode("places").alias("place"))]
        )
    )
    matches = (
        _compute_similarities(candidate_docs, items, positions, settings.shingle_words)
        .filter(F.col("similarity") >= settings.min_similarity)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct(ITEM_ID)))[ITEM_ID].alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    results = F.struct(
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )
    return unpack_with_results(
        packed_docs.join(materialize(matches), DOC_KEY, "left"), results
    )


def find_candidate_positions(
    texts: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return candidate item offsets per document, as ``(item, n_words, first)`` in ``places``."""
    flip_masks = simhash.block_flip_masks(settings.radius)
    windows_per_block = max(
        1, settings.max_index_rows // (simhash.N_BLOCKS * len(flip_masks))
    )
    item_windows = materialize(_fingerprint_item_windows(items))
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    blocks = _blocks(item_windows, sum(counts_by_size.values()), windows_per_block)

    keys = F.explode(simhash.block_keys(F.col("fingerprint"), F.col("size"))).alias(
        "key"
    )
    probes = _fingerprint_document_windows(texts, sorted(counts_by_size)).select(
        *DOC_KEY, "start", "fingerprint", keys
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("entry.fingerprint")))

    def probe_block(block: DataFrame) -> DataFrame:
        entry = F.struct("item", "n_words", "start", "fingerprint").alias("entry")
        index = (
            block.select(entry, keys)
            .select("*", F.explode(F.lit(flip_masks)).alias("flips"))
            .select("entry", F.col("key").bitwiseXOR(F.col("flips")).alias("key"))
        )
        return _hits_to_positions(
            probes.join(F.broadcast(index), "key").filter(distance <= settings.radius)
        )

    return _collect_positions([probe_block(block) for block in blocks])


def _find_anchor_positions(
    texts: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return each document's candidate item positions (``places``) from anchor shingle matches."""
    anchors = materialize(_select_anchors(items, settings))
    keys = evaluate_once(
        _extract_words(F.col("text")),
        lambda words: _shingle_keys(words, settings.shingle_words),
    )
    probes = texts.select(*DOC_KEY, F.posexplode(keys).alias("start", "key"))
    entry = F.struct("item", "n_words", "start").alias("entry")
    blocks = _blocks(anchors, anchors.count(), max(1, settings.max_index_rows))
    indexes = (F.broadcast(block.select(entry, "key")) for block in blocks)
    return _collect_positions(
        [_hits_to_positions(probes.join(index, "key")) for index in indexes]
    )


def _select_anchors(items: DataFrame, settings: ContaminationSettings) -> DataFrame:
    """Return the ``key`` and ``start`` of each item's anchors. Any match contains at least one."""
    shingle_words = settings.shingle_words
    item_window = Window.partitionBy("item")
    weight_sum = F.sum("weight")
    running_share = weight_sum.over(
        item_window.orderBy("weight", "shingle")
    ) / weight_sum.over(item_window)
    anchor_keys = (
        _weighted_shingles(items, shingle_words)
        .select("item", F.inline("shingles"))
        .withColumn("running_share", running_share)
        .filter(
            F.col("running_share")
            >= settings.min_similarity - 10**-_SIMILARITY_DECIMALS
        )
        .select(
            "item",
            _shingle_keys(F.split("shingle", " "), shingle_words)[0].alias("key"),
        )
    )
    keys = F.posexplode(_shingle_keys(F.col("words"), shingle_words)).alias(
        "start", "key"
    )
    shingles = items.select("item", F.size("words").alias("n_words"), keys)
    return shingles.join(anchor_keys, ["item", "key"], "left_semi")


def _hits_to_positions(hits: DataFrame) -> DataFrame:
    item_start = (F.col("start") - F.col("entry.start")).alias("first")
    return hits.select(
        *DOC_KEY, F.struct("entry.item", "entry.n_words", item_start).alias("place")
    )


def _collect_positions(position_dfs: list[DataFrame]) -> DataFrame:
    positions = reduce(DataFrame.union, position_dfs)
    return positions.groupBy(*DOC_KEY).agg(F.collect_set("place").alias("places"))


def _blocks(windows: DataFrame, n_windows: int, limit: int) -> list[DataFrame]:
    """Hash-partition item windows into blocks, adding blocks until none exceeds ``limit`` rows."""
    n_blocks = max(1, -(-n_windows // limit))
    while True:
        block_id = F.pmod(F.xxhash64("item", "start"), F.lit(n_blocks))
        if (
            n_blocks == 1
            or windows.groupBy(block_id).count().filter(f"count > {limit}").isEmpty()
        ):
            return [windows.filter(block_id == i) for i in range(n_blocks)]
        n_blocks += 1 + n_blocks // 4


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint every window of each item, using the largest applicable window size."""
    n_words = F.size("words")
    window_size = F.greatest(
        *(F.when(n_words >= min_words, size) for size, min_words in _WINDOWS.items())
    )
    windows = items.select(
        "item",
        n_words.alias("n_words"),
        window_size.alias("size"),
        _features(F.col("words")),
    ).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("features") - F.col("size")))
    )
    return simhash.with_fingerprint(windows, ["item", "n_words", "size", "start"])


def _fingerprint_document_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    valid_sizes = F.filter(
        F.lit(sizes).cast("array<int>"), lambda size: size <= F.size("features")
    )
    starts = F.sequence(F.lit(0), F.size("features") - F.col("size"))
    windows = (
        texts.select(*DOC_KEY, _features(_extract_words(F.col("text"))))
        .select("*", F.explode(valid_sizes).alias("size"))
        .withColumn("start", F.explode(starts))
    )
    return simhash.with_fingerprint(windows, [*DOC_KEY, "size", "start"])


def _compute_similarities(
    texts: DataFrame, items: DataFrame, positions: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the fraction of the item's shingle weight found at each candidate position.

    The passage is extended by a fifth of the item's length on each side to allow for insertions.
    """
    margin = F.ceil(F.col("n_words") / 5).cast("int")
    start = F.greatest(F.col("first") - margin, F.lit(0))
    passage = F.slice(
        "words", start + 1, F.col("first") + F.col("n_words") + margin - start
    )
    passages = (
        texts.join(positions, DOC_KEY)
        .select(*DOC_KEY, _extract_words(F.col("text")).alias("words"), "places")
        .select(*DOC_KEY, "words", F.inline("places"))
        .select(*DOC_KEY, "item", passage.alias("passage"))
    )
    # Salt the join key to avoid skew when an item appears in many documents.
    n_salts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.hash(*DOC_KEY), F.lit(n_salts)).alias("salt")
    salted_keys = positions.select(
        F.explode("places.item").alias("item"), salt
    ).distinct()
    salted_items = salted_keys.join(_weighted_shingles(items, shingle_words), "item")

    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles["weight"], F.lit(0.0), lambda total, weight: total + weight
        )

    def compute_similarity(passage_shingles: Column) -> Column:
        shared = F.filter(
            "shingles", lambda x: F.array_contains(passage_shingles, x["shingle"])
        )
        return F.round(
            sum_weights(shared) / sum_weights(F.col("shingles")), _SIMILARITY_DECIMALS
        )

    pairs = passages.select("*", salt).join(salted_items, ["item", "salt"])
    similarity = evaluate_once(
        _distinct_shingles(F.col("passage"), shingle_words), compute_similarity
    )
    return pairs.select(*DOC_KEY, ITEM_ID, similarity.alias("similarity"))


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles, weighted by 1 / the number of items containing them."""
    shingles = items.select(
        "item",
        ITEM_ID,
        F.explode(_distinct_shingles(F.col("words"), shingle_words)).alias("shingle"),
    )
    weight = 1 / F.count("*").over(Window.partitionBy("shingle"))
    weighted = shingles.withColumn("weight", weight).groupBy("item", ITEM_ID)
    return weighted.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("shingles")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _features(words: Column) -> Column:
    """Hash each word except the last. Short words are common, so hash them with the next word."""

    def hash_word(word: Column, next_word: Column) -> Column:
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= _SHORT_WORD_BYTES, next_word)
        )

    def hash_words(words: Column) -> Column:
        n_features = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, n_features), F.slice(words, 2, n_features), hash_word
        )

    return evaluate_once(words, hash_words).alias("features")


def _distinct_shingles(words: Column, shingle_words: int) -> Column:
    starts = F.slice(words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda _, i: F.concat_ws(
            " ", *(F.get(words, i + offset) for offset in range(shingle_words))
        ),
    )
    return F.array_distinct(shingles)


def _shingle_keys(words: Column, shingle_words: int) -> Column:
    """Hash the shingle that starts at each word."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda _, i: F.xxhash64(
            *(F.get(words, i + offset) for offset in range(shingle_words))
        ),
    )
