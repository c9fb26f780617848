"""Find benchmark items inside documents by weighted shingles. Uses only built-in functions.

1. An item's rarest shingles are its anchors: so many that the others together weigh too little for
   a match. Every match therefore holds an anchor, however the copy was edited.
2. The shingle at every word of every document is looked up among the anchors.
3. Every stretch around a hit is compared with the whole item by exact weighted shingles.

Only the words around hits are shuffled; texts never leave the task that read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    log1p,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from foldwise.frames import union_all
from foldwise.llm.documents import (
    KEY_COLUMNS,
    bind_once,
    select_with_key,
    nest_rows_with_key,
    text_or_empty,
    window_hashes,
    window_starts,
)
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import row_position, running_sum, scan_groups
from foldwise.workspace import materialize

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# Naming a-z first spares the commonest letters the test against those ranges.
_WORD_PATTERN = (
    r"[a-z[\p{L}\p{M}\p{N}&&[^" + _UNSPACED_SCRIPT_RANGES + r"]]]+|[\p{L}\p{M}\p{N}]"
)


@dataclass(frozen=True)
class MatchRule:
    """When a stretch of a document counts as a copy of a benchmark item.

    Attributes:
        shingle_words: Words per shingle. An item with fewer is one shingle, matched whole.
        min_similarity: The share of the item's shingle weight that the stretch must hold. A
            shingle weighs its count in the item times its rarity among all items, so phrases
            from a question template count for little. A stretch may start at any word, and is as
            long as the item with a tenth more on both sides for insertions.
        passage_shingles: A longer item, such as a book, is cut into even passages of at most this
            many shingles. Each is searched like an item, and a copy of any of them counts. All of
            the item's shingles lie in some passage, so none goes unsearched.
        max_index_rows: The bound on a broadcast, exceeded by at most one passage. A benchmark with
            a larger index is searched share by share, with the same result.
        min_short_bytes: An item of fewer than ``shingle_words`` words matches only if they have
            this many UTF-8 bytes, so that an answer like "Yes" flags nothing. 0 searches them all.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    passage_shingles: int = 1_000
    max_index_rows: int = 2_000_000
    min_short_bytes: int = 10


DEFAULT_RULE = MatchRule()


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """One row per document and ``(item_id, text)`` item that it contains.

    Returns ``KEY``, ``doc_id``, ``item_id``, ``similarity`` and ``first_word``, where the best
    match's first shared shingle starts, from 1. Words are runs of letters and digits in lower
    case, so changes of case, punctuation and spacing hide nothing. In scripts without spaces, each
    character is a word.

    Null and empty texts match nothing on either side, and texts of any length are searched whole.
    Null ids are ids like any other. Repeated documents and repeated items count once.
    """
    items = _prepare_items(benchmark, rule)
    weights = materialize(_compute_shingle_weights(items, rule))
    shares = items.groupBy("share").agg(collect_set("width")).collect() or [(0, [1])]
    words = select_with_key(docs, "doc_id", _hash_words().alias("words"))

    def search(share: int, widths: list[int]) -> DataFrame:
        index = weights.filter(col("share") == share)
        return _verify_candidates(
            _find_candidate_regions(words, sorted(widths), index), index, rule
        )

    best_first = struct(-col("similarity"), "first_word")
    return (
        union_all(search(share, widths) for share, widths in shares)
        .groupBy(*KEY_COLUMNS, "doc_id", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by("first_word", best_first).alias("first_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Per input row: ``doc_id``, ``contaminated``, the best ``similarity`` and the ``items``."""
    found = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("similarity").alias("best"), collect_set("item_id").alias("items"))
    )
    return (
        LookupTable(found, KEY_COLUMNS)
        .join_to(select_with_key(docs, "doc_id"), "left", spread_by=KEY_COLUMNS)
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("best", lit(0.0)).alias("similarity"),
            coalesce(sort_array("items"), array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """The input rows, with all their columns, that contain no benchmark item."""
    found = LookupTable(
        find_benchmark_matches(docs, benchmark, rule).select(KEY_COLUMNS), KEY_COLUMNS
    )
    return found.join_to(
        nest_rows_with_key(docs), "left_anti", spread_by=KEY_COLUMNS
    ).select("row.*")


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)


def _hash_words() -> Column:
    return transform(_extract_words(), lambda word: xxhash64(lower(word)))


def _split_passages(words: Column, rule: MatchRule) -> Column:
    """An item's passages. They overlap just enough that every shingle lies in exactly one."""
    overlap = rule.shingle_words - 1
    n_shingles = size(words) - overlap
    n_passages = greatest(ceil(n_shingles / rule.passage_shingles), lit(1))

    def passage(number: Column) -> Column:
        first, end = (
            (edge * n_shingles / n_passages).cast("int")
            for edge in (number, number + 1)
        )
        return F.slice(words, first + 1, end - first + overlap)

    return transform(sequence(lit(0), n_passages - 1), passage)


def _prepare_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Number the passages and deal them into shares of bounded index size.

    ``width`` is the number of words in a shingle, and ``span`` that of shingles in a stretch.
    """
    passages = bind_once(_hash_words(), lambda words: _split_passages(words, rule))
    n_words = size("words")
    n_shingles = n_words - col("width") + 1
    is_short = size(_extract_words()) < rule.shingle_words
    is_trivial = is_short & (
        octet_length(array_join(_extract_words(), "")) < rule.min_short_bytes
    )
    items = (
        benchmark.filter(~is_trivial)
        .select("item_id", explode(passages).alias("words"))
        .distinct()
        .filter(n_words > 0)
        .withColumn("width", least(n_words, lit(rule.shingle_words)))
        .withColumn("span", n_shingles + 2 * (n_words / 10).cast("int"))
    )
    index_rows = running_sum(n_shingles.cast("bigint"))
    numbered = scan_groups(
        items,
        [],
        ["width", "item_id", "words"],
        item=row_position(),
        index_rows=index_rows,
    )
    share = floor((col("index_rows") - 1) / rule.max_index_rows)
    return materialize(numbered.withColumn("share", share))


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """One row per ``shingle`` of ``width`` of the ``words``, with its ``start`` from 1."""
    words, width = col("words"), col("width")
    starts = texts.withColumn("start", explode(window_starts(words, width)))
    return starts.withColumn("shingle", xxhash64(F.slice(words, col("start"), width)))


def _compute_shingle_weights(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Every item's shingles with whole-number weights, which add up exactly in any order."""
    counts = (
        _explode_shingles(items)
        .groupBy("share", "item", "item_id", "span", "shingle")
        .count()
    )
    rarity = ceil(1_000 * log1p(items.count() / count("*"))).alias("rarity")
    in_item = Window.partitionBy("item")
    without_rarer = F.sum("weight").over(in_item.orderBy("rarity", "shingle"))
    return (
        counts.join(counts.groupBy("shingle").agg(rarity), "shingle")
        .withColumn("weight", col("count") * col("rarity"))
        .withColumn("item_weight", F.sum("weight").over(in_item))
        .withColumn(
            "is_anchor", without_rarer / col("item_weight") >= rule.min_similarity
        )
        .drop("count", "rarity")
    )


def _find_candidate_regions(
    words: DataFrame, widths: list[int], index: DataFrame
) -> DataFrame:
    """The ``words`` of all stretches that reach into a tile of ``span`` shingles with an anchor.

    Equal regions of a repetitive document are folded into the first before they are shuffled.
    """
    anchors = index.filter("is_anchor").select("shingle", "item", "span")
    start, span = col("start"), col("span")
    tile_start = start - (start - 1) % span
    first = greatest(tile_start - span + 1, lit(1))
    last = tile_start + 2 * (span - 1)
    region = F.slice("words", first, last - first + col("width"))
    return (
        _explode_shingles(words.withColumn("width", explode(lit(widths))))
        .join(broadcast(anchors), "shingle")
        .groupBy(*KEY_COLUMNS, "doc_id", "item", "width", "span", region.alias("words"))
        .agg(F.min(first).alias("region_start"))
    )


def _verify_candidates(
    regions: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Slide a stretch over each region, and weigh it wherever it starts with a shared shingle.

    A shingle's weight enters once the stretch reaches it and has passed its previous occurrence,
    and leaves when the stretch passes it, so that a repeated shingle counts once.
    """
    weights = index.select("item", "shingle", "item_id", "weight", "item_weight")
    start, weight = col("start"), col("weight")
    in_region = Window.partitionBy(*KEY_COLUMNS, "item", "region_start")
    by_shingle = in_region.orderBy("shingle", "start")
    is_repeat = lag("shingle").over(by_shingle) == col("shingle")
    previous = when(is_repeat, lag(start).over(by_shingle))
    steps = array(
        struct(col("enters").alias("at"), weight.alias("change")),
        struct(start.alias("at"), (-weight).alias("change")),
    )
    before = in_region.orderBy("at", desc("change")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_word = (col("region_start") + col("at") - 1).alias("first_word")
    return (
        _explode_shingles(regions)
        .join(broadcast(weights), ["item", "shingle"])
        .withColumn("enters", greatest(previous, start - col("span")) + 1)
        .select("*", inline(steps))
        .withColumn("similarity", F.sum("change").over(before) / col("item_weight"))
        .filter((col("change") < 0) & (col("similarity") >= rule.min_similarity))
        .select(*KEY_COLUMNS, "doc_id", "item_id", "similarity", first_word)
    )
