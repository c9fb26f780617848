"""Delete runs of lines that occurred before, found by winnowing. Uses only built-in functions.

Lines are hashed, and so is every gram of ``gram_lines`` lines. A run of ``min_run`` lines holds a
window of such grams, and the window's smallest hash is its fingerprint. Equal runs choose the same
fingerprint, so joining fingerprints finds every repeat although only some positions are shuffled.

Shorter runs hold no such window, so each of them is hashed and counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foldwise.llm.documents import (
    KEY_COLUMNS,
    WHITESPACE,
    bind_once,
    select_with_key,
    nest_rows_with_key,
    text_or_empty,
    window_hashes,
    window_starts,
)
from foldwise.llm.skew import spread_join
from foldwise.workspace import materialize


def dedup_lines(
    docs: DataFrame,
    min_run: int = 3,
    gram_lines: int = 2,
    *,
    min_bytes: int = 100,
    min_docs: int = 5,
) -> DataFrame:
    """Delete every copied or boilerplate run of lines that also starts earlier in the corpus.

    A run, even of one line, counts if it has at least ``min_run`` lines or ``min_bytes`` bytes, or
    occurs in at least ``min_docs`` documents. Over 50 words always make 100 bytes. What stays is
    both brief and rare, like a "Yes." that two texts share by chance.

    Earlier means in a document with a smaller ``doc_id`` or higher up in the same one. Lines are
    compared without surrounding white space. Blank lines neither count nor break a run, and those
    inside a deleted run go with it. ``gram_lines`` changes the cost only.

    Returns one row per input row: ``row`` (a struct of the input columns, with the cleaned
    ``text``), ``n_lines`` and ``removed_lines`` (their numbers, from 1).

    Null and empty texts stay as they are, and texts of any length count whole. A null id sorts
    last, and texts that share an id are ordered by a hash. Rows equal in id and text are one
    document and get the same result.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError("gram_lines must lie between 1 and min_run")
    prints = materialize(_compute_fingerprints(docs, min_run, gram_lines))
    matches = _filter_repeated(
        prints, "fingerprint", spread_by=[*KEY_COLUMNS, "context"]
    )
    later = _find_duplicate_runs(
        materialize(_extend_matches(matches, min_run)), lit(True)
    )
    if min_run > 1:
        short = _filter_repeated(
            _explode_short_runs(docs, min_run),
            "run",
            spread_by=[*KEY_COLUMNS, "first_line"],
        )
        is_long = F.max("n_bytes") >= min_bytes
        is_common = count_distinct(*KEY_COLUMNS) >= min_docs
        later = later.unionByName(
            _find_duplicate_runs(materialize(short), is_long | is_common)
        )
    removed = (
        later.select(
            *KEY_COLUMNS, explode(sequence("first_line", "last_line")).alias("line")
        )
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    text = col("row.text")
    lines = split("row.text", "\n")
    cleaned = when(isnull("removed"), text).otherwise(
        bind_once(lines, _join_remaining_lines)
    )
    return (
        nest_rows_with_key(docs)
        .join(removed, KEY_COLUMNS, "left")
        .select(
            col("row").withField("text", cleaned).alias("row"),
            when(text.isNull(), 0).otherwise(size(lines)).alias("n_lines"),
            coalesce("removed", array()).alias("removed_lines"),
        )
    )


def _hash_lines() -> Column:
    """The ``hash``, ``number`` and ``n_bytes`` of each of a text's non-blank lines."""

    def hashed(line: Column, index: Column) -> Column:
        content = btrim(line, lit(WHITESPACE))
        entry = struct(
            xxhash64(content).alias("hash"),
            (index + 1).alias("number"),
            octet_length(content).alias("n_bytes"),
        )
        return when(content != "", entry)

    return F.filter(transform(split(text_or_empty(), "\n"), hashed), isnotnull)


def _compute_fingerprints(docs: DataFrame, min_run: int, gram_lines: int) -> DataFrame:
    """One row per selected gram, with the lines on both sides that a run through it can reach."""
    window = min_run - gram_lines + 1

    def winnow(lines: Column, grams: Column) -> Column:
        def minimum_at(start: Column) -> Column:
            hashes = F.slice(grams, start, window)
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def with_context(at: Column) -> Column:
            first = greatest(at - window + 1, lit(1))
            context = F.slice(lines, first, at + min_run - first)
            return struct(
                element_at(grams, at).alias("fingerprint"), context.alias("context")
            )

        minima = array_distinct(transform(window_starts(grams, window), minimum_at))
        return transform(minima, with_context)

    selected = bind_once(
        transform(_hash_lines(), lambda line: line.dropFields("n_bytes")),
        lambda lines: bind_once(
            window_hashes(lines["hash"], gram_lines), partial(winnow, lines)
        ),
    )
    return (
        select_with_key(docs, selected.alias("selected"))
        .select(*KEY_COLUMNS, inline_outer("selected"))
        .dropna()
    )


def _extend_matches(matches: DataFrame, min_run: int) -> DataFrame:
    """Extend each matched gram up and down, in every way that makes a run of ``min_run`` lines.

    Occurrences match that far exactly if their extensions are equal, so no pairs are formed. A
    longer match is a chain of overlapping runs, each with a fingerprint of its own.
    """
    context = col("context")
    run = F.slice(context, col("start"), min_run)
    return matches.withColumn("start", explode(window_starts(context, min_run))).select(
        *KEY_COLUMNS,
        xxhash64(run["hash"]).alias("run"),
        run[0]["number"].alias("first_line"),
        run[min_run - 1]["number"].alias("last_line"),
    )


def _explode_short_runs(docs: DataFrame, min_run: int) -> DataFrame:
    """One row per run of fewer than ``min_run`` lines, with the ``n_bytes`` of its lines."""

    def describe(run: Column) -> Column:
        return struct(
            xxhash64(run["hash"]).alias("run"),
            run[0]["number"].alias("first_line"),
            element_at(run, -1)["number"].alias("last_line"),
            aggregate(run["n_bytes"], lit(0), lambda total, n: total + n).alias(
                "n_bytes"
            ),
        )

    def runs_of(lines: Column, length: int) -> Column:
        starts = window_starts(lines, length)
        return transform(starts, lambda start: describe(F.slice(lines, start, length)))

    runs = bind_once(
        _hash_lines(), lambda x: concat(*(runs_of(x, n) for n in range(1, min_run)))
    )
    return (
        select_with_key(docs, runs.alias("runs"))
        .select(*KEY_COLUMNS, inline_outer("runs"))
        .dropna()
    )


def _filter_repeated(rows: DataFrame, on: str, *, spread_by: list[str]) -> DataFrame:
    shared = rows.groupBy(on).count().filter(col("count") > 1)
    return spread_join(rows, shared, on, "left_semi", spread_by=spread_by)


def _find_duplicate_runs(runs: DataFrame, qualifies: Column) -> DataFrame:
    """All but the earliest occurrence of each run for which the aggregate ``qualifies`` holds."""
    place = [*KEY_COLUMNS, "first_line"]
    earliest = (
        runs.groupBy("run")
        .agg(F.min(struct(*place)).alias("earliest"), qualifies.alias("qualifies"))
        .filter("qualifies")
    )
    joined = spread_join(runs, earliest, "run", spread_by=place)
    return joined.filter(struct(*place) != col("earliest")).select(*place, "last_line")


def _join_remaining_lines(lines: Column) -> Column:
    kept = array_except(sequence(lit(1), size(lines)), "removed")
    return array_join(transform(kept, lambda number: element_at(lines, number)), "\n")
