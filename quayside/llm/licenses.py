"""Detect licenses by the Dice coefficient of word bigrams, using only built-in Spark functions.

A license may be a whole file, a header or a single sentence within other text. Each text is therefore split into
segments at line and sentence boundaries, and every span of consecutive segments is a candidate passage, including
multi-paragraph spans and the whole text. Two sets of ``a`` and ``b`` bigrams have a coefficient of at most
``2 min(a, b) / (a + b)``, so a passage is compared only with templates of similar size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import sql_string_literal
from quayside.llm.batches import select_texts
from quayside.llm.joins import MaterializedTable
from quayside.llm.license_templates import Template, standard_templates
from quayside.session import create_report_df

MIN_DICE_PERCENT = 80
BAND_RATIO = 1.25
SEGMENTS_PER_BLOCK = 32
UNIDENTIFIED = "Unidentified"

_WORD = r"[\p{L}\p{N}]+"
_NO_WORD = r"[^\p{L}\p{N}]*"
_BREAK = r"\n|(?<=[.!?])\s"
# Lines with no words, such as bare comment markers, are merged into the next segment.
_SEGMENT_PATTERN = rf"(?s)\G(?>{_NO_WORD}{_WORD}).*?(?:{_BREAK}|\z)"
_TRIM_PATTERN = rf"\A{_NO_WORD}(?:{_BREAK})|\s\z"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with ``category``, ``dice`` and ``passage``, and all ``licenses``.

    A passage gets the license of its closest template, or 'Unidentified' if several licenses tie. A document gets
    the license of the passage with the most matching bigrams. If nothing matches, the columns are null and the list
    is empty. Matches subsumed by a larger match are not listed, since the first clauses of BSD-3-Clause would
    otherwise be reported as BSD-2-Clause. Rows that share an id are scanned as one document.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("min_dice_percent is between 1 and 100")
    templates = standard_templates() if templates is None else templates
    templates_df = create_report_df(
        docs.sparkSession, templates, "license string, category string, text string"
    )
    templates_df = templates_df.withColumn(
        "wording", F.array_distinct(bigrams(F.col("text")))
    ).filter("size(wording) > 0")
    templates_df = templates_df.selectExpr(
        "license",
        "category",
        "wording",
        f"int(ceil(size(wording) * {min_dice_percent:d} / {200 - min_dice_percent})) AS fewest",
        f"int(size(wording) * {200 - min_dice_percent} DIV {min_dice_percent:d}) AS most",
    )
    banded_templates = MaterializedTable(
        templates_df.withColumn(
            "band",
            F.explode(
                F.sequence(_size_band(F.col("fewest")), _size_band(F.col("most")))
            ),
        )
    )

    texts = select_texts(docs)
    passages = _find_candidate_passages(
        texts, templates_df, min_dice_percent
    ).withColumn("band", _size_band(F.size("bigrams")))
    candidates = banded_templates.join_to(passages, ["band"], "inner")
    matches = (
        candidates.filter("size(bigrams) BETWEEN fewest AND most")
        .selectExpr(
            "*",
            "size(array_intersect(bigrams, wording)) AS shared",
            "size(bigrams) + size(wording) AS total",
        )
        .filter(f"200 * shared >= {min_dice_percent:d} * total")
        .withColumns(
            {
                "dice": F.expr("2 * shared / total"),
                "common": F.array_intersect("bigrams", "wording"),
            }
        )
    )
    doc_licenses = MaterializedTable(_aggregate_matches_by_document(matches)).join_to(
        texts.select("doc_id"), ["doc_id"]
    )
    return doc_licenses.withColumn("licenses", F.coalesce("licenses", F.array()))


def bigrams(text: Column) -> Column:
    """Return word bigrams after lowercasing, removing punctuation and normalizing 'licence' to 'license'."""
    return _word_bigrams(_words(text))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit(_WORD), 0
    )


def _word_bigrams(words: Column) -> Column:
    def pair_adjacent(tokens: Column) -> Column:
        num_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
        return F.zip_with(
            F.slice(tokens, 1, num_bigrams),
            F.slice(tokens, 2, num_bigrams),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )

    # Bind the words to a lambda argument so the expression is evaluated only once.
    return F.transform(F.array(words), pair_adjacent)[0]


def _find_candidate_passages(
    texts: DataFrame, templates_df: DataFrame, min_dice_percent: int
) -> DataFrame:
    """Return every span of segments that may match, with its distinct ``bigrams`` and its position in the text.

    The search narrows from whole texts to blocks of start positions, then to single positions. Most of a match's
    bigrams come from a template, so the number a window shares with any template bounds the match size (``room``).
    """
    may_match = _build_bigram_prefilter(templates_df)
    template_bigrams_sql = _collect_bigram_sql_list(
        templates_df.selectExpr("explode(wording) AS bigram")
    )
    size_bound = F.expr(
        f"size(filter(bigrams, b -> b IN ({template_bigrams_sql}))) * {200 - min_dice_percent}L DIV {min_dice_percent:d}"
    )
    max_match_size = templates_df.agg(F.zeroifnull(F.max("most"))).first()[0]

    candidate_texts = texts.withColumn("bigrams", bigrams(F.col("text"))).filter(
        may_match
    )
    windows = _split_into_segments(
        candidate_texts.withColumn("room", F.least(F.lit(max_match_size), size_bound))
    )
    for block_size in (SEGMENTS_PER_BLOCK, 1):
        windows = windows.select(
            "doc_id", "text_hash", "room", F.inline(_build_search_windows(block_size))
        )
        windows = windows.withColumn(
            "bigrams",
            _evaluate_once(F.array_distinct(_flatten_bigrams(F.col("pieces")))),
        )
        windows = windows.filter(may_match).withColumn(
            "room", _evaluate_once(F.least("room", size_bound))
        )
    return _expand_window_prefixes(windows).filter(
        may_match & (F.size("bigrams") <= size_bound)
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in ``explode`` so the optimizer does not inline and recompute it at each reference."""
    return F.explode(F.array(expr))


def _split_into_segments(texts: DataFrame) -> DataFrame:
    """Add the segments (``pieces``) and their count (``starts``). A segment's first bigram spans the previous boundary."""

    def build_segment(words: Column, index: Column) -> Column:
        previous_word = F.coalesce(
            F.element_at(F.get("words", index - 1), -1), F.lit("")
        )
        segment_bigrams = _word_bigrams(F.concat(F.array(previous_word), words))
        return F.struct(
            index.alias("place"),
            F.get("parts", index).alias("text"),
            segment_bigrams.alias("bigrams"),
        )

    return (
        texts.withColumn(
            "parts",
            _evaluate_once(F.regexp_extract_all("text", F.lit(_SEGMENT_PATTERN), 0)),
        )
        .withColumn("words", _evaluate_once(F.transform("parts", _words)))
        .withColumn("pieces", _evaluate_once(F.transform("words", build_segment)))
        .withColumns({"starts": F.size("pieces"), "text_hash": F.xxhash64("text")})
    )


def _flatten_bigrams(segments: Column) -> Column:
    return F.filter(F.flatten(segments["bigrams"]), lambda _, index: index > 0)


def _build_search_windows(block_size: int) -> Column:
    """Group start positions into blocks, each with all the segments that a passage starting there may need."""
    num_segments = F.size("pieces")

    def slice_segments(start: Column, end: Column) -> Column:
        return F.transform(
            F.sequence(start, F.least(end, num_segments) - 1),
            lambda index: F.get("pieces", index),
        )

    def is_too_long(first_start: Column, last_start: Column, end: Column) -> Column:
        """Check if a block's spans to ``end``, and thus all longer ones, exceed ``room`` or duplicate a later span."""
        first_size, last_size, next_size = (
            F.size(F.array_distinct(_flatten_bigrams(slice_segments(start, end))))
            for start in (first_start, last_start, last_start + 1)
        )
        return F.exists(
            F.array(last_size),
            lambda n: (n > F.col("room"))
            | ((end > last_start + 1) & (n == next_size) & (n == first_size)),
        )

    def build_window(first_start: Column) -> Column:
        last_start = F.least(first_start + block_size, F.col("starts")) - 1

        def double_if_needed(length: Column, step: Column) -> Column:
            is_done = (
                (length < F.pow(2, step))
                | (last_start + length >= num_segments)
                | is_too_long(first_start, last_start, last_start + length)
            )
            return F.when(is_done, length).otherwise(2 * length)

        length = F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(num_segments))),
            F.lit(1),
            double_if_needed,
        )
        return F.struct(
            (last_start - first_start + 1).alias("starts"),
            slice_segments(first_start, last_start + length).alias("pieces"),
        )

    return F.transform(
        F.sequence(F.lit(0), F.col("starts") - 1, F.lit(block_size)), build_window
    )


def _expand_window_prefixes(windows: DataFrame) -> DataFrame:
    """Return each window's prefixes with at most ``room`` bigrams, keeping the shortest for each distinct bigram set.

    ``bigrams`` is ordered by first occurrence, so a prefix's bigrams are a leading slice of its window's.
    """
    segment_numbers_sql = "flatten(transform(pieces, (piece, place) -> array_repeat(place + 1, size(piece.bigrams))))"
    prefix_lengths_sql = "transform(slice(bigrams, 1, int(room) + 1), bigram -> owners[int(array_position(uses, bigram))])"
    prefixes_sql = """transform(
        filter(sequence(1, int(least(room, size(bigrams)))), n -> NOT lengths[n - 1] <=> get(lengths, n)),
        n -> struct(
            slice(bigrams, 1, n) AS bigrams, array_join(slice(pieces.text, 1, lengths[n - 1]), '') AS passage,
            pieces[0].place AS first_piece, pieces[0].place + lengths[n - 1] AS end_piece))"""
    return (
        windows.withColumn("uses", _evaluate_once(_flatten_bigrams(F.col("pieces"))))
        .withColumn("owners", _evaluate_once(F.expr(segment_numbers_sql)))
        .withColumn("lengths", _evaluate_once(F.expr(prefix_lengths_sql)))
        .select("doc_id", "text_hash", F.inline(F.expr(prefixes_sql)))
        .withColumn("passage", F.regexp_replace("passage", _TRIM_PATTERN, ""))
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log1p(size) / math.log(BAND_RATIO))


def _build_bigram_prefilter(templates_df: DataFrame) -> Column:
    """Build a predicate on ``bigrams`` that holds for every matching passage and every text containing one.

    This is prefix filtering: a match lacks at most ``size - fewest`` of a template's bigrams, so it must contain at
    least one from any larger subset. The longest bigrams are used because they tend to be the rarest.
    """
    longest_first_sql = "sort_array(transform(wording, bigram -> struct(length(bigram) AS letters, bigram)), false)"
    selective_bigrams = templates_df.selectExpr(
        f"inline(slice({longest_first_sql}, 1, size(wording) - fewest + 1))"
    )
    return F.expr(
        f"exists(bigrams, bigram -> bigram IN ({_collect_bigram_sql_list(selective_bigrams)}))"
    )


def _collect_bigram_sql_list(df: DataFrame) -> str:
    return ", ".join(
        sorted({"''"} | {sql_string_literal(row.bigram) for row in df.collect()})
    )


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    best_matches = matches.groupBy(
        "doc_id", "text_hash", "first_piece", "end_piece"
    ).agg(
        F.expr("max(struct(dice, license, category, shared, common, passage)) AS last"),
        F.expr("min(struct(-dice AS distance, license)) AS first"),
    )
    passage_licenses = best_matches.selectExpr(
        "*", "first.license = last.license AS sure", "last.*"
    ).withColumns(
        {
            "license": F.expr(f"if(sure, license, '{UNIDENTIFIED}')"),
            "category": F.expr("if(sure, category, null)"),
        }
    )
    summary = passage_licenses.groupBy("doc_id").agg(
        F.expr(
            "max(struct(sure, shared, dice, -length(passage) AS brevity, license, category, passage)) AS best"
        ),
        F.expr(
            "collect_list(struct(shared, license, text_hash, first_piece, end_piece, common)) AS matches"
        ),
    )
    is_subsumed_sql = """exists(matches, other ->
        other.first_piece < own.end_piece AND own.first_piece < other.end_piece AND other.text_hash = own.text_hash
        AND other.shared > own.shared AND size(array_except(own.common, other.common)) = 0)"""
    licenses_sql = f"""filter(
        sort_array(array_distinct(matches.license)),
        name -> name = best.license OR exists(matches, own -> own.license = name AND NOT {is_subsumed_sql})) AS licenses"""
    return summary.selectExpr(
        "doc_id",
        "best.license",
        "best.category",
        "best.dice",
        "best.passage",
        licenses_sql,
    )
