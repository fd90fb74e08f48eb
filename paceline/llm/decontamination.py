"""Detect benchmark contamination in a corpus, including copies with altered numbers, names or units.

Documents and items are masked into templates: "Tom ran 5 km" and "Maria ran twelve miles" both
become ``<name> ran <number> <unit>``. Sliding windows over the templates are joined by hash.
Matching windows with the same document-to-item offset form a passage, which counts only if its slot
values map consistently: values repeated in the item must be repeated in the document, and distinct
values must stay distinct. Each text is also matched with names unmasked, to catch copies with
different casing. Structure alone, such as a list of names and numbers, is not enough: if slot
values differ, a match must also share a content word with the item.

Boilerplate shared by many items, such as an instruction, would join every document containing it to
all of those items. To avoid this fan-out, boilerplate too short to match on its own is joined only
for candidate pairs found through other windows. This does not reduce recall.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import save_table, text_key, exclude_rows
from paceline.scale.joins import broadcast_if_small
from paceline.session import checkpoint

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿" r"\x{20000}-\x{3FFFF}"
# A token is a word, a single unspaced-script character, a number with its separators, or a unit
# symbol. It includes a trailing space if only that space separates it from the next word.
_WORD = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+"
_TOKEN = rf"(?:{_WORD}|\p{{N}}+(?:[.,][0-9]+){{0,8}}|[$€£¥%°{_UNSPACED_SCRIPT_RANGES}])(?: (?=\p{{L}}))?"

# English function words. Never treated as content words or as names, even when capitalised.
FUNCTION_WORDS = """
    a an the this that these those each every some any all both no not
    i you he she it we they me him her us them my your his its our their
    who whom whose what which when where why how there here
    am is are was were be been do does did have has had can could would should must
    and or but so if then than because while as
    of in on at to for from by with without about after before between into over under per
""".split()

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Common units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters
    centimetres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees
""".split()

# Templates encode a word as its hash and a slot as one of these type ids.
NUMBER, UNIT, NAME = 1, 2, 3

# Log2 of the number of 64-bit words in the pre-join Bloom filter, independent of benchmark size.
_BLOOM_FILTER_SIZE_LOG2 = 21

_ROW_KEY_COLUMNS = ("doc_id", "text_key")
_ITEM_COLUMNS = ("item_id", "item_key", "item_tokens")
_WINDOW_KEY_COLUMNS = ["key", "width", "abstract"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_item_tokens: Items with fewer tokens are treated as common phrases. They match only
            entire documents and are reported by ``find_short_items``.
        min_tokens: Number of matched tokens from one item that marks a document as contaminated.
            Unspaced-script characters count as half a token each.
        min_coverage: Fraction of an item's tokens that also marks a document as contaminated.
        min_content_words: Minimum number of matched tokens that are neither slots nor function
            words. Not enforced when the slot values are unchanged.
        min_consistency: Minimum slot consistency for a passage to count: the smaller of the two
            sides' distinct slot value counts, divided by the number of distinct value pairs.
            A one-to-one mapping scores 1.
        max_sharers: Windows shared by more items than this are treated as boilerplate. Does not
            affect results.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_content_words: int = 1
    min_consistency: float = 0.8
    max_sharers: int = 16


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``matched_tokens`` and ``coverage`` measure how much of the item was found. ``consistency`` is
    the minimum over accepted passages, and ``changed_slots`` comes from the longest one. A verbatim
    copy has no changed slots, regardless of case, punctuation and spacing. Null and empty texts
    never match, texts are not truncated, duplicate rows count once, and a null id is treated like
    any other id.
    """
    return _compute_matches(docs, benchmark, config).drop("text_key")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and best match for each input row.

    Clean rows have ``n_items`` 0, ``coverage`` 0 and a null ``item_id``. Ties are broken by lowest
    ``item_id``. An empty benchmark leaves all rows clean, and empty input gives an empty result.
    """
    match_details = F.struct("item_id", "matched_tokens", "coverage", "changed_slots")
    rank = F.struct(
        -F.col("coverage"), -F.col("matched_tokens"), "item_id", "changed_slots"
    )
    best_matches = (
        _compute_matches(docs, benchmark, config)
        .groupBy(F.struct(*_ROW_KEY_COLUMNS).alias("row"))
        .agg(F.count("*").alias("n_items"), F.min_by(match_details, rank).alias("best"))
    )
    row_keys = docs.select(F.struct("doc_id", text_key()).alias("row"))
    return row_keys.join(best_matches, "row", "left").select(
        "row.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.matched_tokens").alias("matched_tokens"),
        F.zeroifnull("best.coverage").alias("coverage"),
        F.zeroifnull("best.changed_slots").alias("changed_slots"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item."""
    return exclude_rows(docs, _compute_matches(docs, benchmark, config))


def find_short_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``item_id`` and ``item_tokens`` for items too short to match within a longer text."""
    literal_views = _build_token_views(benchmark.select("item_id", "text")).where(
        "NOT abstract"
    )
    token_counts = literal_views.select("item_id", F.size("words").alias("item_tokens"))
    return token_counts.where(F.col("item_tokens") < max(config.min_item_tokens, 1))


def _build_token_views(texts: DataFrame) -> DataFrame:
    """Tokenise each ``text`` into two rows of lower-case ``words``, ``symbols`` and ``bounds``.

    The ``abstract`` view masks names, and its bounds merge multi-word values such as "twenty-five"
    or "Mary Ann" into one slot. A name is any mixed-case word that is not a function word. The
    literal view has a boundary at every word and leaves names unmasked, so it is case-insensitive.
    """

    def mask_token(token: Column, word: Column) -> Column:
        is_number = ((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS)
        is_mixed_case = ~token.startswith(word) & (token != F.upper(token))
        is_name = is_mixed_case & ~word.isin(FUNCTION_WORDS)
        slot_type = F.when(is_number, NUMBER).when(word.isin(UNITS), UNIT)
        return slot_type.when(is_name, NAME).otherwise(F.xxhash64(word))

    def unmask_name(symbol: Column, pos: Column) -> Column:
        return F.when(symbol == NAME, F.xxhash64(F.get("words", pos))).otherwise(symbol)

    def is_boundary(pos: Column) -> Column:
        symbol = F.get("masked", pos)
        is_same_slot = symbol.isin(NUMBER, UNIT, NAME) & (
            symbol == F.get("masked", pos - 1)
        )
        return ~(is_same_slot & F.get("tokens", pos - 1).endswith(" ")).eqNullSafe(True)

    clean_text = F.replace(F.coalesce("text", F.lit("")), F.lit("-"), F.lit(" "))
    word_bounds = F.sequence(F.lit(0), F.size("words"))
    is_abstract = F.col("abstract")
    return (
        texts.withColumn("tokens", F.regexp_extract_all(clean_text, F.lit(_TOKEN), 0))
        .withColumn(
            "words", F.transform("tokens", lambda token: F.lower(F.rtrim(token)))
        )
        .withColumn("masked", F.zip_with("tokens", "words", mask_token))
        .withColumn("literal", F.transform("masked", unmask_name))
        .withColumn("bounds", F.filter(word_bounds, is_boundary))
        .withColumn("abstract", F.explode(F.lit([False, True])))
        .withColumn(
            "symbols", F.when(is_abstract, F.col("masked")).otherwise(F.col("literal"))
        )
        .withColumn(
            "bounds", F.when(is_abstract, F.col("bounds")).otherwise(word_bounds)
        )
        .drop("text", "tokens", "masked", "literal")
    )


def _is_slot(symbol: Column) -> Column:
    return (symbol >= NUMBER) & (symbol <= NAME)


def _explode_window_starts(views: DataFrame) -> DataFrame:
    """Emit one row per start position (``at``) where a window of ``width`` symbols fits."""
    last_start = F.size("bounds") - 1 - F.col("width")
    has_window = (last_start >= 0) & (F.col("width") > 0)
    return views.withColumn(
        "at", F.explode(F.when(has_window, F.sequence(F.lit(0), last_start)))
    )


def _window_symbol_columns(count: int) -> dict[str, Column]:
    """Return columns for a window's first ``count`` symbols, with nulls beyond its width."""
    pos, width = F.col("at"), F.col("width")
    return {
        f"symbol_{k}": F.when(width > k, F.get("symbols", F.get("bounds", pos + k)))
        for k in range(count)
    }


def _build_windows(starts: DataFrame, max_width: int) -> DataFrame:
    """Build the window at each start position, with its hash ``key`` and ``template``.

    A window containing only slots, such as a table row, has no literal words to match on, so it is
    keyed by its values instead.
    """
    pos = F.col("at")
    width = F.col("width")
    symbol_cols = _window_symbol_columns(max_width)
    # Only slot symbols fit in the two lowest bits.
    n_slots = sum(
        (F.shiftright(name, 2).eqNullSafe(0)).cast("int") for name in symbol_cols
    )
    start = F.get("bounds", pos)
    end = F.get("bounds", pos + width)
    words = F.slice("words", start + 1, end - start)
    window_cols = {
        "key": F.when(n_slots < width, F.xxhash64(*symbol_cols)).otherwise(
            F.xxhash64(words)
        ),
        "template": F.array(*symbol_cols),
        "words": words,
        "bounds": F.slice("bounds", pos + 1, width + 1),
    }
    return (
        starts.withColumns(symbol_cols)
        .withColumns(window_cols)
        .drop("symbols", *symbol_cols)
    )


def _template_values() -> Column:
    """Return the underlying words for each symbol in a window's template."""

    def get_value(pos: Column) -> Column:
        start = F.get("bounds", pos)
        end = F.get("bounds", pos + 1)
        return F.array_join(
            F.slice("words", start - F.get("bounds", 0) + 1, end - start), " "
        )

    return F.transform(F.sequence(F.lit(0), F.col("width") - 1), get_value).alias(
        "values"
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build windows for both token views of every benchmark item."""
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), "text")
    length = F.size("bounds") - 1
    views = (
        _build_token_views(items)
        .where((length >= config.min_item_tokens) | ~F.col("abstract"))
        .withColumn("item_tokens", F.size("words"))
        .withColumn("width", F.least(length, F.lit(config.window)))
    )
    column_mapping = {
        name: f"item_{name}" for name in ("at", "template", "values", "bounds")
    }
    windows = (
        _build_windows(_explode_window_starts(views), config.window)
        .select("*", _template_values())
        .drop("words")
    )
    return windows.withColumnsRenamed(column_mapping).distinct()


def _flag_confirmation_windows(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Set ``only_confirms`` on an item's most frequent windows that together cannot form a match.

    A window's frequency is the number of items containing it, and a token takes the highest
    frequency of any window covering it. If a match requires n tokens, the windows more frequent
    than the n-th most frequent token cover fewer than n tokens.
    """
    windows = checkpoint(windows.withColumn("item", F.struct(*_ITEM_COLUMNS)))
    item_counts = windows.groupBy(_WINDOW_KEY_COLUMNS).agg(
        F.count_distinct("item").alias("sharers")
    )
    boilerplate = broadcast_if_small(
        item_counts.where(F.col("sharers") > config.max_sharers)
    )
    if boilerplate.isEmpty():
        return windows.withColumn("only_confirms", F.lit(False))
    positions = F.explode(F.slice("item_bounds", 1, F.col("width"))).alias("place")
    tokens = windows.join(boilerplate, _WINDOW_KEY_COLUMNS).select(
        "item", "sharers", positions
    )
    frequencies_desc = F.sort_array(F.collect_list("sharers"), asc=False)
    coverage_tokens = F.floor(F.col("item.item_tokens") * config.min_coverage).cast(
        "int"
    )
    required_tokens = F.greatest(
        F.least(coverage_tokens, F.lit(config.min_tokens)), F.lit(1)
    )
    thresholds = (
        tokens.groupBy("item", "place")
        .agg(F.max("sharers").alias("sharers"))
        .groupBy("item")
        .agg(F.get(frequencies_desc, required_tokens - 1).alias("level"))
    )
    joined = windows.join(boilerplate, _WINDOW_KEY_COLUMNS, "left").join(
        thresholds, "item", "left"
    )
    only_confirms = F.zeroifnull("sharers") > F.zeroifnull("level")
    return joined.withColumn("only_confirms", only_confirms).drop("sharers", "level")


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a Bloom filter of the index keys, with no false negatives.

    The filter has a fixed size, so it is broadcast even when the index is not. With ten million
    keys it drops about 98% of non-matching windows before the shuffle.
    """
    word_index = F.shiftrightunsigned("key", 64 - _BLOOM_FILTER_SIZE_LOG2).alias(
        "filter_word"
    )
    mask = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    bloom_filter = index.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
    joined = windows.select("*", word_index).join(
        F.broadcast(bloom_filter), "filter_word"
    )
    return joined.where(F.col("filter_bits").bitwiseAND(mask) == mask).select(
        *windows.columns
    )


def _find_candidate_starts(
    views: DataFrame, index: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Find candidate start positions for windows of the given ``widths``.

    A very short text forms a single window. With multiple widths, positions are prefiltered once
    at the smallest width, and only the hits are expanded to the others.
    """
    min_width = min(config.min_item_tokens, config.window)
    widths = sorted(width for width in widths if width >= min_width) or [config.window]
    length = F.size("bounds") - 1
    is_short = length < min_width
    starts = _explode_window_starts(
        views.withColumn("width", F.when(is_short, length).otherwise(widths[0]))
    )
    if len(widths) == 1:
        return starts
    item_prefix_hash = F.xxhash64(
        *(F.get("item_template", k) for k in range(widths[0]))
    )
    keyed = starts.withColumn(
        "key", F.xxhash64(*_window_symbol_columns(widths[0]).values())
    )
    candidate_widths = F.when(is_short, F.array("width")).otherwise(F.lit(widths))
    hits = _apply_bloom_filter(keyed, index.select(item_prefix_hash.alias("key")))
    return hits.withColumn("width", F.explode(candidate_widths)).where(
        F.expr("at + width") <= length
    )


def find_window_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the matching windows for every candidate document-item pair.

    ``at`` and ``item_at`` are the window's symbol offsets in the document and the item, and
    ``values`` and ``item_values`` are its words on each side.
    """
    index = broadcast_if_small(
        _flag_confirmation_windows(_build_item_windows(benchmark, config), config)
    )
    widths, has_boilerplate = index.agg(
        F.collect_set("width"), F.bool_or("only_confirms")
    ).first()
    views = _build_token_views(docs.select("doc_id", text_key(), "text"))
    starts = _find_candidate_starts(views, index, widths, config)
    candidates = _apply_bloom_filter(_build_windows(starts, config.window), index)
    if not has_boilerplate:
        return candidates.join(index, _WINDOW_KEY_COLUMNS).select(
            "*", _template_values()
        )
    candidates = save_table(candidates, "likely-windows").withColumn(
        "row", F.struct(*_ROW_KEY_COLUMNS)
    )
    seed_matches = candidates.join(
        index.where("NOT only_confirms"), _WINDOW_KEY_COLUMNS
    )
    pairs = checkpoint(seed_matches.select("row", "item").distinct())
    boilerplate_matches = pairs.join(index.where("only_confirms"), "item").join(
        candidates, ["row", *_WINDOW_KEY_COLUMNS]
    )
    return seed_matches.unionByName(boilerplate_matches).select("*", _template_values())


def _aggregate_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Collect each passage's matched item positions (``places``) and value pairs (``slots``).

    Both sets are bounded by the item length. The full texts are never shuffled.
    """
    zipped_tokens = F.arrays_zip(
        "item_template", "item_values", "item_bounds", "values"
    )
    aligned = find_window_matches(docs, benchmark, config).select(
        *_ROW_KEY_COLUMNS,
        *_ITEM_COLUMNS,
        "abstract",
        (F.col("at") - F.col("item_at")).alias("shift"),
        F.explode(zipped_tokens).alias("token"),
    )
    is_slot = _is_slot(F.col("token.item_template"))
    item_value = F.col("token.item_values")
    doc_value = F.col("token.values")
    token_info = F.struct(
        F.col("token.item_bounds").alias("at"),
        (~is_slot & ~item_value.isin(FUNCTION_WORDS)).alias("is_content"),
        item_value.rlike(f"^[{_UNSPACED_SCRIPT_RANGES}]").alias("is_character"),
    )
    matched_token = F.when(is_slot | (item_value == doc_value), token_info)
    return aligned.groupBy(*_ROW_KEY_COLUMNS, *_ITEM_COLUMNS, "abstract", "shift").agg(
        F.collect_set(matched_token).alias("places"),
        F.collect_set(
            F.when(is_slot, F.struct(item_value.alias("was"), doc_value.alias("now")))
        ).alias("slots"),
    )


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    n_distinct = F.least(
        F.size(F.array_distinct("slots.was")), F.size(F.array_distinct("slots.now"))
    )
    scored_passages = _aggregate_passages(docs, benchmark, config).withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(n_distinct, F.size("slots")), F.lit(1.0)
            ),
            "changed": F.size(
                F.filter("slots", lambda slot: slot["was"] != slot["now"])
            ),
        }
    )
    longest_first = F.struct(-F.size("places"), "changed")

    def count_positions(condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.col("place.at"))))

    match_stats = (
        scored_passages.where(F.col("consistency") >= config.min_consistency)
        .withColumn("rank", longest_first)
        .withColumn("place", F.explode("places"))
        .groupBy(*_ROW_KEY_COLUMNS, *_ITEM_COLUMNS)
        .agg(
            count_positions(F.lit(True)).alias("matched_tokens"),
            count_positions(F.col("place.is_content")).alias("content_words"),
            count_positions(F.col("place.is_character")).alias("characters"),
            F.min("consistency").alias("consistency"),
            F.min("rank")["changed"].alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
    )
    meets_min_tokens = F.expr("matched_tokens - characters / 2") >= config.min_tokens
    meets_min_coverage = F.col("coverage") >= config.min_coverage
    passes_content_check = F.expr(
        f"changed_slots = 0 OR content_words >= {config.min_content_words}"
    )
    matches = match_stats.where(
        (meets_min_tokens | meets_min_coverage) & passes_content_check
    )
    return matches.drop("item_key", "item_tokens", "content_words", "characters")
