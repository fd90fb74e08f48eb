"""Pure-Python reference for template matching that tries every alignment of a text and an item."""

import re
from collections import defaultdict
from functools import cache
from typing import NamedTuple

from paceline.llm.decontamination import (
    FUNCTION_WORDS,
    NUMBER_WORDS,
    UNITS,
    MatchConfig,
)

HAN_RANGE = "\u3400-\u9fff"
TOKEN_PATTERN = re.compile(rf"[^\W\d_{HAN_RANGE}]+|\d+(?:[.,]\d+)*|[$€£¥%°{HAN_RANGE}]")
SLOTS = ("<number>", "<unit>", "<name>")


class Symbol(NamedTuple):
    kind: str
    value: str
    place: int


@cache
def reading(text: str, abstract: bool) -> list[Symbol]:
    symbols = []
    text = text.replace("-", " ")
    prev_end = 0
    for position, match in enumerate(TOKEN_PATTERN.finditer(text)):
        kind = word = match[0].lower()
        if word[0].isdigit() or word in NUMBER_WORDS:
            kind = "<number>"
        elif word in UNITS:
            kind = "<unit>"
        elif (
            abstract
            and match[0] not in (word, word.upper())
            and word not in FUNCTION_WORDS
        ):
            kind = "<name>"
        is_continuation = (
            symbols and text[prev_end : match.start()] == " " and word[0].isalpha()
        )
        if abstract and is_continuation and kind in SLOTS and symbols[-1].kind == kind:
            symbols[-1] = symbols[-1]._replace(value=f"{symbols[-1].value} {word}")
        else:
            symbols.append(Symbol(kind, word, position))
        prev_end = match.end()
    return symbols


def find_aligned_matches(
    text: list[Symbol], item: list[Symbol], window_size: int
) -> list[set[tuple[Symbol, str]]]:
    """Return the (item symbol, text value) pairs in matching windows, grouped by alignment."""
    width = min(window_size, len(item))
    matches_by_offset = defaultdict(set)
    for item_start in range(len(item) - width + 1):
        for text_start in range(len(text) - width + 1):
            pairs = list(
                zip(
                    item[item_start : item_start + width],
                    text[text_start : text_start + width],
                )
            )
            has_literal = any(item_symbol.kind not in SLOTS for item_symbol, _ in pairs)
            if all(
                a.kind == b.kind and (has_literal or a.value == b.value)
                for a, b in pairs
            ):
                matches_by_offset[text_start - item_start] |= {
                    (item_symbol, text_symbol.value)
                    for item_symbol, text_symbol in pairs
                }
    return list(matches_by_offset.values())


def matched_tokens(text: str, item: str, config: MatchConfig) -> int:
    """Count the item's tokens found in the text, or return 0 if the match criteria are not met."""
    matches = []
    item_length = len(reading(item, False))
    for abstract in (False, True):
        text_symbols = reading(text, abstract)
        item_symbols = reading(item, abstract)
        if len(item_symbols) < config.min_item_tokens and (
            abstract or len(text_symbols) != len(item_symbols)
        ):
            continue
        for alignment in find_aligned_matches(
            text_symbols, item_symbols, config.window
        ):
            slot_pairs = {
                (symbol.value, text_value)
                for symbol, text_value in alignment
                if symbol.kind in SLOTS
            }
            num_distinct = min(
                len({item_value for item_value, _ in slot_pairs}),
                len({text_value for _, text_value in slot_pairs}),
            )
            if num_distinct >= config.min_consistency * len(slot_pairs):
                matches.append(
                    (
                        {symbol for symbol, _ in alignment},
                        sum(a != b for a, b in slot_pairs),
                    )
                )
    matched_symbols = set().union(*(symbols for symbols, _ in matches))
    if not (num_matched := len({symbol.place for symbol in matched_symbols})):
        return 0
    _, changed_slots = min(
        (-len(symbols), changed_slots) for symbols, changed_slots in matches
    )
    content_positions = {
        s.place for s in matched_symbols if s.kind not in (*SLOTS, *FUNCTION_WORDS)
    }
    han_positions = {
        s.place for s in matched_symbols if re.match(f"[{HAN_RANGE}]", s.value)
    }
    is_long = num_matched - len(han_positions) / 2 >= config.min_tokens
    is_distinctive = (
        not changed_slots or len(content_positions) >= config.min_content_words
    )
    return (
        num_matched
        if (is_long or num_matched / item_length >= config.min_coverage)
        and is_distinctive
        else 0
    )
