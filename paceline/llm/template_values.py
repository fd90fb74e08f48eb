"""Operations allowed in chat templates, and the budget that limits their resource usage."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

from paceline.llm.template_syntax import TemplateError

MESSAGE_ACCESS_ERROR = (
    "outside their loop, of all messages only messages[0] can be read"
)


@dataclass
class Budget:
    """Tracks how many more characters a template may allocate or write."""

    left: int

    def spend(self, num_chars: int) -> None:
        """Deduct ``num_chars``, raising ``TemplateError`` rather than truncating if over budget."""
        self.left -= num_chars
        if self.left < 0:
            raise TemplateError(
                "the template builds or writes more than its budget allows"
            )


@dataclass(frozen=True)
class MessagesView:
    """Restricted view of ``messages``: the first message, total count and slice offset."""

    first: dict[str, str] | None
    total: int
    skipped: int = 0

    def __len__(self) -> int:
        return max(self.total - self.skipped, 0)

    def __iter__(self) -> Iterator[Any]:
        raise TemplateError(MESSAGE_ACCESS_ERROR)

    def __repr__(self) -> str:
        return "<messages>"


def as_text(value: Any) -> str:
    """Convert a value to output text, rendering ``None`` as an empty string."""
    return "" if value is None else str(value)


def apply_with_budget(operation: str, operands: list[Any], budget: Budget) -> Any:
    """Charge the operand cost to ``budget``, then apply one of ``ALLOCATING_OPERATIONS``."""
    budget.spend(_operand_cost(operands))
    if operation == "|join" and len(operands) == 2:
        budget.spend(len(operands[0]) * _operand_cost(operands[1]))
    return ALLOCATING_OPERATIONS[operation](*operands)


def _operand_cost(value: Any) -> int:
    if isinstance(value, dict):
        return _operand_cost(list(value.items()))
    if isinstance(value, (list, tuple)):
        return 1 + sum(map(_operand_cost, value))
    return 1 + len(value) if isinstance(value, str) else 1


def _get_item(container: Any, key: Any) -> Any:
    """Look up an item in a mapping, list or string, returning ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, (str, list, tuple)) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    if isinstance(container, MessagesView):
        if key != 0 or container.skipped:
            raise TemplateError(MESSAGE_ACCESS_ERROR)
        return container.first
    return None


def _slice(whole: Any, start: int | None, end: int | None) -> Any:
    if not isinstance(whole, MessagesView):
        return whole[start:end]
    if end is not None or (start or 0) < 0:
        raise TemplateError("messages can only be sliced as in messages[1:]")
    return replace(whole, skipped=whole.skipped + (start or 0))


# Operations that only read values.
READ_OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": _get_item,
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "|length": len,
    "|default": lambda value, fallback: fallback if value is None else value,
}

# Operations that allocate new values and count against the budget.
ALLOCATING_OPERATIONS: dict[str, Callable[..., Any]] = {
    "+": operator.add,
    "~": lambda left, right: as_text(left) + as_text(right),
    "[:]": _slice,
    "list": lambda *items: items,
    "|trim": lambda value: as_text(value).strip(),
    "|lower": lambda value: as_text(value).lower(),
    "|upper": lambda value: as_text(value).upper(),
    "|capitalize": lambda value: as_text(value).capitalize(),
    "|join": lambda items, separator="": as_text(separator).join(map(as_text, items)),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
}
