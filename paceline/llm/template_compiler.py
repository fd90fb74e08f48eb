"""Compile chat templates into nested closures, with constant folding.

Templates are sandboxed by design: no Python source is generated or evaluated, ``a.b`` is always a
key lookup, and only the operations in ``template_values`` are allowed. Memory and run time are
bounded by charging allocations, output and loop iterations against a budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from paceline.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Emit,
    Expression,
    For,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    parse,
)
from paceline.llm.template_values import (
    ALLOCATING_OPERATIONS,
    READ_OPERATIONS,
    MESSAGE_ACCESS_ERROR,
    Budget,
    MessagesView,
    apply_with_budget,
    as_text,
)

# Base character budget for compilation and for each turn. A turn also gets BUDGET_PER_CHAR times
# the combined length of its own message and the first message.
BUDGET_CHARS = 2**20
BUDGET_PER_CHAR = 32

# Budget cost, in characters, of running one loop iteration or folding one expression.
_STEP_CHARS = 16
# Not a valid identifier, so templates cannot reference it.
_BUDGET_KEY = "<budget>"


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of its ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Scope = dict[str, Any]
Step = Callable[[Scope, RenderBuffer], None]
# Maps each name in scope to a Constant, or to a Name if its value is only known at render time.
StaticBindings = dict[str, Constant | Name]


class Template:
    """A compiled template: a prologue, one top-level loop over ``messages``, and an epilogue.

    Inside the loop, each message exposes ``role`` and ``content``, and ``loop`` exposes ``index``,
    ``index0``, ``first``, ``last`` and ``length``. Variables set in a loop are scoped to one
    iteration. To support system prompts, ``messages[0]`` can be read anywhere and the loop may
    iterate over ``messages[1:]``. A turn's text therefore depends on no other turn except the
    first, so long conversations can be rendered in chunks. Exceeding the budget raises
    ``TemplateError``.
    """

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None) -> None:
        self._constants = dict(constants or {})
        try:
            self._compile(parse(source))
        except RecursionError as error:
            raise TemplateError("the template is nested too deeply") from error

    def render(
        self,
        messages: Sequence[dict[str, str]],
        offset: int = 0,
        total: int | None = None,
        first_turn: dict[str, str] | None = None,
    ) -> RenderBuffer:
        """Render a conversation of ``total`` turns, or a chunk of it starting at turn ``offset``.

        If ``reads_first_turn`` is true, chunks after the first require ``first_turn``.
        """
        total = len(messages) if total is None else total
        first_turn = messages[0] if messages and offset == 0 else first_turn
        base_budget = BUDGET_CHARS + _message_budget(first_turn or {})
        out = RenderBuffer()
        scope = {
            **self._constants,
            "messages": MessagesView(first_turn, total),
            _BUDGET_KEY: Budget(base_budget),
        }
        self._opening(scope, out if offset == 0 else RenderBuffer())
        if not isinstance(turns := self._turns(scope), MessagesView):
            raise TemplateError("the top-level loop does not run over messages")
        for index, message in enumerate(messages, offset - turns.skipped):
            if index >= 0:
                turn_scope = {
                    self._message: message,
                    _BUDGET_KEY: Budget(base_budget + _message_budget(message)),
                }
                self._turn(
                    {
                        **scope,
                        **turn_scope,
                        "loop": _build_loop_context(index, len(turns)),
                    },
                    out,
                )
        if offset + len(messages) == total:
            self._closing(scope, out)
        return out

    def _compile(self, tree: Block) -> None:
        aliases, self.reads_first_turn = {"messages"}, False
        for node in _nodes(tree, set()):
            match node:
                case Assign(name, value) if _may_alias_messages(value, aliases):
                    aliases.add(name)
                case Apply("[]", (container, key)) if _may_alias_messages(
                    container, aliases
                ):
                    if key != Constant(0):
                        raise TemplateError(MESSAGE_ACCESS_ERROR)
                    self.reads_first_turn = True
        is_turn_loop = [
            isinstance(node, For) and _may_alias_messages(node.items, aliases)
            for node in tree
        ]
        if sum(is_turn_loop) != 1:
            raise TemplateError(
                "a template needs exactly one top-level loop over messages"
            )
        loop_pos = is_turn_loop.index(True)
        budget = Budget(BUDGET_CHARS)
        bindings: StaticBindings = {
            name: Constant(value) for name, value in self._constants.items()
        }
        bindings["messages"], self._message = Name("messages"), tree[loop_pos].name
        self._opening = _compile_step(fold_constants(tree[:loop_pos], bindings, budget))
        self._turns = _compile_expression(
            _fold_expression(tree[loop_pos].items, bindings, budget)
        )
        self._turn = _compile_step(
            fold_constants(
                tree[loop_pos].body,
                _bind_loop_variables(bindings, self._message),
                budget,
            )
        )
        self._closing = _compile_step(
            fold_constants(tree[loop_pos + 1 :], bindings, budget)
        )


def fold_constants(
    block: Block, bindings: StaticBindings, budget: Budget | None = None
) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text.

    ``bindings`` is updated in place with the block's assignments.
    """
    folded: list[Statement] = []
    budget = budget or Budget(BUDGET_CHARS)
    for statement in block:
        for result in _fold_statement(statement, bindings, budget):
            match folded[-1:], result:
                case [Emit(Constant(previous))], Emit(Constant(current)):
                    budget.spend(len(as_text(current)))
                    folded[-1] = Emit(Constant(as_text(previous) + as_text(current)))
                case _:
                    folded.append(result)
    return tuple(folded)


def _fold_statement(
    statement: Statement, bindings: StaticBindings, budget: Budget
) -> Block:
    match statement:
        case Emit(value):
            return (Emit(_fold_expression(value, bindings, budget)),)
        case Assign(name, value):
            value = _fold_expression(value, bindings, budget)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Assign(name, value),)
        case Generation(body):
            return (Generation(fold_constants(body, bindings, budget)),)
        case For(name, items, body):
            items = _fold_expression(items, bindings, budget)
            return (
                For(
                    name,
                    items,
                    fold_constants(body, _bind_loop_variables(bindings, name), budget),
                ),
            )
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings, budget)
            if isinstance(test, Constant):
                return fold_constants(
                    then if test.value else otherwise, bindings, budget
                )
            branch_scopes = dict(bindings), dict(bindings)
            result = If(
                test,
                fold_constants(then, branch_scopes[0], budget),
                fold_constants(otherwise, branch_scopes[1], budget),
            )
            branch_bindings = [
                binding for scope in branch_scopes for binding in scope.items()
            ]
            changed = [
                name
                for name, value in branch_bindings
                if value is not bindings.get(name)
            ]
            bindings.update({name: Name(name) for name in changed})
            return (result,)


def _fold_expression(
    value: Expression, bindings: StaticBindings, budget: Budget
) -> Expression:
    budget.spend(_STEP_CHARS)
    match value:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"{name!r} is not defined here")
            return bindings[name]
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings, budget)
            if isinstance(test, Constant):
                return _fold_expression(
                    then if test.value else otherwise, bindings, budget
                )
            return Conditional(
                test,
                *(
                    _fold_expression(branch, bindings, budget)
                    for branch in (then, otherwise)
                ),
            )
        case Apply(
            "is defined" | "|default" as presence_check, (Name(name), *rest)
        ) if (name not in bindings):
            return _fold_expression(
                Apply(presence_check, (Constant(None), *rest)), bindings, budget
            )
        case Apply(operation, operands):
            if (
                operation not in READ_OPERATIONS
                and operation not in ALLOCATING_OPERATIONS
            ):
                raise TemplateError(f"the language has no {operation!r}")
            value = Apply(
                operation,
                tuple(_fold_expression(arg, bindings, budget) for arg in operands),
            )
            if all(isinstance(operand, Constant) for operand in value.operands):
                try:
                    return Constant(_compile_expression(value)({_BUDGET_KEY: budget}))
                except (TypeError, ArithmeticError) as error:
                    raise TemplateError(
                        f"cannot apply {operation!r}: {error}"
                    ) from error
    return value


def _nodes(nodes: Iterable[Any], seen: set[int]) -> Iterator[Statement | Expression]:
    """Recursively yield each statement and expression once, in source order."""
    for node in nodes:
        if isinstance(node, tuple):
            yield from _nodes(node, seen)
        elif isinstance(node, Statement | Expression) and id(node) not in seen:
            seen.add(id(node))
            yield node
            yield from _nodes(vars(node).values(), seen)


def _may_alias_messages(value: Expression, aliases: set[str]) -> bool:
    """Return whether an expression may refer to ``messages``, given its known aliases."""
    match value:
        case Name(name):
            return name in aliases
        case Apply("[:]", (container, *_)):
            return _may_alias_messages(container, aliases)
        case Conditional(_, then, otherwise):
            return _may_alias_messages(then, aliases) or _may_alias_messages(
                otherwise, aliases
            )
    return False


def _message_budget(message: Mapping[str, str]) -> int:
    return BUDGET_PER_CHAR * sum(map(len, message.values()))


def _bind_loop_variables(bindings: StaticBindings, loop_var: str) -> StaticBindings:
    return {**bindings, loop_var: Name(loop_var), "loop": Name("loop")}


def _compile_expression(value: Expression) -> Callable[[Scope], Any]:
    """Compile an expression into a closure that evaluates it in a given scope."""
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope.get(name)
        case Conditional(test, then, otherwise):
            eval_test, eval_then, eval_else = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: (
                eval_then(scope) if eval_test(scope) else eval_else(scope)
            )
        case Apply(operation, operands) if operation in READ_OPERATIONS:
            apply, evaluators = READ_OPERATIONS[operation], list(
                map(_compile_expression, operands)
            )
            return lambda scope: apply(*[evaluate(scope) for evaluate in evaluators])
        case Apply(operation, operands):
            evaluators = list(map(_compile_expression, operands))
            return lambda scope: apply_with_budget(
                operation,
                [evaluate(scope) for evaluate in evaluators],
                scope[_BUDGET_KEY],
            )


def _compile_step(node: Statement | Block) -> Step:
    """Compile a statement or block into a closure that executes it."""
    match node:
        case Emit(value):
            return _compile_emit(_compile_expression(value))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, out: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            eval_test = _compile_expression(test)
            run_then = _compile_step(then)
            run_else = _compile_step(otherwise)
            return lambda scope, out: (run_then if eval_test(scope) else run_else)(
                scope, out
            )
        case For(name, items, body):
            return _compile_loop(name, _compile_expression(items), _compile_step(body))
        case Generation(body):
            return _compile_generation(_compile_step(body))
    steps = list(map(_compile_step, node))

    def run_all(scope: Scope, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return steps[0] if len(steps) == 1 else run_all


def _compile_emit(evaluate: Callable[[Scope], Any]) -> Step:
    def run(scope: Scope, out: RenderBuffer) -> None:
        scope[_BUDGET_KEY].spend(len(text := as_text(evaluate(scope))))
        out.write(text)

    return run


def _compile_loop(name: str, eval_items: Callable[[Scope], Any], body: Step) -> Step:
    def run(scope: Scope, out: RenderBuffer) -> None:
        items = eval_items(scope) or ()
        scope[_BUDGET_KEY].spend(_STEP_CHARS * len(items))
        for index, item in enumerate(items):
            body(
                {**scope, name: item, "loop": _build_loop_context(index, len(items))},
                out,
            )

    return run


def _compile_generation(body: Step) -> Step:
    def run(scope: Scope, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        body(scope, out)
        out.spans[num_prior_spans:] = [(start, out.length)]

    return run


def _build_loop_context(index: int, total: int) -> dict[str, int]:
    """Build the ``loop`` variable for one iteration."""
    boundary_flags = {"first": index == 0, "last": index == total - 1}
    return {"index0": index, "index": index + 1, "length": total, **boundary_flags}
