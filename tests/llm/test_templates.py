"""Test template rendering, constant folding and sandboxing with synthetic chat messages."""

import pytest

from paceline.llm.template_compiler import Template, fold_constants
from paceline.llm.template_syntax import Constant, Emit, Name, TemplateError, parse

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "😀 yes"},
]


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("{{ '[' + m.content | trim | upper + ']' }}", "[HI][😀 YES]"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        ("{{ 1 + loop.index0 % 2 - -1 }}{{ m['role'][-1] }}", "2r3t"),
        (
            "{% if m.role in ['x', 'y'] %}a{% elif loop.first %}b{% else %}c{% endif %}",
            "bc",
        ),
        (
            "{{ m.name or m.name | default('-') }}{{ 'u' not in m.role and 'no u' }}",
            "-False-no u",
        ),
        (
            "{% for n in [1, 2] %}{{ n ~ loop.first }}{% endfor %}{{ loop.index }}",
            "1True2False11True2False2",
        ),
        ("{% set a = 1 %}{% if loop.last %}{% set a = 2 %}{% endif %}{{ a }}", "12"),
        ("a \n {#- note -#} b {{- '}} %}\\n' -}} \n", "ab}} %}\n" * 2),
        ("{{ m.content | tojson }}", '" Hi ""😀 yes"'),
    ],
)
def test_template_renders_expected_text(body, text):
    assert Template(wrap_in_message_loop(body)).render(MESSAGES).text == text


def test_constant_folding_merges_text_and_eliminates_dead_branches():
    source = "a{{ bos | upper ~ (1 + 2) }}{% if not bos %}{{ dead }}{% else %}b{% endif %}{{ x }}"

    folded = fold_constants(parse(source), {"bos": Constant("<s>"), "x": Name("x")})
    assert folded == (Emit(Constant("a<S>3b")), Emit(Name("x")))


def test_generation_spans_use_code_points_and_partial_renders_match_full_render():
    body = (
        "{{ m.content[0] }}{% generation %}{{ m.content }}{{ end }}{% endgeneration %}"
    )
    template = Template(
        "{% set end = eos %}<" + wrap_in_message_loop(body) + ">", {"eos": "$"}
    )

    rendered = template.render(MESSAGES)
    assert [rendered.text[start:end] for start, end in rendered.spans] == [
        " Hi $",
        "😀 yes$",
    ]
    assert rendered.text == "".join(
        template.render([m], n, 2).text for n, m in enumerate(MESSAGES)
    )


def test_sandbox_blocks_python_attribute_access():
    body = "{{ m.__class__ }}{{ m.content.upper }}{{ ''.__class__.__mro__[1] }}{{ m.items }}"

    assert Template(wrap_in_message_loop(body)).render(MESSAGES).text == ""


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m | attr('x') }}"),
        wrap_in_message_loop("{{ undefined }}"),
        wrap_in_message_loop("{{ messages[1] }}"),
        wrap_in_message_loop("{{ m is callable }}"),
        wrap_in_message_loop("{{ " + "(" * 2000 + "1" + ")" * 2000 + " }}"),
        wrap_in_message_loop("{{ '%9999999999d' % 1 }}"),
        wrap_in_message_loop("{{ 9 ** 9 }}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop("{{ [1, }}"),
        wrap_in_message_loop("{% %}"),
        wrap_in_message_loop("") + "{{ 'open",
    ],
)
def test_invalid_templates_are_rejected_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)


@pytest.mark.parametrize("system", [[], [{"role": "system", "content": "Be kind"}]])
def test_partial_renders_read_system_prompt_from_first_turn(system):
    template = Template(
        "{% if messages[0].role == 'system' %}"
        "{% set rules = messages[0]['content'] %}{% set rest = messages[1:] %}"
        "{% else %}{% set rest = messages %}{% endif %}"
        "{% for m in rest %}{{ loop.index0 }}{{ m.role[:1] }}"
        "{{ '<' ~ rules ~ '>' if loop.last and rules is defined }}{% endfor %}"
        "{{ rest | length }}{{ '?' if tools is not defined }}{{ bos | default('') }}"
    )
    messages = system + MESSAGES
    expected = "0u1a" + "<Be kind>" * len(system) + "2?"

    parts = [
        template.render([m], n, len(messages), messages[0]).text
        for n, m in enumerate(messages)
    ]
    assert template.reads_first_turn
    assert template.render(messages).text == "".join(parts) == expected


@pytest.mark.parametrize("start", ["'xy'", "m.content"])
@pytest.mark.parametrize(
    "greedy",
    [
        "{% set a = a ~ a %}" * 40,
        "{% set a = [a, a] %}" * 40,
        "{% set a = a | join(a) %}" * 40,
        "{% set a = a ~ a ~ a ~ a %}" + "{% for _ in a %}" * 20 + "{% endfor %}" * 20,
        "{{ " + "(" * 40 + "m" + " or a)" * 40 + " }}",
    ],
    ids=["text", "list", "join", "loops", "choices"],
)
def test_resource_budget_is_enforced_at_compile_and_render_time(start, greedy):
    with pytest.raises(TemplateError, match="budget"):
        Template(wrap_in_message_loop("{% set a = " + start + " %}" + greedy)).render(
            MESSAGES
        )


def test_resource_budget_scales_with_message_length():
    long_messages = [{"role": "user", "content": "ab" * 2**21}]

    assert (
        Template(wrap_in_message_loop("{{ m.content | upper ~ '.' }}"))
        .render(long_messages)
        .length
        == 2**22 + 1
    )
