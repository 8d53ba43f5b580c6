"""Extract assignments of literals to names from source code and configuration files.

The corpus does not record each text's programming language, so a single lexer handles the common
syntax: ``name = "value"``, ``"name": "value"``, ``name: value``, ``NAME=value``,
``name := other + "value"``, ``name: type = "value"``, ``table["name"] = "value"``,
``name=${OTHER}`` and ``<name>value</name>``. It also handles assignments without an operator:
``setName("value")``, ``put("name", "value")``, ``#define NAME "value"``, ``ENV NAME value``,
``--name value``, passwords in URLs, and entries with separate ``name`` and ``value`` fields. A
value may span multiple lines as an expression or a block. It may also be a list, be unpacked into
multiple names, or contain interpolated variables.
"""

import bisect
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# Prefilter: every assignment contains one of these markers, so other texts and lines skip lexing.
ASSIGNMENT_MARKER_PATTERN = (
    r""":|=|</|\(\s*(?:["'`]|[\w.$]+ ?[+)])|#define |ENV |--\w"""
)

_ASSIGNMENT_MARKER = re.compile(ASSIGNMENT_MARKER_PATTERN)
# A line and its indented continuation lines.
_STATEMENT = re.compile(
    r"""(?: [^\r\n]+
    | (?<=[\\=+(]) \r?\n (?=[ \t])
    | (?<=["']) \r?\n (?=[ \t]+[+"'])
    | (?<=[\[,]) \r?\n (?=[ \t]+["'])
    )+""",
    re.VERBOSE,
)
# A YAML block or multi-line string, matched while each line is a single token or a PEM boundary.
_PEM_BOUNDARY = r"-----[A-Z ]+-----"
_BLOCK_START = re.compile(
    rf"""[ \t]*(?:\w+ )?(?P<name>[\w.-]+) *(?:: *[|>][+-]?|= *(?:["']{{3}}|`)(?:{_PEM_BOUNDARY})?) *"""
)
_BLOCK_LINE = re.compile(
    rf"""\r?\n[ \t]*(?:{_PEM_BOUNDARY}|(?!---)([^\s:"'`]+))(?=["'`\r\n]|\Z)"""
)
_LIST_START = re.compile(r"[ \t]*(?P<name>[\w.-]+): *")
_LIST_ITEM = re.compile(
    r"""\r?\n[ \t]*- +(?P<quote>["']?)(?P<value>[^\s:="']+=*)(?P=quote)(?=[\r\n]|\Z)"""
)
_MULTI_ASSIGNMENT = re.compile(
    r"[ \t]*(?:[a-z]+ )?[(\[]?(?P<names>[\w.$]+(?: *, *[\w.$]+)+)[)\]]? *:?=(?![=>])"
)
_COMMA = re.compile(r"""["'`]?\s*,""")
# Placeholders: _INTERPOLATION applies to ordinary strings, _FORMAT_PLACEHOLDER to format strings.
_FORMAT_FIELD = r"\{ ?([\w.]*)(?:[^{}\w.][^{}]*)?\}"
_INTERPOLATION = re.compile(
    rf"[$#]{_FORMAT_FIELD}|\$?\{{{_FORMAT_FIELD}\}}|(?<![\w$])\$([A-Z][A-Z_]+)\b"
)
_FORMAT_PLACEHOLDER = re.compile(_FORMAT_FIELD)
_FORMAT_STRING_PREFIXES = ('f"', "f'", '$"')
_TOKEN = re.compile(
    r"""
      (?<!\w) [bfru]{0,2} (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*) (?P=quote)
    | <(?P<tag>[\w.-]+)> (?P<element>[^<>]+) </(?P=tag)>
    | \$ \{? (?P<variable>[^\W\d][\w.]*) \}?
    | :// [^\s:/@]* : (?!\$) (?P<url_password>[^\s/@?"']+) (?=@)
    | (?P<comparison>[=!<>]==? | :: | ://)
    | (?P<operator>:= | => | [:=])
    | (?P<word>\w[\w.-]*)
    | (?P<other>\\[^\r\n] | [^\s\]\\])
    """,
    re.VERBOSE,
)
_BARE_VALUE = re.compile(r"""[^\s"'`,;&?<>(){}\[\]]+""")
_RECEIVER_PREFIX = re.compile(r"^(?:self|this|cls)\.")
_STRING_TYPES = {"str", "string", "String", "bytes", "Final"}
# Prefixes that introduce a whitespace-separated name and value.
_DIRECTIVES = ("#define ", "ENV ", " --")
_SPACED_VALUE = re.compile(r"[ \t]+[^\s:=]")
# Setters include the target name in the method name; keyed calls take it as the first argument.
_SETTER = re.compile(r"(?:set|Set|with|With)[A-Z_]\w*")
_KEYED_CALL = re.compile(r"define|env|fetch|put|[gs]et\w*", re.IGNORECASE)


class Token(NamedTuple):
    """A token with code point offsets. Value tokens are ``string``, ``bare`` or ``variable``."""

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A name and its value's ``terms``, which are concatenated or, if ``is_list``, list elements."""

    name: str
    terms: list[Token]
    is_list: bool = False


_EMPTY_TOKEN = Token("", "", 0, 0)


def parse_assignments(
    text: str, sensitivity: Callable[[str], float]
) -> list[Assignment]:
    """Return all assignments in ``text`` in source order. Runs in linear time."""
    assignments = []
    for name, terms, is_list in _merge_key_value_entries(
        _iter_assignments(text), sensitivity
    ):
        parts = [part for term in terms for part in _pieces(text, term)]
        assignments.append(Assignment(_RECEIVER_PREFIX.sub("", name), parts, is_list))
    return assignments


def _pieces(text: str, term: Token) -> Iterator[Token]:
    """Split a string term into literals and interpolated variables; yield other terms unchanged."""
    start = term.start
    if term.kind == "string":
        has_format_prefix = text.endswith(_FORMAT_STRING_PREFIXES, 0, start)
        pattern = (
            _FORMAT_PLACEHOLDER
            if has_format_prefix or text.startswith(".format(", term.end + 1)
            else _INTERPOLATION
        )
        for match in pattern.finditer(text, start, term.end):
            yield Token("string", text[start : match.start()], start, match.start())
            yield Token(
                "variable",
                _RECEIVER_PREFIX.sub("", match[match.lastindex]),
                *match.span(),
            )
            start = match.end()
    yield (
        term
        if start == term.start
        else Token("string", text[start : term.end], start, term.end)
    )


def _iter_assignments(text: str) -> Iterator[Assignment]:
    for statement in _STATEMENT.finditer(text):
        start, end = statement.span()
        if header := _BLOCK_START.fullmatch(text, start, end):
            yield Assignment(header["name"], list(_parse_block_lines(text, end)))
        elif header := _LIST_START.fullmatch(text, start, end):
            yield Assignment(
                header["name"], list(_parse_list_items(text, end)), is_list=True
            )
        else:
            yield from _parse_statement(text, start, end)


def _parse_list_items(text: str, position: int) -> Iterator[Token]:
    while item := _LIST_ITEM.match(text, position):
        position = item.end()
        yield Token(
            "string" if item["quote"] else "bare", item["value"], *item.span("value")
        )


def _parse_block_lines(text: str, position: int) -> Iterator[Token]:
    while line := _BLOCK_LINE.match(text, position):
        position = line.end()
        if line[1]:
            yield Token("string", line[1], *line.span(1))


def _merge_key_value_entries(
    assignments: Iterable[Assignment], sensitivity: Callable[[str], float]
) -> list[Assignment]:
    """Merge a sensitive ``name`` or ``key`` entry with the ``value`` entry directly after it."""
    merged = []
    for assignment in assignments:
        if assignment.name.lower() == "value" and merged:
            prev_name, prev_terms, _ = merged[-1]
            if (
                prev_name.lower() in ("name", "key")
                and len(prev_terms) == 1
                and sensitivity(prev_terms[0].text)
            ):
                merged[-1] = assignment._replace(name=prev_terms[0].text)
                continue
        merged.append(assignment)
    return merged


def _parse_statement(text: str, start: int, end: int) -> Iterator[Assignment]:
    """Yield the assignments in a single statement."""
    if not _ASSIGNMENT_MARKER.search(text, start, end):
        return
    tokens = []
    for match in _TOKEN.finditer(text, start, end):
        kind = match.lastgroup
        tokens.append(Token(kind, match[kind], *match.span(kind)))
        if kind in ("element", "url_password"):
            yield Assignment(match["tag"] or kind, [tokens[-1]._replace(kind="string")])

    consumed_end = start
    multi_match = _MULTI_ASSIGNMENT.match(text, start, end)
    for index, token in enumerate(tokens):
        if token.kind == "string":
            # Connection strings and command lines can contain nested assignments.
            yield from _parse_statement(text, token.start, token.end)
        elif token.start >= consumed_end and (
            name := _find_assignment_target(text, tokens, index)
        ):
            is_unpacking = multi_match and multi_match.end() == token.end
            names = (
                re.findall(r"[\w.]+", multi_match["names"]) if is_unpacking else [name]
            )
            for assignment in _build_assignments(names, text, tokens, index + 1, end):
                consumed_end = (
                    assignment.terms[-1].end if assignment.terms else consumed_end
                )
                yield assignment


def _build_assignments(
    names: list[str], text: str, tokens: list[Token], index: int, line_end: int
) -> list[Assignment]:
    """Bind ``names`` to the value at ``index``: unpacked elements, a list or one expression."""
    first_token = _token_at(tokens, index)
    is_bracketed = first_token.kind == "other" and first_token.text in "[({"
    if is_bracketed or len(names) > 1:
        elements = list(_parse_elements(text, tokens, index + is_bracketed, line_end))
        if len(elements) > 1 and len(names) > 1:
            return list(map(Assignment, names, elements))
        if is_bracketed and (len(elements) > 1 or first_token.text != "("):
            return [
                Assignment(
                    names[-1],
                    [term for element in elements for term in element],
                    is_list=True,
                )
            ]
    return [Assignment(names[-1], list(_parse_terms(text, tokens, index, line_end)))]


def _parse_elements(
    text: str, tokens: list[Token], index: int, line_end: int
) -> Iterator[list[Token]]:
    """Yield the terms of each comma-separated expression, stopping at the next assignment."""
    while _token_at(tokens, index + 1).kind != "operator":
        if not (terms := list(_parse_terms(text, tokens, index, line_end))):
            return
        yield terms
        if not (comma := _COMMA.match(text, terms[-1].end, line_end)):
            return
        index = bisect.bisect_left(tokens, comma.end(), key=lambda token: token.start)


def _find_assignment_target(text: str, tokens: list[Token], index: int) -> str | None:
    """Return the name that the expression after ``tokens[index]`` is assigned to, if any."""
    token = tokens[index]
    if token.kind == "word":
        follows_directive = text.endswith(_DIRECTIVES, 0, token.start)
        return (
            token.text
            if follows_directive and _SPACED_VALUE.match(text, token.end)
            else None
        )
    prev3, prev2, prev1 = (_token_at(tokens, i) for i in range(index - 3, index))
    if token.kind == "operator":
        target = prev3 if prev1.text in _STRING_TYPES and prev2.text == ":" else prev1
        return target.text if target.kind in ("word", "string", "variable") else None
    if token.text == "(" and _SETTER.fullmatch(prev1.text.rpartition(".")[2]):
        return prev1.text
    if (prev2.text, prev1.kind, token.text) == ("(", "string", ","):
        return (
            prev1.text if _KEYED_CALL.fullmatch(prev3.text.rpartition(".")[2]) else None
        )
    return None


def _token_at(tokens: list[Token], index: int) -> Token:
    return tokens[index] if 0 <= index < len(tokens) else _EMPTY_TOKEN


def _parse_terms(
    text: str, tokens: list[Token], index: int, line_end: int
) -> Iterator[Token]:
    """Yield the literals and names of the expression at ``index``, up to its first non-constant."""
    while index < len(tokens):
        token = tokens[index]
        next_token = _token_at(tokens, index + 1)
        if token[:2] == ("other", "(") and next_token.kind == "string":
            index += 1
            continue
        if token.kind in ("string", "variable"):
            yield token
        elif bare_match := _BARE_VALUE.match(text, token.start, line_end):
            if text.startswith(("(", "["), bare_match.end()):
                # Calls and subscripts are not constants, so emit an unresolvable variable.
                yield Token("variable", "()", *bare_match.span())
                return
            yield Token(
                "bare", _RECEIVER_PREFIX.sub("", bare_match[0]), *bare_match.span()
            )
            if bare_match.end() > token.end:
                return
        else:
            return
        if next_token[:2] == ("other", "+") or (token.kind, next_token.text) == (
            "string",
            "%",
        ):
            index += 2
        elif token.kind == "string" and text.startswith(".format(", token.end + 1):
            index += 4
        elif _token_at(tokens, index + 2).kind == "operator":
            return
        elif token.kind == next_token.kind != "word":
            index += 1
        else:
            return
