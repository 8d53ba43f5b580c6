"""Score literals as potential secrets by propagating them through variable assignments.

Assignments form a dependency graph whose leaves are literals. Each assignment is constant-folded
once into a fixed-size summary, because the actual values can double in size with each line. A
literal's score is the maximum score of the literal, or of any value containing it, over all names
that value flows into. An additional use can therefore never lower the score, and the cost is linear
regardless of the shape of the graph.
"""

import functools
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from maltmatch.llm.assignments import Assignment, Token

# Placeholders for secrets, matched against the whole value or by a keyword anywhere in it.
_PLACEHOLDER = re.compile(
    r"none|null|true|false|undefined|required|password|<[^<>]*>|%[\w()]+%?|\{+[^{}]*\}+",
    re.IGNORECASE,
)
_PLACEHOLDER_WORD = re.compile(
    r"change_?me|example|placeholder|redacted|your[_ -]", re.IGNORECASE
)
_IDENTIFIER_LIKE = re.compile(r"(?:[^\W\d]|[.-])+[!:]?")

_CHARACTER_CLASSES = list(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")))

# Patterns that indicate prose, mapped to the score multiplier applied for each match.
_PROSE_PATTERNS = {
    re.compile(r"\A[A-Z][a-z]* [a-z]"): 0.65,
    re.compile(r"[a-z][,.:?!](?: |\Z)"): 0.65,
    re.compile(
        r"\b(?:an?|and|are|at|be|for|in|is|must|not|of|or|the|to|was|with|you)\b"
    ): 0.75,
}

# Values shorter than _SHORT are penalized proportionally; at _LONG, length alone maxes strength.
_SHORT, _LONG = 6, 40


class Value(NamedTuple):
    """The scoring features of a value. Counts are floats to keep their size bounded."""

    length: float = 0.0
    spaces: float = 0.0
    stand_in_length: float = 0.0
    classes: frozenset = frozenset()
    quoted: bool = False
    unlike_prose: float = 1.0

    @classmethod
    def of(cls, literal: Token) -> "Value":
        text = literal.text
        quoted = literal.kind == "string"
        is_placeholder = _PLACEHOLDER.fullmatch(text) or _PLACEHOLDER_WORD.search(text)
        is_placeholder = is_placeholder or (len(text) > 2 and not text.strip(text[0]))
        is_placeholder = is_placeholder or (
            not quoted and _IDENTIFIER_LIKE.fullmatch(text)
        )
        spaces, prose_factor = text.count(" "), 1.0
        if spaces:
            for pattern, multiplier in _PROSE_PATTERNS.items():
                prose_factor *= multiplier ** len(pattern.findall(text))
        classes = frozenset(
            char_class for char_class in _CHARACTER_CLASSES if char_class.search(text)
        )
        return cls(
            len(text),
            spaces,
            len(text) * bool(is_placeholder),
            classes,
            quoted,
            prose_factor,
        )

    def followed_by(self, other: "Value") -> "Value":
        return Value(
            min(self.length + other.length, 1e18),
            min(self.spaces + other.spaces, 1e18),
            min(self.stand_in_length + other.stand_in_length, 1e18),
            self.classes | other.classes,
            self.quoted or other.quoted,
            self.unlike_prose * other.unlike_prose,
        )

    def plausibility(self) -> float:
        """Score from 0 to 1 how much this looks like a secret versus code, prose or a placeholder.

        Short length and spaces lower the score without ruling a value out, because PINs are short
        and passphrases contain spaces.
        """
        strength = min(
            0.3 * self.quoted + self.length / _LONG + 0.15 * len(self.classes), 1
        )
        prose_factor = max(0.9 ** max(self.spaces - 1, 0), 0.7) * self.unlike_prose
        non_placeholder_ratio = 1 - self.stand_in_length / max(self.length, 1)
        return (
            strength
            * min(self.length / _SHORT, 1)
            * prose_factor
            * non_placeholder_ratio
        )


def score_literals(
    assignments: Sequence[Assignment], sensitivity: Callable[[str], float]
) -> dict[tuple[int, int], float]:
    """Return the maximum score of each literal, keyed by ``(start, end)``, omitting zero scores.

    A value's score is its plausibility times the sensitivity of a name it flows into. A name
    resolves to its most recent preceding assignment, falling back to the first later one to support
    forward references in configuration files.
    """
    weights = {
        name: sensitivity(name)
        for name in {assignment.name for assignment in assignments}
    }
    if not any(weights.values()):
        return {}
    graph, literals = _build_dependency_graph(assignments)
    values = _fold_constants(assignments, graph, literals)
    node_weights = _propagate_weights(
        [weights[assignment.name] for assignment in assignments], graph
    )
    scores = _propagate_weights(
        [weight * value.plausibility() for weight, value in zip(node_weights, values)],
        graph,
    )
    scored_literals = sorted(zip(scores[len(assignments) :], literals, strict=True))
    return {
        (literal.start, literal.end): score
        for score, literal in scored_literals
        if score
    }


def _build_dependency_graph(
    assignments: Sequence[Assignment],
) -> tuple[list[list[int]], list[Token]]:
    """Return the adjacency list and the literals. Assignment nodes come first, then literals."""
    scope = {
        assignment.name: node
        for node, assignment in reversed(list(enumerate(assignments)))
    }
    graph, literals = [], []
    for node, assignment in enumerate(assignments):
        graph.append([])
        for term in assignment.terms:
            if term.kind != "string" and term.text in scope:
                graph[node].append(scope[term.text])
            elif term.kind != "variable" and term.text:
                graph[node].append(len(assignments) + len(literals))
                literals.append(term)
        scope[assignment.name] = node
    return graph + [[]] * len(literals), literals


def _fold_constants(
    assignments: Sequence[Assignment], graph: list[list[int]], literals: list[Token]
) -> list[Value]:
    """Compute node values in post-order. Lists and cyclic references evaluate to an empty value."""
    values = [Value()] * len(assignments) + list(map(Value.of, literals))
    visited = set(range(len(assignments), len(values)))
    stack = [(node, False) for node in reversed(range(len(assignments)))]
    while stack:
        node, children_done = stack.pop()
        if children_done and not assignments[node].is_list:
            child_values = (values[child] for child in graph[node])
            values[node] = functools.reduce(Value.followed_by, child_values, Value())
        elif node not in visited:
            visited.add(node)
            stack += [(node, True), *((child, False) for child in graph[node])]
    return values


def _propagate_weights(weights: Sequence[float], graph: list[list[int]]) -> list[float]:
    """Return, for each node, the maximum weight of the node and all nodes that depend on it."""
    max_weights = [0.0] * len(graph)
    for weight, source in sorted(
        ((w, node) for node, w in enumerate(weights) if w), reverse=True
    ):
        stack = [source]
        while stack:
            if not max_weights[node := stack.pop()]:
                max_weights[node] = weight
                stack += graph[node]
    return max_weights
