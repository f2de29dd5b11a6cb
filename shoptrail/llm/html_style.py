"""Resolve an element's display properties from embedded style sheets and ``style`` attributes.

A rule is *unconditional* (``is_certain``) if it selects only by tag, class and id. Any other rule
depends on context such as the screen, pointer state or ancestors. Conditional rules never hide
text, but they can reveal text hidden by an unconditional rule.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from shoptrail.llm.html_tree import Element

_HIDDEN_VALUES = frozenset({"collapse", "hidden", "none"})
_ATTRIBUTE_SPECIFICITY = (1 << 30, 0, 0)

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_CONDITION = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]")
_NAME = re.compile(r"([.#:]?)((?:\\.|[\w-])++)")
_SIMPLE_SELECTOR = re.compile(r"(?:\*|[.#]?(?:\\.|[\w-])++)++")


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in cascade order, with the highest precedence last."""

    is_important: bool
    specificity: tuple[int, int, int]
    place: int
    name: str
    value: str
    is_certain: bool


class StyleSheet:
    """The CSS rules from all ``style`` elements in a page."""

    def __init__(self, root: Element) -> None:
        self._rules: dict[str, list[tuple[set[str], list[_Declaration]]]] = defaultdict(
            list
        )
        self._known: dict[tuple, dict[str, str]] = {}
        self._declarations = 0
        for sheet in root.find_all("style", outside={"template"}):
            media = sheet.attributes.get("media", "").strip().lower()
            for selectors, body, is_nested in _iter_css_blocks("".join(sheet.children)):
                self._add_rule(
                    selectors, body, not is_nested and media in ("", "all", "screen")
                )

    def declared_for(self, element: Element) -> dict[str, str]:
        """Return the ``display``, ``visibility`` and ``white-space`` properties set on an element."""
        if not self._rules and "style" not in element.attributes:
            return {}
        cache_key = (
            element.tag,
            *(element.attributes.get(attr, "") for attr in ("id", "class", "style")),
        )
        if cache_key not in self._known:
            self._known[cache_key] = self._cascade(*cache_key)
        return self._known[cache_key]

    def _cascade(
        self, tag: str, element_id: str, classes: str, inline_style: str
    ) -> dict[str, str]:
        names = {"*", tag, f"#{element_id}", *(f".{name}" for name in classes.split())}
        matched_declarations = list(
            self._parse(
                _COMMENT_OR_STRING.sub("", inline_style), _ATTRIBUTE_SPECIFICITY, True
            )
        )
        for name in names & self._rules.keys():
            for required_names, declarations in self._rules[name]:
                matched_declarations += declarations if required_names <= names else []
        properties = {}
        for *_, name, value, is_unconditional in sorted(matched_declarations):
            if is_unconditional:
                properties[name] = value
            elif value not in _HIDDEN_VALUES and properties.get(name) in _HIDDEN_VALUES:
                del properties[name]
        return properties

    def _add_rule(self, selectors: str, body: str, always_applies: bool) -> None:
        if not _DECLARATION.search(body.lower()):
            return
        selectors = _CONDITION.sub(":", selectors)
        is_plain_rule = always_applies and "(" not in selectors
        for selector in map(str.strip, selectors.split(",")):
            prefix_counts = Counter(prefix for prefix, _ in _NAME.findall(selector))
            specificity = (
                prefix_counts["#"],
                prefix_counts["."] + selector.count(":"),
                prefix_counts[""],
            )
            is_unconditional = (
                is_plain_rule and _SIMPLE_SELECTOR.fullmatch(selector) is not None
            )
            required_names = _subject_names(selector)
            rule = required_names, list(
                self._parse(body, specificity, is_unconditional)
            )
            # Ids sort before classes and tags, so each rule is indexed by its most selective name type.
            self._rules[min(required_names, default="*")].append(rule)

    def _parse(
        self, body: str, specificity: tuple, is_unconditional: bool
    ) -> Iterator[_Declaration]:
        for name, value, important in _DECLARATION.findall(body.lower()):
            self._declarations += 1
            yield _Declaration(
                bool(important),
                specificity,
                self._declarations,
                name,
                value,
                is_unconditional,
            )


def _iter_css_blocks(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each CSS block's prelude (selectors or at-rule), its body and whether it is nested."""
    prelude_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2])
        elif prelude_stack:
            yield prelude_stack.pop(), text, bool(prelude_stack)


def _subject_names(selector: str) -> set[str]:
    """Return the tag, ``.class`` and ``#id`` names required on the selector's subject element."""
    return {
        prefix + name.replace("\\", "") if prefix else name.lower()
        for prefix, name in _NAME.findall(_COMBINATOR.split(selector)[-1])
        if prefix != ":"
    }
