"""Reading fields out of stored HTML pages.

Stored pages are not well-formed (unclosed list items, entities, scripts
holding markup-like text), so XML functions cannot read them.  This module
builds a light element tree with the standard library's HTML tokenizer,
closing elements the way browsers do for the cases that matter here, and
answers simple CSS-like selectors on it.  ``select_html`` runs it over a
DataFrame of pages in Arrow batches and returns, per page, the requested
texts, attributes and per-element records as Spark columns; everything after
that is ordinary Spark expressions.

Supported selector syntax: descendant steps separated by spaces, each a tag
name and/or ``.class`` tokens and optional ``[attr]``, ``[attr=value]`` or
``[attr*=value]``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
# Start tags that close an open <p>.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
# Tags that close an open sibling of the same kind, up to the listed boundary.
SIBLING_CLOSE = {"li": {"ul", "ol"}, "option": {"select"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"},
                 "dt": {"dl"}, "dd": {"dl"}}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set(self.attrs.get("class", "").split())

    def iter(self) -> Iterator[Element]:
        """Descendants in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            e = stack.pop()
            yield e
            stack.extend(reversed([c for c in e.children if isinstance(c, Element)]))

    def text(self, skip: frozenset = frozenset()) -> str:
        """Character content of the element and its descendants, stripped.
        Elements whose id is in ``skip`` are left out."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            elif n.tag not in RAW_TEXT and id(n) not in skip:
                stack.extend(reversed(n.children))
        return "".join(parts).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]

    def _close_to(self, i: int) -> None:
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag in SIBLING_CLOSE:
            for i in range(len(self.open) - 1, 0, -1):
                t = self.open[i].tag
                if t == tag:
                    self._close_to(i)
                    break
                if t in SIBLING_CLOSE[tag]:
                    break
        if tag in CLOSES_P:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == "p":
                    self._close_to(i)
                    break
        parent = self.open[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        parent = self.open[-1]
        parent.children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


_STEP = re.compile(r"^(?P<tag>[a-zA-Z0-9_-]*)(?P<classes>(\.[\w-]+)*)(\[(?P<attr>[\w-]+)((?P<op>\*?=)(?P<val>[^\]]*))?\])?$")


@dataclass(frozen=True)
class _Step:
    tag: str
    classes: frozenset
    attr: str | None
    op: str | None
    val: str | None

    def matches(self, e: Element) -> bool:
        if self.tag and e.tag != self.tag:
            return False
        if self.classes and not self.classes <= e.classes:
            return False
        if self.attr is not None:
            if self.attr not in e.attrs:
                return False
            v = e.attrs[self.attr]
            if self.op == "=" and v != self.val:
                return False
            if self.op == "*=" and self.val not in v:
                return False
        return True


def _compile(selector: str) -> list[_Step]:
    steps = []
    for part in selector.split():
        m = _STEP.match(part)
        if not m:
            raise ValueError(f"unsupported selector step {part!r}")
        classes = frozenset(c for c in (m.group("classes") or "").split(".") if c)
        val = m.group("val")
        if val is not None:
            val = val.strip("'\"")
        steps.append(_Step(m.group("tag") or "", classes, m.group("attr"), m.group("op"), val))
    return steps


def select(scope: Element, selector: str) -> list[Element]:
    """Elements under ``scope`` matching a descendant selector, in document order."""
    steps = _compile(selector)
    current = [scope]
    for step in steps:
        seen: set[int] = set()
        found: list[Element] = []
        for s in current:
            for e in s.iter():
                if id(e) not in seen and step.matches(e):
                    seen.add(id(e))
                    found.append(e)
        current = found
    if len(steps) > 1:
        order = {id(e): i for i, e in enumerate(scope.iter())}
        current.sort(key=lambda e: order[id(e)])
    return current


# ------------------------------------------------------------------ fields

@dataclass(frozen=True)
class Text:
    """Text of the first match (NULL when nothing matches)."""
    selector: str
    spark_type = StringType()

    def eval(self, scope: Element):
        m = select(scope, self.selector)
        return m[0].text() if m else None


@dataclass(frozen=True)
class TextWithout:
    """Text of the first match, leaving out its descendants matching ``without``."""
    selector: str
    without: str
    spark_type = StringType()

    def eval(self, scope: Element):
        m = select(scope, self.selector)
        if not m:
            return None
        return m[0].text(frozenset(id(e) for e in select(m[0], self.without)))


@dataclass(frozen=True)
class Texts:
    """Texts of all matches, in document order."""
    selector: str
    spark_type = ArrayType(StringType())

    def eval(self, scope: Element):
        return [e.text() for e in select(scope, self.selector)]


@dataclass(frozen=True)
class Attr:
    """An attribute of the first match (NULL when absent)."""
    selector: str
    name: str
    spark_type = StringType()

    def eval(self, scope: Element):
        m = select(scope, self.selector)
        return m[0].attrs.get(self.name) if m else None


@dataclass(frozen=True)
class Exists:
    selector: str
    spark_type = BooleanType()

    def eval(self, scope: Element):
        return bool(select(scope, self.selector))


@dataclass(frozen=True)
class Count:
    selector: str
    spark_type = IntegerType()

    def eval(self, scope: Element):
        return len(select(scope, self.selector))


@dataclass(frozen=True)
class Each:
    """One record per match, with fields read inside that element."""
    selector: str
    fields: dict = field(default_factory=dict, hash=False)

    @property
    def spark_type(self):
        return ArrayType(StructType([StructField(k, f.spark_type) for k, f in self.fields.items()]))

    def eval(self, scope: Element):
        return [{k: f.eval(e) for k, f in self.fields.items()} for e in select(scope, self.selector)]


def select_html(pages: DataFrame, spec: dict, keep: list[str], html_col: str = "html") -> DataFrame:
    """Evaluate ``spec`` (name -> field) on every page; returns ``keep``
    columns plus one column per spec entry.  Select and filter pages before
    calling this, since rows cross into Python here."""
    schema = StructType(
        [pages.schema[c] for c in keep] + [StructField(k, f.spark_type) for k, f in spec.items()]
    )
    names = list(spec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {c: pdf[c] for c in keep}
            values: dict[str, list] = {k: [] for k in names}
            for html in pdf[html_col]:
                root = parse_html(html)
                for k in names:
                    values[k].append(spec[k].eval(root))
            for k in names:
                out[k] = pd.Series(values[k], index=pdf.index, dtype=object)
            yield pd.DataFrame(out)

    return pages.select(*keep, html_col).mapInPandas(run, schema)
