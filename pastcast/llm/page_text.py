"""Main text of web pages by wrappers inferred per host.

A page is read as a tree of block elements.  Pages of one host come from few
templates, so their trees are aligned step by step into one union-free
expression, the host's wrapper: elements missing on some pages become
optional, neighbours of one kind become a repeated group, and text that differs
becomes a slot.  Text that pages have in common at the same place belongs to
the template.  The wrapper ranks the elements that may hold the article; every
page gives the text of the first one that it has.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Generator, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import Any

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.session import save_table

#: Elements inside a line of text; they neither end a block nor shape a template.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no part of an article.
DROPPED = set("head nav header footer aside form button select textarea iframe svg menu dialog".split())
#: A class or id made up of these words marks such a part; ``has-sidebar`` does not.
DROPPED_NAMES = set(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside them in a name and change nothing.
FILLERS = set("area bar block box button buttons consent form group icons item items links list posts section signup slot unit".split())
ARTICLE_NAMES = set("article content entry main post story body text".split())

#: Text belongs to the template if so many different pages of a host, and half of them, have it at the same place.
TEMPLATE_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"'=]+|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)(?:>|\Z)|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
#: An element of a kind ends an open one of the same group.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())


def _events(page: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """(path, text) of every piece of text, and (path, None) where a block begins or ends."""
    path: list[str] = []
    for m in _TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                yield tuple(path), m[0]
            continue
        if tag == "br":
            yield tuple(path), " "
        if tag in INLINE or tag == "br":
            continue
        open_tags = [label.split(".")[0] for label in path]
        if m[2]:
            if tag in open_tags:
                del path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
        elif tag not in VOID:
            ended = _ENDS.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
            while open_tags and open_tags[-1] in ended:
                del path[-1], open_tags[-1]
            names = " ".join("".join(g) for g in _NAME.findall(m[4])).lower()
            path.append(".".join([tag, *sorted(set(re.sub("[0-9.]+", "", names).split()))]))
        yield tuple(path), None


@lru_cache(100_000)
def _dropped(label: str) -> bool:
    tag, *names = label.split(".")
    if tag in DROPPED or tag in ("html", "body", "article", "main"):
        return tag in DROPPED
    parts = (set(re.findall("[a-z]+", name)) - FILLERS for name in names)
    return any(words and DROPPED_NAMES.issuperset(words) for words in parts)


@lru_cache(100_000)
def _article_rank(label: str) -> int:
    """3 for an ``article`` element, 2 for ``main``, 1 for one named like an article, else 0."""
    tag, *names = label.split(".")
    named = tag in ("div", "section", "td") and not ARTICLE_NAMES.isdisjoint(re.findall("[a-z]+", " ".join(names)))
    return 3 if tag == "article" else 2 if tag == "main" else int(named)


def _shown(page: str) -> list[tuple[tuple[str, ...], str | None, bool]]:
    """The events of a page, each with whether it lies outside all dropped elements.

    If no text does, elements around an article are not dropped.
    """
    events = [(path, text, not any(map(_dropped, path))) for path, text in _events(page)]
    if any(shown and text is not None and text.strip() for _, text, shown in events):
        return events

    def in_article(path: tuple[str, ...]) -> bool:
        start = next((k for k, label in enumerate(path) if _article_rank(label) and not _dropped(label)), None)
        return start is not None and not any(map(_dropped, path[start:]))

    return [(path, text, in_article(path)) for path, text, _ in events]


def _run(step: Generator) -> Any:
    """Run a generator that yields the generators it needs the results of; pages may nest deeper than Python calls can."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


# An expression is a list of [label, quantifier, children]; quantifiers are "", "?", "+" and "*".


def _joined(a: str, b: str, repeated: bool = False) -> str:
    optional, many = "?" in a + b or "*" in a + b, repeated or "+" in a + b or "*" in a + b
    return "*" if optional and many else "?" if optional else "+" if many else ""


def _fold(items: list) -> Generator:
    """Turn neighbours of one kind into a repeated group."""
    out: list = []
    for label, quantifier, children in items:
        if out and out[-1][0] == label:
            inner = yield _align(out[-1][2], children)
            out[-1] = [label, _joined(out[-1][1], quantifier, repeated=True), inner]
        else:
            out.append([label, quantifier, children])
    return out


def _align(a: list, b: list) -> Generator:
    if not a and not b:
        return a
    out: list = []
    for kind, i, j, k, n in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:j], b[k:n], strict=True):
                inner = yield _align(x[2], y[2])
                out.append([x[0], _joined(x[1], y[1]), inner])
        else:
            out += [[x[0], _joined(x[1], "?"), x[2]] for x in [*a[i:j], *b[k:n]]]
    return (yield _fold(out))


def align(a: list, b: list) -> list:
    """The expression that covers both: equal elements are matched in order, the others become optional."""
    return _run(_align(a, b))


def _folded(items: list) -> Generator:
    out = []
    for label, quantifier, children in items:
        inner = yield _folded(children)
        out.append([label, quantifier, inner])
    return (yield _fold(out))


def packed(expression: list) -> str:
    """An expression as JSON without nesting: label, quantifier and number of children of each element, parents first."""
    out, todo = [], expression[::-1]
    while todo:
        label, quantifier, children = todo.pop()
        out.append([label, quantifier, len(children)])
        todo += children[::-1]
    return json.dumps(out)


def unpacked(text: str) -> list:
    root: list = []
    open_lists: list[list] = [[root, -1]]
    for label, quantifier, n in json.loads(text):
        while not open_lists[-1][1]:
            open_lists.pop()
        children: list = []
        open_lists[-1][0].append([label, quantifier, children])
        open_lists[-1][1] -= 1
        open_lists.append([children, n])
    return root


def _text_key(path: tuple[str, ...], text: str) -> int:
    """A signed 64-bit hash of a text and its place."""
    return xxhash.xxh3_64_intdigest("\n".join([*path, " ".join(text.split())]).encode("utf-8", "surrogatepass")) - (1 << 63)


def page_expression(page: str, template: frozenset[int] = frozenset()) -> list:
    """The template expression of one page; ``#`` is a text slot, and texts of the ``template`` are none."""
    root: list = []
    nodes: list[tuple[str, list]] = []
    for path, text, shown in _shown(page):
        if not shown or (text is not None and not text.strip()):
            continue
        same = 0
        while same < min(len(path), len(nodes)) and nodes[same][0] == path[same]:
            same += 1
        if text is None and same == len(path) == len(nodes) and path:
            same -= 1
        del nodes[same:]
        for label in path[same:]:
            children: list = []
            (nodes[-1][1] if nodes else root).append([label, "", children])
            nodes.append((label, children))
        if text is not None and not (template and _text_key(path, text) in template):
            (nodes[-1][1] if nodes else root).append(["#", "", []])

    return _run(_folded(root))


def article_paths(wrapper: list) -> list[list[str]]:
    """The labels down to each element that may hold the article, best first.

    An ``article`` or ``main`` element wins, then one named like an article,
    then the one with the most text blocks directly inside; the shallowest
    and first of equals.
    """
    found: list[tuple[tuple[int, int, int], list[str]]] = []

    todo = [(item, []) for item in wrapper[::-1]]
    while todo:
        (label, _, children), path = todo.pop()
        if label == "#":
            continue
        here, named = [*path, label], _article_rank(label)
        slots = sum((2 if q in ("+", "*") else 1) for _, q, inner in children if any(x[0] == "#" for x in inner))
        if named or slots:
            found.append(((named, slots, -len(here)), here))
        todo += [(child, here) for child in children[::-1]]
    return [path for _, path in sorted(found, key=lambda x: x[0], reverse=True)]


def article_path(wrapper: list) -> list[str]:
    """The best of ``article_paths``; empty if there is none."""
    return next(iter(article_paths(wrapper)), [])


def _joined_blocks(pieces: list[str]) -> str:
    blocks = "".join(pieces).split("\n\0")
    return " ".join(b for b in (" ".join(html.unescape(block).split()) for block in blocks) if b)


def extract(page: str, articles: list[list[str]], template: frozenset[int] = frozenset()) -> str:
    """The blocks of the first article element that the page has, joined by single spaces.

    A page with none of them gives all its text without frame and template.
    """
    events = _shown(page)
    paths = {path for path, _, _ in events}
    labels = {label for path in paths for label in path}
    starts = {path[:k] for path in paths for k in range(1, len(path) + 1)}
    wanted = next((tuple(a) for a in articles if tuple(a) in starts or a[-1] in labels), None)
    if wanted:
        inside = {path for path in paths if path[: len(wanted)] == wanted or wanted[-1] in path}
        return _joined_blocks([("\n\0" if text is None else text) if shown and path in inside else "\n\0" for path, text, shown in events])
    own = [(text is not None and shown and _text_key(path, text) not in template, text) for path, text, shown in events]
    return _joined_blocks([text if is_own else "\n\0" for is_own, text in own])


def _host(url: str = "url") -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _expressions(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([packed(page_expression(p or "", _template(t))) for p, t in zip(pages, templates, strict=True)], dtype=object)


def _template(keys: Iterable[int] | None) -> frozenset[int]:
    return frozenset(() if keys is None else map(int, keys))


def _text_keys(pages: pd.Series) -> pd.Series:
    def keys(page: str) -> list[int]:
        return sorted({_text_key(path, text) for path, text, shown in _shown(page) if shown and text is not None and text.strip()})

    return pd.Series([keys(p or "") for p in pages], dtype=object)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the keys of the texts that belong to a host's template; pages with equal texts count once."""
    found = pages.select(_host().alias("host"), F.pandas_udf(_text_keys, "array<long>")("html").alias("keys")).distinct()
    counts = found.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("key")).groupBy("host", "key").count()
    counts = save_table(counts.where(F.col("key").isNull() | (F.col("count") >= TEMPLATE_PAGES)), "page-texts")
    hosts = counts.where("key is null").select("host", F.col("count").alias("pages"))
    common = F.collect_list(F.when(F.col("key").isNotNull() & (2 * F.col("count") >= F.col("pages")), F.col("key")))
    return counts.join(hosts, "host").groupBy("host").agg(common.alias("template"))


def _align_group(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper: list = []
    for k, expression in enumerate(sorted(rows.expression)):
        wrapper = align(wrapper, unpacked(expression)) if k else unpacked(expression)
    return rows.head(1).assign(expression=packed(wrapper))


def host_wrappers(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """(host, expression): the wrapper that covers all pages of a host.

    Equal page expressions are merged first; a host's remaining ones are
    aligned in up to 64 groups, and then the groups.
    """
    placed = pages.select("html", _host().alias("host")).join(templates, "host")
    found = placed.select("host", F.pandas_udf(_expressions, "string")("html", "template").alias("expression")).distinct()
    found = found.withColumn("part", F.pmod(F.xxhash64("expression"), F.lit(64)).cast("int"))
    parts = found.groupBy("host", "part").applyInPandas(_align_group, found.schema)
    return parts.withColumn("part", F.lit(0)).groupBy("host").applyInPandas(_align_group, found.schema).select("host", "expression")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  Null and empty pages have an
    empty text.  Pages without a host share one wrapper.
    """
    templates = save_table(host_templates(pages), "page-templates")
    articles = F.pandas_udf(lambda w: w.map(lambda x: json.dumps(article_paths(unpacked(x)))), "string")
    wrappers = host_wrappers(pages, templates).select("host", articles("expression").alias("articles"))
    rules = save_table(wrappers.join(templates, "host"), "wrappers")

    def texts(html_pages: pd.Series, articles: pd.Series, templates: pd.Series) -> pd.Series:
        ranked = {a: json.loads(a) for a in articles.unique()}
        rows = zip(html_pages, articles, templates, strict=True)
        return pd.Series([extract(p or "", ranked[a], _template(t)) for p, a, t in rows], dtype=object)

    placed = pages.select("page_id", "url", "html", _host().alias("host")).join(rules, "host")
    text = placed.select("page_id", "url", F.pandas_udf(texts, "string")("html", "articles", "template").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
