"""Main text of web pages by inferred page templates (wrappers).

The pages of a host are aligned one after another into a union-free regular
expression over their tags: parts that only some pages have become optional,
equal parts of one parent become a repeated group, and texts become slots, which are
fixed text or data depending on whether pages differ there.  The wrapper then
shows which region of the host's pages holds the article.  Each page gives all its
text but furniture and the fixed texts outside that region.

A page costs one pass in each of the two jobs.  Tasks merge the pages of a host
before anything is shuffled, so a host with a third of all pages sends a few
small wrappers.

Defined cases: null, empty and tagless html give their own text or none; markup
that never closes is closed where the next block begins; an unfinished tag at the end is text; pages with a null url
share a wrapper; whole pages count, however long.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.url_reputation import url_host
from holdfast.sources.workspace import materialize

#: Elements whose content is never text of the page.
HIDDEN = "script style template noscript iframe noembed noframes xmp svg object canvas head title select textarea"
#: Elements whose content is no markup and ends at their own closing tag only.
RAW = "script style textarea title iframe noembed noframes xmp"
#: Elements around navigation, notices and other furniture.
FURNITURE = "nav header footer aside form button dialog menu"
#: Elements of running text, which no class, id or role turns into furniture.
TEXT = "h1 h2 h3 h4 h5 h6 p li dt dd tr td th pre blockquote figcaption caption"
#: Words that mark furniture where a class, id or role consists of them and of words for places.
MARKS = (
    "ad ads advert advertisement banner promo sponsored sponsor cookie cookies consent notice notices alert popup modal "
    "comment comments respond disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs share sharing social related recommended "
    "newsletter subscribe signup login search footer header toolbar pagination pager widget masthead complementary contentinfo"
)
PLACES = "site page main top bottom left right global primary secondary box bar area section block wrap wrapper container inner content list item items links text form button"
INLINE = "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
INLINE += "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd"
VOID = "area base col embed hr input link meta param source track"
ARTICLE = ("article", "main")
#: Elements that no class, id or role turns into furniture.
WHOLE = ("html", "body", *ARTICLE)
#: Elements nested deeper than this give their text to the one at this depth.
DEEPEST = 100
#: Share of the host's data from which a part is its main one, whatever its class says.
MOST = 0.8
#: A host's wrappers from so many tasks are merged before its final merge.
TASKS = 64
#: Elements that end an open element of the same kind, up to the nearest container.
UNCLOSED = "p li dt dd tr td th option"

_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW.split()}
_HIDDEN, _FURNITURE, _MARKS, _INLINE, _VOID, _UNCLOSED = (frozenset(s.split()) for s in (HIDDEN, FURNITURE, MARKS, INLINE, VOID, UNCLOSED))
_UNMARKED, _FURNISHED = frozenset((*WHOLE, *TEXT.split())), _MARKS | frozenset(PLACES.split())
_PARTS = r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(%s)>|<[!?][^>]*+>|([^<]++|<)"""
_TOKEN = re.compile(_PARTS % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", re.S)
#: For pages with a quote that never closes: tags end at the next bracket.
_UNQUOTED = re.compile(_PARTS % "[^>]*+", re.S)
_TAG = re.compile("</?[a-zA-Z]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(_NAMES.pattern.replace("class|id|role", "class"), re.I)
_DIGIT = re.compile(r"\d")
_WORDS = re.compile(r"[a-z]+")


class Node:
    """An element of a page: its label, its text blocks and its child elements in page order."""

    __slots__ = ("label", "tag", "parts")

    def __init__(self, tag: str, label: str) -> None:
        self.tag, self.label, self.parts = tag, label, []


def _is_furniture(name: str) -> bool:
    """Whether a class, id or role says furniture and nothing else: cookie-notice does, notice-period doesn't."""
    words = _WORDS.findall(name.lower())
    return not _MARKS.isdisjoint(words) and _FURNISHED.issuperset(words)


def parse(page: str) -> Node:
    """The block elements of a page with their texts; furniture keeps its mark in the label as ``!``."""
    root = Node("", "")
    stack, text, skip = [root], [], None

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                stack[-1].parts.append(words)

    at, last, tokens, opened = 0, page.rfind(">"), _TOKEN, Counter()
    while at <= last:
        token = tokens.match(page, at)
        if token[4] == "<" and _TAG.match(page, at):
            tokens = _UNQUOTED
            token = tokens.match(page, at)
        at = token.end()
        closes, tag, attributes, words = token.groups()
        if tag is None:
            if words and skip is None:
                text.append(words)
            continue
        tag = tag.lower()
        if tag in _CLOSING and not closes and not attributes.endswith("/"):
            end = _CLOSING[tag].search(page, at)
            at = end.start() if end else len(page)
        if skip is not None:
            if closes and tag == skip:
                skip = None
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if closes:
            while opened[tag]:
                opened[stack[-1].tag] -= 1
                if stack.pop().tag == tag:
                    break
            continue
        if tag in _HIDDEN and tag != "head":
            if not attributes.endswith("/"):
                skip = tag
            continue
        if tag in _VOID:
            continue
        if stack[-1].tag == "p" or (tag in _UNCLOSED and stack[-1].tag == tag):
            opened[stack.pop().tag] -= 1
        names = [name for a, b, c in _NAMES.findall(attributes) for name in (a or b or c).split()]
        marked = tag in _FURNITURE or (tag not in _UNMARKED and any(map(_is_furniture, names)))
        kind = _CLASS.search(attributes) if tag not in WHOLE else None
        stable = [w for w in (kind[1] or kind[2] or kind[3] or "").split() if not _DIGIT.search(w)] if kind else []
        node = Node(tag, tag + "".join(f".{name}" for name in stable[:1]) + "!" * marked)
        if len(stack) < DEEPEST:
            stack[-1].parts.append(node)
        else:
            node.parts = stack[-1].parts
        stack.append(node)
        opened[tag] += 1
    if skip is None:
        # No tag can follow the last bracket.
        text.append(page[at:].split("<!--")[0])
    end_block()
    return root


def _digest(*texts: str) -> str:
    return hashlib.blake2b("\n".join(texts).encode(errors="surrogatepass"), digest_size=8).hexdigest() if texts else ""


def wrapper_of(node: Node) -> dict:
    """The wrapper of one page: {label, pages, some (optional), many (repeated), text (digest of the fixed text, or None), size, parts}."""
    own = [p for p in node.parts if isinstance(p, str)]
    made = {"label": node.label, "pages": 1, "some": False, "many": False, "text": _digest(*own), "size": sum(map(len, own)), "parts": []}
    for part in node.parts:
        if not isinstance(part, str):
            add(made["parts"], wrapper_of(part))
    return made


def add(parts: list[dict], part: dict) -> None:
    """Append a part, or fold it into an equal one of the same page as a repeated group."""
    same = next((p for p in parts if p["label"] == part["label"]), None)
    if same is None:
        parts.append(part)
    else:
        align(same, part, repeated=True)
        same["many"] = True


def align(left: dict, right: dict, repeated: bool = False) -> None:
    """Merge the wrapper ``right`` into ``left``, both of the same label and of other pages, or ``repeated`` on one page.

    A part without a partner is optional, and texts that differ between pages
    make their slot a data slot.  Every label stands once in its parent, so a
    wrapper grows with the template and not with the pages.
    """
    left["pages"] = max(left["pages"], right["pages"]) if repeated else left["pages"] + right["pages"]
    left["size"] += right["size"]
    left["many"] |= right["many"]
    left["some"] |= right["some"]
    if repeated:
        left["text"] = _digest(*filter(None, (left["text"], right["text"])))
    elif left["text"] != right["text"]:
        left["text"] = None
    partners = {p["label"]: p for p in left["parts"]}
    for missed in partners.keys() - {p["label"] for p in right["parts"]}:
        partners[missed]["some"] = True
    for part in right["parts"]:
        if part["label"] in partners:
            align(partners[part["label"]], part, repeated)
        else:
            part["some"] = True
            left["parts"].append(part)


def _tag(label: str) -> str:
    return label.split(".")[0].rstrip("!")


def _data(part: dict, marked: bool = False) -> int:
    """Characters in the part's data slots outside furniture, or also in ``marked`` parts; a host's only page has no fixed text yet."""
    own = part["size"] if part["text"] is None or part["pages"] < 3 else 0
    return own + sum(_data(p, marked) for p in part["parts"] if _open(p) or (marked and _doubtful(p)))


def _open(part: dict) -> bool:
    return not part["label"].endswith("!") or part.get("open", False)


def _doubtful(part: dict) -> bool:
    """Whether a part is furniture by its class only, or a form, which may hold a whole page."""
    return _tag(part["label"]) == "form" or _tag(part["label"]) not in _FURNITURE


def unmark(part: dict, total: int, path: str = "") -> list[str]:
    """Open the marked containers that hold most of the host's data, and give their paths."""
    opened = []
    for inner in part["parts"]:
        at = f"{path}/{inner['label']}"
        if not _open(inner) and inner["parts"] and _doubtful(inner) and _data(inner, True) > MOST * total:
            inner["open"] = True
            opened.append(at)
        if _open(inner):
            opened += unmark(inner, total, at)
    return opened


def region(wrapper: dict) -> list[str]:
    """Labels from the root to the element that holds the article: one that says so, or the innermost with most of the data."""
    path, at = [], wrapper
    while True:
        inner = [p for p in at["parts"] if _open(p)]
        if not inner:
            return path
        best = max(inner, key=_data)
        if best["many"] or _data(best) <= MOST * _data(at) or re.match(r"(p|h\d|li|td|pre|blockquote)\b", best["label"]):
            return path
        path.append(best["label"])
        if _tag(best["label"]) in ARTICLE:
            return path
        at = best


def fixed(part: dict, region: list[str], path: str = "") -> list[str]:
    """Paths of the fixed texts outside the region and outside elements that say they are the article."""
    own = [path] if part["text"] and part["pages"] > 2 else []
    for inner in part["parts"]:
        if _open(inner) and _tag(inner["label"]) not in ARTICLE and region != [inner["label"]]:
            own += fixed(inner, region[1:] if region[:1] == [inner["label"]] else [], f"{path}/{inner['label']}")
    return own


def _texts(node: Node, opened: frozenset[str], left_out: frozenset[str], path: str = "") -> list[str]:
    found = []
    for part in node.parts:
        if isinstance(part, str):
            if path not in left_out:
                found.append(part)
        elif not part.label.endswith("!") or f"{path}/{part.label}" in opened:
            found.extend(_texts(part, opened, left_out, f"{path}/{part.label}"))
    return found


def main_text(page: str, opened: list[str], left_out: list[str]) -> str:
    """The page's text outside furniture, without the host's fixed texts around the article."""
    return "\n".join(_texts(parse(page), frozenset(opened), frozenset(left_out)))


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host that a task has pages of."""
    hosts: dict[str, dict] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = wrapper_of(parse(page.as_py() or ""))
            if host in hosts:
                align(hosts[host], own)
            else:
                hosts[host] = own
    yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(map(json.dumps, hosts.values()), pa.string())], ["host", "wrapper"])


def _merged(wrappers: pa.Table) -> dict:
    first, *others = sorted(wrappers["wrapper"].to_pylist())
    merged = json.loads(first)
    for other in others:
        align(merged, json.loads(other))
    return merged


def _merge_some(wrappers: pa.Table) -> pa.Table:
    """One wrapper for a host's wrappers from a group of tasks."""
    return pa.table({"host": wrappers["host"][:1], "wrapper": [json.dumps(_merged(wrappers))]})


def _merge_wrappers(wrappers: pa.Table) -> pa.Table:
    """The host's wrapper, the marked parts that hold its articles, and the fixed texts around them."""
    merged = _merged(wrappers)
    opened = unmark(merged, _data(merged, True))
    inside = region(merged)
    around = fixed(merged, inside) if inside else []
    paths = lambda found: pa.array([found], pa.list_(pa.string()))
    return pa.table({"_host": wrappers["host"][:1], "wrapper": [json.dumps(merged)], "opened": paths(opened), "left_out": paths(around)})


def infer(pages: DataFrame) -> DataFrame:
    """(_host, wrapper, opened, left_out) of every host, from pages of (host, html)."""
    parts = pages.select("host", "html").mapInArrow(_merge_pages, "host string, wrapper string")
    grouped = parts.withColumn("tasks", F.floor(F.spark_partition_id() / TASKS)).groupBy("host", "tasks")
    return grouped.applyInArrow(_merge_some, "host string, wrapper string").groupBy("host").applyInArrow(_merge_wrappers, "_host string, wrapper string, opened array<string>, left_out array<string>")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page of (page_id, url, html)."""
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = materialize(infer(hosted), "wrappers").select("_host", "opened", "left_out")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", *(of.as_py() or [] for of in host)) for page, *host in zip(*batch.columns[2:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = hosted.join(wrappers, hosted["host"] == wrappers["_host"], "left").select("page_id", "url", "html", "opened", "left_out")
    return joined.mapInArrow(run, "page_id long, url string, text string")
