"""Main text of web pages by wrapper induction.

Pages of one host share a template. For each host, two of its shortest pages serve
as wrappers, as they show most template and least content. Every other page's tree of
text blocks is aligned with them by simple tree matching. A block of the wrapper
whose text stays the same on most pages is a constant node and belongs to the
template; slots whose text varies are content. Tags and class names have a say only
afterwards: menus, adverts or comments that vary from page to page are not content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: A pair of pages tells template from content only if this share of the text differs; copies tell nothing.
DIFFERENT_SHARE = 0.1
#: Comparisons it takes to find template inside an element marked as the article.
SURE = 4

# Attributes may hold > in quotes. No part can run past the next tag, so markup that never ends costs no more.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements without text or whose text is never shown.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template svg iframe".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements that aren't content.
_ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
#: Words that say so as a whole class, id or role, or as its first or last part.
_ROLES = frozenset("""ad ads adv advert adverts advertisement advertising breadcrumb breadcrumbs comments cookie cookies disqus
    footer menu nav navbar navigation newsletter pagination popup promo sidebar sponsored toolbar""".split())
#: Words that say so as a whole or as the last part only, as in site-header but not in share-price.
_LAST_ROLES = _ROLES | frozenset("""banner comment consent disclaimer header masthead modal notice notices pager promotion related replies
    reply respond search share sharing signup social sponsor subscribe widget complementary contentinfo""".split())
_STORY = frozenset(("article", "main"))
#: Elements that an opening tag ends, up to the nearest container.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th")}
_HOLDERS = frozenset("article aside body div dl footer form header html main nav ol section table td ul".split())


class Node:
    """An element that holds blocks of text, or one block (``text`` is set, no children)."""

    __slots__ = ("tag", "role", "story", "size", "text", "name", "children")

    def __init__(self, tag: str, role: bool = False, text: str | None = None, name: int = 0):
        self.tag, self.role, self.text, self.name = tag, role, text, name
        self.story, self.size, self.children = False, len(text or ""), []


@lru_cache(maxsize=65536)
def _role(tag: str, named: str) -> bool:
    """Whether tag and names say that an element is no content."""
    if tag in _ASIDE:
        return True
    for word in named.lower().split():
        parts = [p for p in re.split(r"[^a-z]+", word) if p]
        if parts and parts[0] not in ("has", "with", "no") and (parts[0] in _ROLES or parts[-1] in _LAST_ROLES):
            return tag not in ("html", "body")
    return False


def page_tree(page: str) -> Node:
    """The blocks of a page. Inline elements vanish into the text around them."""
    top = Node("")
    stack, run, made, opened = [("", top)], [], [], Counter()

    def close_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            made.append((node := Node("#text", text=text, name=xxhash.xxh64_intdigest(text)), stack[-1][1]))
            stack[-1][1].children.append(node)

    def close(k: int) -> None:
        for tag, _ in stack[k:]:
            opened[tag] -= 1
        del stack[k:]

    def open_tag(tag: str, attributes: str) -> None:
        named = " ".join(x[1].strip("\"'") for x in _ATTRIBUTE.findall(attributes)) if "=" in attributes else ""
        role = _role(tag, named)
        if tag in _BLOCKS or role:
            close_run()
            ends = _ENDS.get(tag, ("p",))
            if tag in _BLOCKS and tag not in ("html", "body") and any(opened[e] for e in ends):
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in ends:
                        close(k)
                        break
                    if stack[k][0] in _HOLDERS:
                        break
            made.append((node := Node(tag, role), stack[-1][1]))
            node.story = tag == "h1" or tag in _STORY and not role
            stack[-1][1].children.append(node)
        stack.append((tag, stack[-1][1] if tag not in _BLOCKS and not role else node))
        opened[tag] += 1

    at = 0
    while found := _TOKEN.search(page, at):
        run.append(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if opened[tag]:
                k = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag)
                if stack[-1][1] is not stack[k - 1][1]:
                    close_run()
                close(k)
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in _VOID:
            run.append(" ")
        else:
            open_tag(tag, found[3])
    run.append(page[at:])
    close_run()
    for node, parent in reversed(made):
        parent.size += node.size
        parent.story |= node.story
    return top


def blocks(top: Node) -> Iterator[tuple[Node, bool, bool]]:
    """Blocks in page order: whether tags and names rule them out, and whether they lie in an article.

    A part that holds the headline or article and most of the text is no aside, whatever its name.
    """
    stack = [(top, False, False)]
    while stack:
        node, aside, inside = stack.pop()
        if node.text is not None:
            yield node, aside, inside
            continue
        wraps = node.story and 2 * node.size > top.size and node.tag not in ("nav", "footer", "aside")
        aside = aside or node.role and not wraps or node.tag == "header" and not inside
        inside = inside or node.tag in _STORY
        stack += [(child, aside, inside) for child in reversed(node.children)]


def wrapper_text(top: Node) -> str:
    """A page's tree with the hashes of its blocks, one node a line."""
    lines, stack = [], [(top, 0)]
    while stack:
        node, depth = stack.pop()
        lines.append(f"{depth} {node.tag} {node.name}")
        stack += [(child, depth + 1) for child in reversed(node.children)]
    return "\n".join(lines)


@lru_cache(maxsize=256)
def wrapper_tree(text: str) -> Node:
    """The tree behind ``wrapper_text``; ``size`` of a block is its number in page order."""
    path, number = [], 0
    for line in text.split("\n"):
        depth, tag, name = line.split(" ")
        node = Node(tag, text="" if tag == "#text" else None, name=int(name))
        if tag == "#text":
            node.size, number = number, number + 1
        del path[int(depth):]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


class Level:
    """The nodes of one depth of a wrapper as arrays in page order, with an empty place in front.

    ``start`` grows from parent to parent by more than the children of one can score, so one running
    maximum over ``start`` plus score serves the children of every parent at once.
    """

    def __init__(self, nodes: list[Node], parents: list[int], room: np.ndarray):
        self.nodes, self.parents = [None, *nodes], [-1, *parents]
        self.start = np.concatenate([[0], (np.cumsum(room) - room)[parents]]).astype(np.int32)
        tags = np.array([None, *(n.tag for n in nodes)], object)
        self.same = {tag: (tags == tag).astype(np.int32) for tag in {n.tag for n in nodes}}
        ends = np.cumsum([0, *(len(n.children) for n in nodes)])
        self.last = np.where([False, *(bool(n.children) for n in nodes)], ends, 0)
        self.numbers = {name: k for k, name in enumerate({n.name for n in nodes if n.text is not None}, 1)}
        self.texts = np.array([0, *(self.numbers.get(n.name, 0) for n in nodes)], np.int32)


@lru_cache(maxsize=256)
def _levels(wrapper: Node) -> list[Level]:
    found, nodes, parents = [], [wrapper], [0]
    while nodes:
        found.append((nodes, parents))
        parents = [k for k, n in enumerate(nodes, 1) for _ in n.children]
        nodes = [child for n in nodes for child in n.children]
    levels, below = [], np.zeros(len(found[-1][0]) + 1)
    for depth in range(len(found) - 1, -1, -1):
        nodes, parents = found[depth]
        below = np.bincount(parents, 1 + below[1:], len(found[depth - 1][0]) + 1 if depth else 1)
        levels.append(Level(nodes, parents, 2 * below + 1))
    return levels[::-1]


def _matched(steps: list[tuple[Node, int, int]], levels: list[Level], rows: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Match nodes, children before parents, with all nodes of their depth in the wrapper.

    ``rows[d]`` has the best score of the children so far of the open node above depth d, up to each
    place of the wrapper. Returns that row before and after each node.
    """
    changes = []
    for node, depth, _ in steps:
        level, inner = levels[depth], rows[depth + 1]
        gain = level.same[node.tag]
        if node.text is not None and node.name in level.numbers:
            gain = gain + (level.texts == level.numbers[node.name])
        elif inner is not None:
            gain = gain * (1 + (inner - levels[depth + 1].start).take(level.last))
            rows[depth + 1] = None
        row = level.start if rows[depth] is None else rows[depth]
        new = np.maximum(row[:-1], level.start[1:])
        new += gain[1:]
        rows[depth] = after = row.copy()
        np.maximum(new, row[1:], out=after[1:])
        np.maximum.accumulate(after, out=after)
        changes.append((row, after))
    return changes


def _copies(a: Node, b: Node) -> bool:
    stack = [(a, b)]
    while stack:
        x, y = stack.pop()
        if x.tag != y.tag or x.name != y.name or len(x.children) != len(y.children):
            return False
        stack += zip(x.children, y.children)
    return True


def aligned(page: Node, wrapper: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Score of the best alignment of two trees by simple tree matching, and the blocks that it pairs.

    Two nodes match if their tags are equal and their parents match, in the order of the page. The
    alignment has the most matching nodes; blocks of equal text count twice. Scores are kept for a
    stretch of the page at a time and worked out again for the stretches before, so memory grows with
    the wrapper times the root of the page's length.
    """
    levels = _levels(wrapper)
    if _copies(page, wrapper):
        pairs = [(a, b) for (a, *_), (b, *_) in zip(blocks(page), blocks(wrapper))]
        return sum(len(level.nodes) - 1 for level in levels) + len(pairs), pairs
    steps, stack = [], [(page, 0, -1)]
    while stack:
        node, depth, _ = step = stack.pop()
        if depth + 1 < len(levels):
            tags = levels[depth + 1].same
            stack += [(child, depth + 1, len(steps)) for child in node.children if child.tag in tags]
        steps.append(step)
    stretch = 256 + isqrt(len(steps))
    ends = range(len(steps), 0, -stretch)
    rows, saved = [None] * (len(levels) + 1), []
    for end in ends:
        saved.append(rows[:])
        changes = _matched(steps[max(end - stretch, 0):end][::-1], levels, rows)
    score = int(changes[-1][1][1] - levels[0].start[1])
    found, places = [], {-1: (0, 1)}
    for end in reversed(ends):
        rows = saved.pop()
        first = max(end - stretch, 0)
        if first:
            changes = _matched(steps[first:end][::-1], levels, rows)
        for k, (before, after) in zip(range(first, end), reversed(changes)):
            node, depth, parent = steps[k]
            matched, at = places.get(parent, (0, 0))
            if levels[depth].parents[at] != matched or after[at] == before[at]:
                continue
            at = int(after.searchsorted(after[at]))
            places[parent] = matched, at - 1
            places[k] = at, int(levels[depth].last[at])
            if node.text is not None:
                found.append((node, levels[depth].nodes[at]))
    return score, found[::-1]


def main_text(page: Node, template: set[int] = frozenset()) -> str:
    """Blocks that vary and are no asides, joined by line ends; only those of the article if most of them lie in one.

    ``template`` holds the ids of the blocks that belong to the host's template.
    """
    found = [(node, inside) for node, aside, inside in blocks(page) if not aside and id(node) not in template]
    story = [(node, inside) for node, inside in found if inside]
    if 2 * sum(len(n.text) for n, _ in story) >= sum(len(n.text) for n, _ in found):
        found = story
    return "\n".join(node.text for node, _ in found)


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [wrapper_text(page_tree(page.as_py())) for page in batch.column("html")]
        yield pa.record_batch([batch.column("host"), batch.column("half"), pa.array(texts, pa.string())], ["host", "half", "wrapper"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per wrapper and block, on how many pages its text was the same; block -1 counts the pages."""
    for batch in batches:
        seen: Counter = Counter()
        for host, page, wrappers in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("wrappers").to_pylist()):
            tree = page_tree(page.as_py())
            own = {id(node): len(node.text) for node, aside, _ in blocks(tree) if not aside}
            for number, wrapper in enumerate(wrappers):
                same = [(id(a), b.size) for a, b in aligned(tree, wrapper_tree(wrapper))[1] if a.name == b.name]
                if sum(own.values()) - sum(own.get(a, 0) for a, _ in same) > DIFFERENT_SHARE * sum(own.values()):
                    seen.update([(host, number, -1), *((host, number, b) for _, b in same)])
        columns = list(zip(*((*key, n) for key, n in seen.items()))) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "wrapper", "block", "n"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, host in zip(batch.column("html"), batch.column("template").to_pylist()):
            tree, template = page_tree(page.as_py() or ""), set()
            inside = {id(node) for node, _, story in blocks(tree) if story} if host else ()
            for wrapper in host or ():
                constant = set(wrapper["blocks"])
                template.update(id(a) for a, b in aligned(tree, wrapper_tree(wrapper["wrapper"]))[1]
                                if a.name == b.name and b.size in constant and (wrapper["pages"] >= SURE or id(a) not in inside))
            texts.append(main_text(tree, template))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url`` and ``text``: blocks in page order joined by line
    ends, character references decoded, white space inside a block as one space.
    Null or empty pages have an empty text, repeated rows are separate pages. Pages
    without a usable URL share one template. Two pages of a host are enough to find its
    template, unless they are copies of each other.
    """
    root = output_root(pages.sparkSession)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"),
                        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"))
    named = rows.where("html <> ''").withColumn("name", F.xxhash64("html")).withColumn("half", F.col("name") % 2 == 0)
    size = F.struct(F.length("html").alias("length"), "name")
    # stored, so that its size is known and pages need no shuffle to meet it
    shortest = replace_table(named.groupBy("host", "half").agg(F.min(size).alias("least")).select("host", "half", "least.name"),
                             root, "page_choices")
    chosen = named.join(shortest, ["host", "half", "name"]).select("host", "half", "html").dropDuplicates(["host", "half"])
    wrappers = replace_table(
        chosen.mapInArrow(_wrappers, "host string, half boolean, wrapper string").groupBy("host")
        .agg(F.array_sort(F.collect_list("wrapper")).alias("wrappers")), root, "page_wrappers")
    counts = (named.select("host", "html").join(wrappers, "host")
              .mapInArrow(_compared, "host string, wrapper int, block int, n long").groupBy("host", "wrapper", "block").agg(F.sum("n").alias("n")))
    entry = F.struct("block", "n")
    pages_seen = F.max(F.when(F.col("block") == -1, F.col("n")))
    constant = (counts.groupBy("host", "wrapper").agg(pages_seen.alias("pages"), F.collect_list(entry).alias("seen"))
                .select("host", "wrapper", "pages", F.expr("transform(filter(seen, s -> s.block >= 0 and 2 * s.n > pages), s -> s.block)").alias("blocks"))
                .where(F.size("blocks") > 0))
    template = F.struct("pages", "blocks", F.get("wrappers", F.col("wrapper")).alias("wrapper"))
    templates = replace_table(constant.join(wrappers, "host").groupBy("host").agg(F.collect_list(template).alias("template")), root, "page_templates")
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_extracted, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages and its length."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
