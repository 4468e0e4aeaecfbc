"""Main text of web pages, with boilerplate found by suffix arrays over the pages of a host.

A page's blocks are either furniture by their markup (menus, adverts, forms, comments),
part of an article, or open. The word streams of a host's pages are joined, and their
suffixes sorted by the first ``RUN`` words: equal neighbours from distinct pages are text
that repeats across the site. Blocks covered by such runs are dropped. An article's block
goes only if most pages hold it, as a notice on the whole site; passages that some articles
share are theirs. Articles that would lose nearly all words are copies of each other, and stay.

A host with many pages is dealt out in groups of about ``GROUP`` pages. What most pages of the
host hold, most pages of a group do, too. Runs outside articles may be rare, so the pages that
hold them are counted over the whole host, and each group gets its repeated runs.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import key_bounds, slices, whole_keys
from tonevol.llm.words import mix, word_hashes
from tonevol.session import materialize

GROUP = 300
RUN = 8
PAGES = 3
#: Share of a host's pages that must hold a run before it counts against an article's block.
SITE_WIDE = 0.5
COVERED = 0.8

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
RAW = {"script", "style", "template", "textarea", "title", "iframe", "noscript"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "svg", "menu", "head", "label"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr img".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|footer|header|cookies?|"
    r"notices?|consent|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus)(?:$|[\s_-])", re.I)

#: What also names the layout around an article, as in "layout sidebar-right".
LAYOUT = re.compile(r"sidebar|nav\w*|menu|header|footer|banner", re.I)
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main menu nav ol p pre section table ul".split())

#: VEILED is an article inside an element that is only named like furniture.
OPEN, ARTICLE, VEILED = 0, 1, 2


def page_blocks(page: str) -> tuple[list[str], list[int]]:
    """The blocks of a page that aren't furniture, in order, and whether each is part of an article.

    An article inside an element that is only named like a part of the layout counts if the page has no other.
    """
    blocks, roles, parts, stack = [], [], [], []
    hidden = firm = inside = veiled = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(text)
            roles.append(VEILED if veiled else ARTICLE if inside else OPEN)

    at = 0
    while at < len(page):
        begin = page.find("<", at)
        begin = len(page) if begin < 0 else begin
        if not hidden and begin > at:
            parts.append(page[at:begin])
        if begin == len(page):
            break
        if page.startswith("<!--", begin):
            end = page.find("-->", begin + 4)
            at = len(page) if end < 0 else end + 3
            continue
        tag = TAG.match(page, begin)
        if not tag:
            if page[begin + 1: begin + 2] in ("!", "?", "/"):
                end = page.find(">", begin)
                at = len(page) if end < 0 else end + 1
            else:
                if not hidden:
                    parts.append("<")
                at = begin + 1
            continue
        closing, name, at = tag[1], tag[2].lower(), tag.end()
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            if any(entry[0] == name for entry in reversed(stack)):
                while True:
                    last, (hidden, firm, inside, veiled) = stack.pop()
                    if last == name:
                        break
        elif name not in VOID and not (tag[3].endswith("/") and name == "svg"):
            if name in ENDS_PARAGRAPH and stack and stack[-1][0] == "p":
                _, (hidden, firm, inside, veiled) = stack.pop()
            named = " ".join(filter(None, (x for found in NAMES.findall(tag[3]) for x in found)))
            is_hidden = name in FURNITURE or bool(named and name not in MAIN and name not in ("html", "body") and MARKS.search(named))
            if name in INLINE and not is_hidden or name == "p" and not is_hidden:
                continue
            if is_hidden:
                close()
            stack.append((name, (hidden, firm, inside, veiled)))
            if name in MAIN and hidden and not firm:
                hidden, veiled = False, True
            elif is_hidden:
                hidden, firm = True, firm or name in FURNITURE or bool(MARKS.search(LAYOUT.sub("", named)))
            inside = inside or name in MAIN
    close()
    if VEILED in roles:
        seen = ARTICLE in roles
        kept = [(text, min(role, ARTICLE)) for text, role in zip(blocks, roles) if not (seen and role == VEILED)]
        blocks, roles = [text for text, _ in kept], [role for _, role in kept]
    return blocks, roles


def page_runs(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all runs of ``RUN`` words, each one's number, and by number a first start and how many distinct pages hold it.

    Suffix ranks are doubled from 1 word to ``RUN``; a run doesn't cross a page's end.
    """
    n = len(words)
    if n < RUN:
        return (np.zeros(0, dtype=np.int64),) * 4
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < RUN:
        after = np.full(n, -1, dtype=np.int64)
        after[:-length] = rank[length:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        length *= 2
    whole = np.flatnonzero(pages[: n - RUN + 1] == pages[RUN - 1:])
    _, first, number = np.unique(rank[whole], return_index=True, return_inverse=True)
    held = np.unique(number * (pages.max(initial=0) + 1) + pages[whole])
    return whole, number, whole[first], np.bincount(held // (pages.max(initial=0) + 1), minlength=len(first))


def run_keys(words: np.ndarray, starts: np.ndarray, sites: np.ndarray | int) -> np.ndarray:
    """A hash of the ``RUN`` words from each start and their site."""
    sums = np.asarray(sites, dtype=np.int64).view(np.uint64) + np.zeros(len(starts), dtype=np.uint64)
    for k in range(RUN):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
    return mix(sums).view(np.int64)


def covered_shares(hits: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The share of each block's words that the runs starting at ``hits`` cover."""
    n = int(firsts[-1])
    edges = np.bincount(hits, minlength=n + 1) - np.bincount(hits + RUN, minlength=n + 1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(edges[:n]) > 0)])
    return (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)


def kept_blocks(blocks: list[str], roles: list[int], sizes: np.ndarray, drop: np.ndarray) -> list[str]:
    """A page's blocks without the dropped ones; articles of which too little would be left stay whole."""
    article = np.array(roles, dtype=int) == ARTICLE
    if sizes[article & ~drop].sum() <= (1 - COVERED) * sizes[article].sum():
        drop = drop & ~article
    return [x for x, gone in zip(blocks, drop) if not gone]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [page_blocks(x or "") for x in batch["html"].to_pylist()]
        yield pa.record_batch([*(batch[c] for c in ("site", "cell", "page_id", "url")), pa.array([x[0] for x in found], pa.list_(pa.string())),
                               pa.array([x[1] for x in found], pa.list_(pa.int32()))], ["site", "cell", "page_id", "url", "blocks", "roles"])


def _page_words(blocks: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pages' words, each block's first one, and each word's page."""
    words, firsts = word_hashes(pa.array([x for page in blocks for x in page], pa.string()))
    return words, firsts, np.repeat(np.repeat(np.arange(len(blocks)), [len(x) for x in blocks]), np.diff(firsts))


def _site_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a batch hold each run of words that starts outside articles, by site and cell."""
    for batch in slices(batches):
        words, firsts, pages = _page_words(batch["blocks"].to_pylist())
        is_open = np.repeat(batch["roles"].flatten().to_numpy() == OPEN, np.diff(firsts))
        whole = max(len(words) - RUN + 1, 0)
        starts = np.flatnonzero((pages[:whole] == pages[RUN - 1:]) & is_open[:whole])
        page, sites, cells = pages[starts], batch["site"].to_numpy(), batch["cell"].to_numpy()
        runs = run_keys(words, starts, sites[page])
        order = np.lexsort((page, cells[page], runs))
        runs, page = runs[order], page[order]
        new = np.ones(len(runs), dtype=bool)
        new[1:] = (runs[1:] != runs[:-1]) | (page[1:] != page[:-1])
        runs, cell = runs[new], cells[page[new]]
        begins = np.ones(len(runs), dtype=bool)
        begins[1:] = (runs[1:] != runs[:-1]) | (cell[1:] != cell[:-1])
        at = np.flatnonzero(begins)
        yield pa.record_batch([pa.array(runs[at]), pa.array(cell[at]), pa.array(np.diff(np.append(at, len(runs))))], ["run", "cell", "pages"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "cell"):
        bounds = key_bounds(table["cell"].to_numpy())
        texts = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            part = table.slice(a, b - a)
            shared = part.filter(pc.is_valid(part["run"]))
            part = part.filter(pc.is_null(part["run"]))
            blocks, roles, site = part["blocks"].to_pylist(), part["roles"].to_pylist(), part["site"][0].as_py()
            words, firsts, pages = _page_words(blocks)
            starts, number, first, held = page_runs(words, pages)
            wide = held[number] >= max(PAGES, SITE_WIDE * len(blocks))
            if site is not None:
                at = pc.index_in(pa.array(run_keys(words, first, site)), shared["run"].combine_chunks())
                held = np.maximum(held, pc.fill_null(shared["pages"].combine_chunks().take(at), 1).to_numpy(zero_copy_only=False))
            is_article = np.array([kind == ARTICLE for kinds in roles for kind in kinds], dtype=bool)
            drop = np.where(is_article, *(covered_shares(starts[often], firsts) >= COVERED for often in (wide, held[number] >= PAGES)))
            at, sizes = 0, np.diff(firsts)
            for page, kinds in zip(blocks, roles):
                own = slice(at, at + len(page))
                texts.append("\n".join(kept_blocks(page, kinds, sizes[own], drop[own])))
                at += len(page)
        pages_only = table.filter(pc.is_null(table["run"]))
        yield pa.record_batch([pages_only[c].combine_chunks() for c in ("page_id", "url")] + [pa.array(texts, pa.string())],
                              ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every page: its blocks of main text, joined by line feeds.

    Takes ``page_id``, ``url`` and ``html``. White space within a block is one space. A page
    without main text, or with null html, has an empty text; a null url is a host of its own.
    Repeated rows are kept, and count as distinct pages. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html", host.alias("host"))
    # Written first, so that the planner knows this table's size before it decides how to move the pages.
    groups = materialize(named.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("groups")).where("groups > 1"), "hosts")
    dealt = named.join(groups, "host", "left").withColumn(
        "cell", F.xxhash64("host", F.pmod(F.xxhash64("page_id"), F.coalesce("groups", F.lit(1))))).withColumn(
        "site", F.when(F.col("groups").isNotNull(), F.xxhash64("host")))
    blocks = dealt.select("site", "cell", "page_id", "url", "html").mapInArrow(
        _parsed, "site long, cell long, page_id long, url string, blocks array<string>, roles array<int>")
    none = F.lit(None).cast("long")
    if groups.isEmpty():
        rows = blocks.select("*", none.alias("run"), none.alias("pages"))
    else:
        # Large hosts are parsed twice: that takes less than to keep a copy of all pages' blocks.
        runs = materialize(blocks.where("site IS NOT NULL").select("site", "cell", "blocks", "roles").mapInArrow(
            _site_runs, "run long, cell long, pages long"), "runs")
        often = runs.groupBy("run").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= PAGES)
        shared = runs.select("run", "cell").join(often, "run").distinct()
        rows = blocks.unionByName(shared, allowMissingColumns=True)
    return (rows.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_extracted, "page_id long, url string, text string"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length in code points."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
