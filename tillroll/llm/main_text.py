"""The main text of web pages.

Markup tells much of what a page holds: its article, and parts such as menus,
forms or adverts. Long runs of words that stand on several pages of a host, which
otherwise differ, are boilerplate, however they are marked up, unless articles of
other hosts hold them too. Suffix arrays over parts of the pages find such runs, and
their pages are added up for each host over all parts. What is left of the article
once they are gone, or of the page if it marks none, is the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.run_index import suffix_order
from tillroll.llm.tables import stored
from tillroll.llm.url_rules import url_host
from tillroll.llm.words import mix, shingle_hashes, slices, word_hashes
from tillroll.operators.sizing import bounded_broadcast

#: Words of a run that counts as boilerplate once it stands on several pages.
LONG_RUN = 8
#: Different pages that show a run in the midst of a text to be boilerplate, not a quotation.
SPREAD = 3
#: Different articles that show the same of a run inside them.
ARTICLE_SPREAD = 10
#: Words of the short runs whose smallest hash names a run.
SEED_WORDS = 3
#: Pages, and bytes of their text, that one suffix array takes in.
GROUP_PAGES, PART_BYTES = 2_000, 4_000_000
#: Pages whose runs' names one task compares.
TASK_PAGES = 5_000
COUNTED = ["run", "here", "pages", "articles", "outside", "holders"]
_U = np.uint64

MAIN = {"article", "main"}
#: Elements that hold no main text.
ASIDE = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Words in a class, id or role that mark such parts in elements of general use. A class or id may also speak of
#: the layout around an article, so an article or main element inside isn't given up.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "sidebar", "sponsored", "subscribe",
}
#: A class or id that begins so says what a page has or lacks, not what the element is.
LAYOUT = {"has", "no", "not", "with", "without"}
#: Elements whose tags don't end a word.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements without content or end tag.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
#: Elements that may lack their end tag, with the start tags that end them.
ENDED_BY = {
    "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "li": {"li"}, "option": {"optgroup", "option"},
    "td": {"tbody", "td", "tfoot", "th", "tr"}, "th": {"tbody", "td", "tfoot", "th", "tr"}, "tr": {"tbody", "tfoot", "tr"},
    "p": {
        "address", "article", "aside", "blockquote", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
        "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
        "section", "table", "td", "th", "tr", "ul",
    },
}
#: Elements that are only followed where their names mark them.
UNNESTED = INLINE | set(ENDED_BY)


def has_aside_name(attrs: list[tuple[str, str | None]], names: tuple[str, ...]) -> bool:
    """Whether one of the named attributes marks an element that holds no main text."""
    for name, value in attrs:
        for label in (value or "").lower().split() if name in names else ():
            words = re.split(r"[\W_]+", label)
            if words[0] not in LAYOUT and not ASIDE_NAMES.isdisjoint(words):
                return True
    return False


class PageParser(HTMLParser):
    """Collects a page's text by where it stands: in the article (main), aside, or neither (open).

    What only a class or id sets aside is loose, and an article in there is held.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = [("", "open")]
        self.parts: list[tuple[str, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            del self.open[1:]
        if tag not in INLINE:
            self.handle_data(" ")
        while tag in ENDED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        if tag in VOID:
            return
        page = tag in ("html", "body")
        by_role = not page and has_aside_name(attrs, ("role",))
        by_name = not page and has_aside_name(attrs, ("class", "id"))
        if tag in UNNESTED and not by_role and not by_name:
            return
        zone = self.open[-1][1]
        if tag in ASIDE or by_role or (tag == "header" and zone not in ("main", "held")):
            zone = "aside"
        elif tag in MAIN and zone in ("open", "loose"):
            zone = "held" if by_name or zone == "loose" else "main"
        elif by_name:
            zone = "loose" if zone in ("open", "loose") else "aside"
        self.open.append((tag, zone))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.handle_data(" ")
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append((self.open[-1][1], data))


def page_text(html: str | None) -> tuple[str, list[str], list[bool]]:
    """A page's article, and the words outside it with whether they may be main text."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    # Comments and teasers are articles too: held ones count where they are the larger part.
    size = Counter()
    for zone, text in parser.parts:
        size[zone] += len(text.strip())
    names = {"held": "main" if size["held"] > size["main"] else "aside", "loose": "aside"}
    parts = [(names.get(zone, zone), text) for zone, text in parser.parts]
    article = " ".join("".join(text for zone, text in parts if zone == "main").split())
    rest, free, text, last = [], [], "", None
    for zone, data in [*parts, (None, "")]:
        if zone != last and text:
            words = text.split()
            rest += words
            free += [last == "open"] * len(words)
            text = ""
        if zone != "main":
            text, last = text + data, zone
    return article, rest, free


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every `size` neighbours among word hashes; the last ones reach over the end."""
    padded, runs = np.concatenate([words, np.zeros(size - 1, _U)]), np.zeros(len(words), _U)
    for k in range(size):
        runs = runs * _U(0x9E3779B97F4A7C15) + padded[k : k + len(words)]
    return mix(runs)


@dataclass
class Runs:
    """All runs of `size` words in the articles of some pages, then in the rest of each."""

    words: np.ndarray  #: hashes of all words
    bounds: np.ndarray  #: where each article, then each rest, begins among them
    start: np.ndarray  #: first word of every run
    page: np.ndarray
    inside: np.ndarray  #: whether the run stands in the article
    run: np.ndarray  #: the run's hash
    here: np.ndarray  #: the same for equal runs of one host only
    key: np.ndarray  #: the smallest hash of the short runs in it, again of one host only


def page_runs(batch: pa.RecordBatch, size: int) -> Runs:
    texts = pa.concat_arrays([batch.column("article"), batch.column("rest")])
    words, bounds = word_hashes(texts)
    stream = np.repeat(np.arange(len(texts)), np.diff(bounds))
    start = np.flatnonzero(np.arange(len(words)) + size <= bounds[1:][stream])
    page, inside = stream[start] % len(batch), stream[start] < len(batch)
    short = min(SEED_WORDS, size)
    seeds = np.concatenate([run_hashes(words, short), np.zeros(size, _U)])
    key = reduce(np.minimum, (seeds[start + k] for k in range(size - short + 1)))
    run, host = run_hashes(words, size)[start], batch.column("host_hash").to_numpy().view(_U)[page]
    return Runs(words, bounds, start, page, inside, run.view(np.int64), mix(run ^ host).view(np.int64), mix(key ^ host))


def parts_of(batches: Iterator[pa.RecordBatch], most_pages: int) -> Iterator[pa.RecordBatch]:
    """The pages in batches of bounded size."""
    for batch in batches:
        for first, last in slices(pc.binary_join_element_wise(batch.column("article"), batch.column("rest"), " "), PART_BYTES):
            for at in range(first, last, most_pages):
                yield batch.slice(at, min(last - at, most_pages))


def count_runs(runs: Runs, chosen: np.ndarray, home: np.ndarray, mark: np.ndarray, size: int) -> pa.RecordBatch:
    """How many pages of each host hold each of the chosen runs.

    A suffix array over the passages that they make up lists equal runs side by side.
    """
    start = runs.start[chosen]
    reach = np.zeros(len(runs.words) + 1, np.int64)
    np.add.at(reach, start, 1)
    np.add.at(reach, start + size, -1)
    taken = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
    stream = np.searchsorted(runs.bounds, taken, side="right")
    ends = np.append((np.diff(taken) > 1) | (np.diff(stream) > 0), True)[: len(taken)]
    passage = np.cumsum(ends) - ends
    # Each passage ends in a symbol of its own.
    place = np.arange(len(taken)) + passage
    symbols = np.empty(len(taken) + int(ends.sum()), np.int64)
    symbols[place] = np.unique(runs.words[taken], return_inverse=True)[1] + ends.sum()
    symbols[place[ends] + 1] = np.arange(ends.sum())
    row = np.full(len(symbols), -1)
    row[place[np.searchsorted(taken, start)]] = chosen
    suffixes = suffix_order(symbols)[0] if len(symbols) else row
    suffixes = suffixes[row[suffixes] >= 0]
    padded, alike = np.append(symbols, np.full(size, -1)), np.ones(max(len(suffixes) - 1, 0), bool)
    for k in range(size):
        alike &= padded[suffixes[1:] + k] == padded[suffixes[:-1] + k]
    run = np.append(0, np.cumsum(~alike))[: len(suffixes)]
    at = row[suffixes]
    # One row for each page that holds a run: in its article, outside, or both.
    order = np.lexsort((runs.page[at], home[runs.page[at]], run))
    run, at = run[order], at[order]
    page, inside = runs.page[at], runs.inside[at]
    host = home[page]
    new_host = np.append(True, (run[1:] != run[:-1]) | (host[1:] != host[:-1]))[: len(run)]
    first = np.flatnonzero(new_host | np.append(True, page[1:] != page[:-1])[: len(run)])
    if not len(first):
        return pa.RecordBatch.from_pylist([], pa.schema([(name, pa.int64()) for name in COUNTED]))
    within, outside = np.maximum.reduceat(inside, first), np.maximum.reduceat(~inside, first)
    heads = np.flatnonzero(new_host[first])
    sums = (
        runs.run[at[first]][heads], runs.here[at[first]][heads], np.diff(heads, append=len(first)),
        np.add.reduceat(within.astype(np.int64), heads), np.add.reduceat(outside.astype(np.int64), heads),
        np.bitwise_xor.reduceat(mark[page[first]], heads),
    )
    return pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=COUNTED)


def not_copied(pages: np.ndarray, holders: np.ndarray, total: int) -> np.ndarray:
    """Which of a text's repeated runs are not there because most of the text is a copy.

    pages and holders tell how many pages hold each run, and which ones, as a
    number; total counts all runs of the text. What the same pages share is a
    copy if it makes up most of the text. If what is left still does, only the
    runs on so many pages that they don't are boilerplate.
    """
    _, group, sizes = np.unique(holders, return_inverse=True, return_counts=True)
    kept = 2 * sizes[group] <= total
    spread = np.sort(pages[kept])[::-1]
    half = max(total, 0) // 2
    return kept & (pages > spread[half]) if len(spread) > half else kept


def under(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of `length` words lie in runs of `size` words with these starts."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_keys(pages: DataFrame, size: int, group_pages: int) -> tuple[int, np.ndarray]:
    """The number of tasks that compare names, and the sorted names of runs on so many pages of a host that the runs may be boilerplate.

    Only those runs are counted one by one, which most of a page's aren't.
    """
    tasks = 1 + pages.count() // TASK_PAGES

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, group_pages):
            runs = page_runs(part, size)
            new = np.append(True, (runs.key[1:] != runs.key[:-1]) | (np.diff(runs.page) != 0))[: len(runs.key)]
            new |= np.append(True, runs.inside[1:] != runs.inside[:-1])[: len(new)]
            page, key, outside = runs.page[new], runs.key[new], ~runs.inside[new]
            order = np.lexsort((key, page))
            page, key = page[order], key[order]
            heads = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (page[1:] != page[:-1]))[: len(key)])
            if not len(heads):
                continue
            # 31 bits of the name, and whether the page holds it outside its article.
            values = (key[heads] & _U(0xFFFFFFFE)).astype(np.uint32) | np.maximum.reduceat(outside[order], heads)
            task = ((key[heads] >> _U(32)) % _U(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            firsts = np.flatnonzero(np.append(True, np.diff(task[order]) != 0))
            packed = [x.astype(np.uint32).tobytes() for x in np.split(values[order], firsts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(task[order][firsts]), pa.array(packed, pa.binary())], names=["task", "names"])

    def compare(table: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint32))
        heads = np.flatnonzero(np.append(True, np.diff(values >> 1) != 0))
        count = np.diff(heads, append=len(values))
        outside = values[heads + count - 1] & 1 == 1
        often = (count >= ARTICLE_SPREAD) | outside & (count > 1)
        return pa.table({"name": (table.column("task")[0].as_py() << 31) + (values[heads[often]] >> 1).astype(np.int64)})

    named = pages.mapInArrow(name, "task long, names binary").groupBy("task").applyInArrow(compare, "name long")
    return tasks, np.sort(named.toPandas()["name"].to_numpy(np.int64))


def repeated_runs(pages: DataFrame, size: int, group_pages: int) -> DataFrame:
    """The runs that several pages of a host hold, with the numbers of those pages; see count_runs.

    articles and outside are the pages that hold it in their article, and elsewhere.
    """
    tasks, names = repeated_keys(pages, size, group_pages)
    wanted = pages.sparkSession.sparkContext.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, group_pages):
            runs = page_runs(part, size)
            task = ((runs.key >> _U(32)) % _U(tasks)).astype(np.int64)
            chosen = np.flatnonzero(_held((task << 31) + ((runs.key & _U(0xFFFFFFFE)) >> _U(1)).astype(np.int64), wanted.value))
            yield count_runs(runs, chosen, *(part.column(x).to_numpy() for x in ("host_hash", "twin")), size)

    counted = pages.mapInArrow(count, ", ".join(f"{name} long" for name in COUNTED))
    sums = (F.sum(name).alias(name) for name in ("pages", "articles", "outside"))
    found = counted.groupBy("run", "here").agg(*sums, F.bit_xor("holders").alias("holders"))
    return found.where((F.col("articles") >= ARTICLE_SPREAD) | (F.col("outside") > 0) & (F.col("pages") > 1))


def _held(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted runs."""
    found = np.zeros(len(hashes), bool)
    if len(runs):
        # Most hashes are none of them, which their last bits show faster than a search.
        bits = (1 << (16 * len(runs)).bit_length()) - 1
        seen = np.zeros(bits + 1, bool)
        seen[runs & bits] = True
        at = np.flatnonzero(seen[hashes & bits])
        found[at] = runs[np.searchsorted(runs, hashes[at]).clip(max=len(runs) - 1)] == hashes[at]
    return found


def runs_of_one_host(pages: DataFrame, runs: np.ndarray, size: int) -> np.ndarray:
    """Those of the sorted runs that stand in articles of one host only."""
    if not len(runs):
        return runs
    wanted = pages.sparkSession.sparkContext.broadcast(runs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, GROUP_PAGES):
            hashes, bounds = shingle_hashes(part.column("article"), size)
            at = np.flatnonzero(_held(hashes.view(np.int64), wanted.value))
            host = part.column("host_hash").to_numpy()[np.searchsorted(bounds, at, side="right") - 1]
            pairs = np.unique(np.stack([hashes.view(np.int64)[at], host]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["run", "host_hash"])

    hosts = pages.mapInArrow(search, "run long, host_hash long").groupBy("run")
    single = hosts.agg((F.min("host_hash") == F.max("host_hash")).alias("single")).where("single")
    return np.sort(single.toPandas()["run"].to_numpy(np.int64))


def article_without(words: list[str], at: np.ndarray, own: np.ndarray, size: int) -> list[str]:
    """The words without the passages of `size` or more that lie in own runs and outside the others."""
    gone = under(at[own], size, len(words)) & ~under(at[~own], size, len(words))
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    for first, last in edges.reshape(-1, 2):  # what is shorter only joins a shared run to its neighbours
        gone[first:last] = last - first >= size
    return list(compress(words, ~gone))


def open_boilerplate(free: np.ndarray, at: np.ndarray, pages: np.ndarray, holders: np.ndarray, size: int) -> np.ndarray:
    """Which words of a page without article lie in boilerplate.

    free tells which may be main text. There, a run on two pages only counts where it begins or ends the text.
    """
    main = free[at]
    chosen = ~main
    chosen[main] = not_copied(pages[main], holders[main], max(int(free.sum()) - size + 1, 0))
    some = under(at[chosen], size, len(free))
    own = np.flatnonzero(free & ~some)
    edge = np.ones(len(free), bool)
    if len(own):
        edge[own[0] : own[-1]] = False
    return under(at[chosen & (pages >= SPREAD)], size, len(free)) | some & (edge | ~free)


def extract_main_text(
    pages: DataFrame,
    long_run: int = LONG_RUN,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    group_pages: int = GROUP_PAGES,
) -> DataFrame:
    """page_id, url, text, n_chars, and n_boilerplate for every page.

    text is the article where a page marks one, else all that isn't aside, without
    the runs of long_run words that are boilerplate of the host. In an article, those
    are runs in ARTICLE_SPREAD different articles of the host and in none of another;
    on a page without, runs on SPREAD different pages, or on two where they begin or
    end the text. Pages count as one if their articles are equal, or all words
    of pages without. What makes a page a copy of others for the most part stays; see not_copied.
    Character references are decoded, white space is one space. n_boilerplate counts
    the words of the page, article or not, that lie in repeated runs. A null or empty page has an empty text; a null URL
    has an empty host. Repeated rows and ids get a row each. Other columns are left out.

    One suffix array takes in up to group_pages pages. Runs are counted over all pages
    of a host, so neither that number nor the host's size changes a text.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            article, rest, free = zip(*(page_text(html.as_py()) for html in batch.column("html")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(article, pa.string()),
                    pa.array([" ".join(words) for words in rest], pa.string()),
                    # Beside an article, nothing else may be main text.
                    pa.array([[] if text else own for text, own in zip(article, free, strict=True)], pa.list_(pa.bool_())),
                ],
                names=["page_id", "url", "article", "rest", "free"],
            )

    parsed = rows.mapInArrow(parse, "page_id long, url string, article string, rest string, free array<boolean>")
    own_text = F.when(F.col("article") != "", F.col("article")).otherwise(F.col("rest"))
    parsed = parsed.withColumn("host_hash", F.xxhash64(url_host(F.col("url"))))
    parsed = parsed.withColumn("twin", F.xxhash64("host_hash", own_text)).withColumn("seat", F.monotonically_increasing_id())
    found = stored(parsed, "page-texts", "zstd")
    # Of equal articles, the same page counts in whatever order they come.
    first = F.min(F.struct(F.xxhash64("rest"), "seat"))["seat"].alias("first")
    copies = found.groupBy("twin").agg(first, F.count("*").alias("n")).where("n > 1")
    different = found.join(bounded_broadcast(stored(copies, "page-copies")), "twin", "left").where("first is null or first = seat")
    columns = ["article", "rest", "host_hash", "twin"]
    runs = stored(repeated_runs(different.select(columns), long_run, group_pages), "repeated-runs")
    inside = runs.where(F.col("articles") >= ARTICLE_SPREAD).select("run", "here").toPandas()
    single = runs_of_one_host(found.select(columns), np.unique(inside["run"].to_numpy(np.int64)), long_run)
    single = np.sort(inside["here"].to_numpy(np.int64)[_held(inside["run"].to_numpy(np.int64), single)])
    # All tasks get these, so they are kept short.
    short = [F.col("pages").cast("int"), F.col("articles").cast("int"), F.shiftright("holders", 32).cast("int").alias("holders")]
    table = runs.select("here", *short).toPandas().sort_values("here")
    known = found.sparkSession.sparkContext.broadcast([*(table[name].to_numpy() for name in table.columns), single])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, n_pages, n_articles, holders, single = known.value
        for part in parts_of(batches, group_pages):
            own = page_runs(part, long_run)
            hits = np.flatnonzero(_held(own.here, here))
            row = np.searchsorted(here, own.here[hits])
            telling = np.where(own.inside[hits], n_articles[row] >= ARTICLE_SPREAD, n_pages[row] > 1)
            hits, row = hits[telling], row[telling]
            own_host = _held(own.here[hits], single)
            streams = np.searchsorted(own.bounds, own.start[hits], side="right") - 1
            at = own.start[hits] - own.bounds[streams]
            cuts = np.searchsorted(streams, np.arange(2 * len(part) + 1))
            texts, sizes = part.column("article").to_pylist(), np.diff(own.bounds)
            counts = []
            for k, text in enumerate(texts):
                a, b = (slice(cuts[j], cuts[j + 1]) for j in (k, k + len(part)))
                chosen = not_copied(n_articles[row[a]], holders[row[a]], sizes[k] - long_run + 1)
                in_article, alone = at[a][chosen], own_host[a][chosen]
                if text:
                    masked = under(at[b], long_run, sizes[k + len(part)])
                    if alone.any():
                        texts[k] = " ".join(article_without(text.split(" "), in_article, alone, long_run))
                else:
                    free = np.array(part.column("free")[k].as_py(), bool)
                    masked = open_boilerplate(free, at[b], n_pages[row[b]], holders[row[b]], long_run)
                    texts[k] = " ".join(compress(part.column("rest")[k].as_py().split(" "), free & ~masked))
                counts.append(int(masked.sum() + under(in_article, long_run, sizes[k]).sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=["page_id", "url", "text", "n_boilerplate"],
            )

    cleaned = found.select("page_id", "url", *columns, "free").mapInArrow(clean, "page_id long, url string, text string, n_boilerplate long")
    return cleaned.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_boilerplate")
