"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from one template. Their token streams are aligned one
after another into a wrapper, a regular expression without unions: where two
streams differ, the extra tokens become an optional group, neighbours of the same
shape become a repeated group, and every text becomes a slot. Partitions
build a wrapper of their own pages for each host, and the wrappers are aligned in
turn, so the pages of a large host never meet in one task. Slots of the article
are then told from menus, notices, adverts and other furniture, and every page is
read through its host's wrapper. On pages without an article, blocks of text that
nearly all such pages of the host repeat belong to the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template|xmp)\b(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
NAME = re.compile(r"[a-z]+", re.IGNORECASE)

# Elements without content, those that start a new block of text, and those that end an open paragraph.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# An element of the first kind ends an open one of the second kind.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"table", "ul", "ol", "dl", "select"}

# Furniture of a page by element, and by a class, id or role made of such words and words for places and parts.
FURNITURE = set("aside button dialog footer form head menu nav select svg".split())
FURNITURE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo recommended related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PARTS = set(
    "area bar block bottom box button buttons column container content form global group header icon icons inner item items label left link "
    "links list main module outer page panel post posts primary right row secondary section site slot text title top unit wrap wrapper".split()
)
# Wrappers have this many levels; of the elements further in, one more level says what they are.
DEEPEST = 80
# A block is template text when this share of a host's pages without an article, and more than one page, have it.
TEMPLATE_PERCENT = 90

# A wrapper node: name, optional, repeated, children.
NAMED, OPTIONAL, REPEATED, CHILDREN = range(4)


def symbol(tag: str, attrs: str) -> str:
    """Element name with its classes, id and role; numbers in them vary from page to page and are left out."""
    if not attrs:
        return tag
    names = {"-".join(NAME.findall(n)).lower() for _, v in ATTRIBUTE.findall(attrs) for n in v.strip("\"'").split()}
    return ".".join([tag, *sorted(names - {""})])


def is_article(name: str) -> bool:
    tag, *names = name.split(".")
    return tag in ("article", "main") or "articlebody" in names or tag == "div" and any("main" in n.split("-") for n in names)


def is_named_furniture(name: str) -> bool:
    """Whether a whole class, id or role says so: cookie-notice and main-nav do, share-economy and no-sidebar don't."""
    for words in (set(n.split("-")) for n in name.split(".")[1:]):
        if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | PARTS:
            return True
    return False


def told_by(name: str, outer: str) -> str:
    """The element that tells what a text in ``name`` is, given the one for the element around it; empty if none does.

    Furniture by element holds for all within; furniture by name gives way to an article within.
    """
    tag = name.split(".")[0]
    if outer in FURNITURE:
        return outer
    if tag in FURNITURE:
        return tag
    named = is_named_furniture(name)
    if tag in ("article", "main"):
        return outer if named and outer == "div.ad" else "article"
    if named or tag == "header" and outer != "article":
        return "div.ad"
    return "article" if is_article(name) else outer


def read(page: str) -> Iterator[tuple[list[str], str, bool]]:
    """Texts of a page with the names of the open elements, and whether a new block begins before them.

    Elements deeper than a wrapper goes are shortened to the one that tells what the text is.
    """
    tags, names, fresh = [], [], True
    deep: list[str] = []  # for each open element below DEEPEST, what tells of its texts

    def place() -> list[str]:
        return [*names[:DEEPEST], deep[-1]] if deep and deep[-1] else names[:DEEPEST]

    for m in TOKEN.finditer(page):
        kind = m.lastgroup
        if kind == "text":
            yield place(), html.unescape(m["text"]), fresh
            fresh = False
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                if tag in tags:
                    at = len(tags) - 1 - tags[::-1].index(tag)
                    fresh = fresh or not BLOCKS.isdisjoint(tags[at:])
                    del tags[at:], names[at:], deep[max(0, at - DEEPEST) :]
                continue
            if tag == "br":
                yield place(), " ", fresh
                fresh = False
                continue
            if tag in BLOCKS:
                fresh = True
                ends = ENDED_BY.get(tag, {"p"})
                for at in range(len(tags) - 1, -1, -1):
                    if tags[at] in ends:
                        del tags[at:], names[at:], deep[max(0, at - DEEPEST) :]
                        break
                    if tags[at] in SCOPES or (tags[at] in BLOCKS and ends == {"p"}):
                        break
            if tag not in EMPTY and not m["attrs"].rstrip().endswith("/"):
                tags.append(tag)
                names.append(symbol(tag, m["attrs"]))
                if len(names) > DEEPEST:
                    deep.append(told_by(names[-1], deep[-1] if deep else ""))


def blocks(page: str) -> Iterator[list[tuple[str, str]]]:
    """Texts of a page with the paths of their elements, block by block."""
    block: list[tuple[str, str]] = []
    for names, text, fresh in read(page):
        if fresh and block:
            yield block
            block = []
        block.append(("".join(f"/{n}" for n in names), text))
    if block:
        yield block


def digest(block: list[tuple[str, str]]) -> int | None:
    """Number for the whole text of a block and its place; None for white space."""
    text = " ".join("".join(t for _, t in block).split())
    if not text:
        return None
    place = next(path for path, t in block if t.strip())
    found = hashlib.blake2b(f"{place}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(found.digest(), "big", signed=True)


def fold(children: list[list]) -> list[list]:
    """Make neighbours of the same shape, alone or in rows of two or three, one repeated group."""
    out: list[list] = []
    for child in children:
        out.append(child)
        for unit in (1, 2, 3):
            a, b = out[-2 * unit : -unit], out[-unit:]
            if len(a) == unit and [x[NAMED] for x in a] == [x[NAMED] for x in b]:
                del out[-unit:]
                for x, y in zip(a, b):
                    merge(x, y)
                    x[REPEATED] = 1
                break
    return out


def merge(a: list, b: list) -> None:
    """Take what node ``b`` shows of the same element into ``a``."""
    a[OPTIONAL] |= b[OPTIONAL]
    a[REPEATED] |= b[REPEATED]
    a[CHILDREN] = align(a[CHILDREN], b[CHILDREN])


def align(left: list[list], right: list[list]) -> list[list]:
    """Align two streams of elements; what only one of them has becomes optional."""
    a, b = [x[NAMED] for x in left], [x[NAMED] for x in right]
    if a == b:
        for x, y in zip(left, right):
            merge(x, y)
        return left
    out = []
    for what, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if what == "equal":
            for x, y in zip(left[i:j], right[k:m]):
                merge(x, y)
            out += left[i:j]
        else:
            for x in [*left[i:j], *right[k:m]]:
                x[OPTIONAL] = 1
                out.append(x)
    return fold(out)


def page_wrapper(page: str) -> list:
    """The wrapper that fits one page alone."""
    root = ["", 0, 0, []]
    path: list[list] = [root]

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node[CHILDREN] = fold(node[CHILDREN])

    for names, text, _ in read(page):
        if text.isspace():
            continue
        same = 0
        while same < min(len(names), len(path) - 1) and path[same + 1][NAMED] == names[same]:
            same += 1
        close(same + 1)
        for name in names[same:]:
            node = [name, 0, 0, []]
            path[-1][CHILDREN].append(node)
            path.append(node)
        path[-1][CHILDREN].append(["#", 0, 0, []])
    close(0)
    return root


def is_furniture(node: list) -> bool:
    """By element always; by name unless the article lies within. An article, main part or body is none by name."""
    tag = node[NAMED].split(".")[0]
    named = tag not in ("article", "main", "body") and is_named_furniture(node[NAMED])
    return tag in FURNITURE or named and not holds_article(node)


def holds_article(node: list) -> bool:
    """Whether an article lies within; those named as comments or teasers, as in a list of them, don't count."""
    return any(
        not is_furniture(c) and (is_article(c[NAMED]) and not is_named_furniture(c[NAMED]) or holds_article(c)) for c in node[CHILDREN]
    )


def article_slots(wrapper: list) -> dict[str, list[str]]:
    """Paths of the text slots to read: within articles, and, for pages without one, in the rest of the body."""
    found: dict[str, list[str]] = {"article": [], "body": []}
    waiting = [(wrapper, "", False)]
    while waiting:
        node, path, inside = waiting.pop()
        for child in node[CHILDREN]:
            name = child[NAMED]
            if name == "#":
                if inside:
                    found["article"].append(path)
                else:
                    found["body"].append(path)
            elif not is_furniture(child) and (inside or name.split(".")[0] != "header" or holds_article(child)):
                waiting.append((child, f"{path}/{name}", inside or is_article(name)))
    return {k: sorted(set(v)) for k, v in found.items()}


@lru_cache(maxsize=256)
def _slots(rule: str) -> tuple[frozenset[str], frozenset[str], frozenset[int]]:
    found = json.loads(rule)
    return frozenset(found["article"]), frozenset(found["body"]), frozenset(found.get("template", ()))


def main_text(page: str | None, rule: str) -> str:
    """Blocks of the article in page order, white space inside and between them as single spaces.

    A page without an article gives the rest of its body less the template's text,
    or with it where nothing else is left, as on copies of one page.
    """
    article, body, template = _slots(rule)
    found = list(blocks(page or ""))

    def read_slots(slots: frozenset[str], left_out: frozenset[int] = frozenset()) -> str:
        texts = ("".join(t for path, t in b if path in slots) for b in found if not left_out or digest(b) not in left_out)
        return " ".join(" ".join(texts).split())

    return read_slots(article) or read_slots(body, template) or read_slots(body)


def infer_wrappers(pages: DataFrame, salts: int = 16) -> DataFrame:
    """What to read for each host (columns host and rule) from columns host and html."""
    spark = pages.sparkSession

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests of the blocks of pages without an article, and then a wrapper for each host with the number of such pages."""

        def rows(hosts: list, wrappers: list, counts: list, texts: list) -> pa.RecordBatch:
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip((hosts, wrappers, counts, texts), kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["host", "wrapper", "pages", "text"])

        found: dict[str, list] = {}
        for batch in batches:
            of, texts = [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                wrapper = page_wrapper(page or "")
                plain = bool(wrapper[CHILDREN]) and not article_slots(wrapper)["article"]
                if plain:
                    new = {digest(b) for b in blocks(page)} - {None}
                    of += [host] * len(new)
                    texts += new
                if host in found:
                    merge(found[host][0], wrapper)
                    found[host][1] += plain
                else:
                    found[host] = [wrapper, int(plain)]
            yield rows(of, [None] * len(of), [None] * len(of), texts)
        hosts = list(found)
        yield rows(hosts, [json.dumps(found[h][0]) for h in hosts], [found[h][1] for h in hosts], [None] * len(hosts))

    def together(rows: pd.DataFrame) -> list:
        wrappers = map(json.loads, sorted(rows["wrapper"]))
        first = next(wrappers)
        for w in wrappers:
            merge(first, w)
        return first

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(together(rows))]})

    def conclude(rows: pd.DataFrame) -> pd.DataFrame:
        slots = article_slots(together(rows))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "article": [slots["article"]], "body": [slots["body"]]})

    folder = fresh_dir(spark, "page-parts")
    parts = pages.select("host", "html").mapInArrow(local, "host string, wrapper string, pages bigint, text bigint")
    parts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts))).write.parquet(folder)
    stored = spark.read.schema("host string, wrapper string, pages bigint, text bigint, salt int").parquet(folder)

    wrappers = stored.filter("wrapper is not null")
    combined = wrappers.select("host", "wrapper", "salt").groupBy("host", "salt").applyInPandas(combine, "host string, wrapper string")
    slots = combined.groupBy("host").applyInPandas(conclude, "host string, article array<string>, body array<string>")
    repeated = stored.filter("text is not null").groupBy("host", "text").agg(F.count("*").alias("n")).filter("n > 1")
    plain = wrappers.groupBy("host").agg(F.sum("pages").alias("pages"))
    template = repeated.join(plain, "host").filter(100 * F.col("n") >= TEMPLATE_PERCENT * F.col("pages"))
    template = template.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("template"))
    return slots.join(template, "host", "left").select("host", F.to_json(F.struct("article", "body", "template")).alias("rule"))


def extract_articles(
    pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Main text of every page: key, url, text and n_chars, one row per input row.

    Null or empty pages give empty text. Pages without a readable address share
    one wrapper. The table of hosts is broadcast while it is smaller than
    ``broadcast_bytes``, and joined by a shuffle beyond.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).cast("string").alias("html"), host.alias("host"))
    folder = fresh_dir(spark, "wrappers")
    infer_wrappers(rows).write.parquet(folder)
    rules = spark.read.schema("host string, rule string").parquet(folder)
    size = rules.agg(F.sum(F.length("rule") + F.length("host") + 64)).first()[0] or 0
    ruled = rows.join(F.broadcast(rules) if size < broadcast_bytes else rules, "host").select("key", "url", "html", "rule")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(p, r) for p, r in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=["key", "url", "text", "n_chars"],
            )

    kinds = [ruled.schema[c].dataType.simpleString() for c in ("key", "url")]
    found = ruled.mapInArrow(run, f"key {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
    return found.withColumnsRenamed({"key": key} | ({"url": url} if url != "url" else {}))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))
