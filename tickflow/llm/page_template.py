"""Main text of web pages, through the template that pages of a host share.

The tokens of a page are its elements and the texts between its tags, each with
the path of elements around it. Tokens that stand on the same pages of a host have
equal occurrence vectors and form an equivalence class. Elements that occur once on
most pages are the host's template, nested as their paths are; texts in the class of
an element around them belong to it, as they stand wherever that element does. What
varies between them are the template's slots. The element that holds the article is
found once per host, from all its pages, so a page with a very short article is read
like the others, and the slots inside it are the article.

Hosts with few different pages say little about their template and share one,
without texts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.joins import lookup_join
from tickflow.session import stage

# Hosts with fewer different pages keep texts that stand on all of them.
MIN_PAGES = 5
MIN_SUPPORT = 0.5

# Share of a container's text that a smaller one must hold to replace it.
MAIN_SHARE = 0.8

# As in browsers, a quote only opens a value right after a =, and a tag that never ends takes the rest.
ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+|[^>=])*+"
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong"
    " sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td center".split())
# Further elements that may stand around a page's whole content or a fixed part of it.
HOLDERS = CONTAINERS | frozenset("form table ul ol dl".split())

# Elements that seldom belong to an article, and words of classes, ids and roles that say the same.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
# Ends the step of such an element in a path.
ASIDE_MARK = "!"
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar complementary widget related recommended footer contentinfo masthead notice alert cookie"
    " cookies consent gdpr popup modal newsletter subscribe signup login search share sharing social comment"
    " comments disqus replies respond pagination pager".split()
)
# Words that say nothing about the content, as in site-nav or comment-list.
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons column container group inner item items left link links list outer"
    " page panel right row section site slot top unit user wrap wrapper".split()
)


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role as a whole names something beside an article, as ad-slot but not ad-free does."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def pieces(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Every text and element end of a page: path, text, whether a block ends here, element opened.

    The path names the open elements with their classes, and marks those that
    seldom belong to an article.
    """
    stack: list[tuple[str, str]] = []
    for m in PIECE.finditer(page):
        _, closing, name, attributes, text = m.groups()
        if text is not None:
            yield stack[-1][1] if stack else "", text, False, ""
            continue
        if name is None:
            continue
        name = name.lower()
        opened = ""
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        else:
            if name in ("p", "li", "tr", "td", "option") and (name, name) in [(s[0], name) for s in stack[-3:]]:
                while stack[-1][0] != name:
                    stack.pop()
                stack.pop()
            labels = [(k.lower(), a or b or c) for k, a, b, c in NAMES.findall(attributes)] if attributes else []
            classes = ".".join(sorted(v.replace("/", "_") for k, vs in labels if k == "class" for v in vs.split()))
            opened = f"{stack[-1][1] if stack else ''}/{name}{'.' if classes else ''}{classes}"
            named = any(names_aside(v) for _, vs in labels for v in vs.split())
            outside = name == "header" and "/article" not in opened and "/main" not in opened
            if (name in ASIDE or outside or named) and name not in ("html", "body"):
                opened += ASIDE_MARK
            if name not in VOID and not attributes.endswith("/"):
                stack.append((name, opened))
        yield stack[-1][1] if stack else "", "", name not in INLINE, opened


def above(path: str) -> list[str]:
    """The paths of an element and of all elements around it, outermost first."""
    return [path[: m.start()] for m in re.finditer("/|$", path) if m.start()]


def tag(path: str) -> str:
    """The name of a path's last element."""
    return path.rsplit("/", 1)[-1].split(".", 1)[0].rstrip(ASIDE_MARK)


def around_articles(found: list[tuple[str, str, bool, str]]) -> set[str]:
    """The elements of a page that are or hold an article or main element."""
    articles = {o for *_, o in found if o and o[-1] != ASIDE_MARK and tag(o) in ("article", "main")}
    return {p for a in articles for p in above(a)}


def text_token(path: str, text: str) -> int:
    """A number for a text at its path, whatever its white space; 0 without a letter or digit."""
    if not any(c.isalnum() for c in text):
        return 0
    joined = f"{path}\0{' '.join(text.split())}".encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), "big", signed=True)


def outline(page: str) -> dict[tuple[str, int], tuple[int, int]]:
    """How often each token of a page occurs, and the characters inside it.

    Tokens are containers and headings, with the number 0, and texts. The text of
    an element that seldom belongs to an article counts for it, but not for those around it.
    """
    found = list(pieces(page))
    count, held, texts = Counter(), Counter(), Counter()
    for path, text, _, opened in found:
        if opened:
            count[opened] += 1
        if text := text.strip():
            held[path] += len(text)
            if token := text_token(path, text):
                texts[path, token] += 1
    articles = around_articles(found)
    inside = defaultdict(int)
    for path, n in held.items():
        for step in reversed(above(path)):
            inside[step] += n
            if step[-1] == ASIDE_MARK and step not in articles:
                break
    elements = {(p, 0): (n, inside[p]) for p, n in count.items() if tag(p) in HOLDERS or tag(p) in ("h1", "h2")}
    return elements | {t: (n, 0) for t, n in texts.items()}


def main_path(template: pd.DataFrame) -> str:
    """The element of a template that holds the article.

    From the outermost element down, a container gives way to one inside it that
    holds most of its text, unless a heading would be left behind. One that by its name
    seldom belongs to an article is entered only if no other one holds the text.
    """
    template = template.sort_values("path")
    name = template["path"].map(tag)
    aside = template["path"].str.endswith(ASIDE_MARK)
    containers = template[name.isin(CONTAINERS) | (aside & (name == "form"))]
    headings = template["path"][name.isin(["h1", "h2"]) & ~aside]
    here, held = "", float("inf")
    while True:
        within = containers[containers["path"].str.startswith(here + "/")]
        marked = within["path"].str.endswith(ASIDE_MARK)
        # What stands in a marked element inside this one is reached through that element.
        hidden = within["path"].str.slice(len(here)).str.contains(f"{ASIDE_MARK}/", regex=False)
        entered = ""
        for inner, whole in ((within[~marked & ~hidden], 0), (within[marked & ~hidden], 1), (within[~marked & hidden], 1)):
            depth = inner["path"].str.count("/")
            inner = inner[depth == depth.min()]
            if inner.empty:
                continue
            best = inner.loc[inner["chars"].idxmax()]
            left = headings[headings.str.startswith(here + "/") & ~headings.str.startswith(best["path"] + "/")]
            if not here or (best["chars"] >= MAIN_SHARE * (held + whole * best["chars"]) and not len(left)):
                entered = best["path"]
                break
        if not entered:
            return here
        here, held = entered, best["chars"]


def fixed_texts(template: pd.DataFrame) -> list[int]:
    """The texts of a template: those in the equivalence class of an element around them."""
    fixed = []
    for _, same in template.groupby("vector"):
        elements = set(same["path"][same["token"] == 0])
        texts = same[same["token"] != 0]
        fixed += [t for p, t in zip(texts["path"], texts["token"]) if not elements.isdisjoint(above(p))]
    return fixed


def main_text(page: str, path: str | None, fixed: Collection[int] = ()) -> str:
    """Text of the blocks under ``path``, or of the whole page if it has no such element.

    Left out are the ``fixed`` texts and elements that seldom belong to an article,
    unless they stand around ``path`` or around an article or main element.
    """
    found = list(pieces(page))
    under = bool(path) and any(o == path for *_, o in found)
    whole = around_articles(found) | set(above(path or ""))
    kept: dict[str, bool] = {}
    blocks, current, cut = [], [], False
    for here, text, ends, _ in [*found, ("", "", True, "")]:
        if ends:
            block = " ".join(html.unescape("".join(current)).split())
            # Separators between fixed texts go with them.
            if block and not (cut and not any(c.isalnum() for c in block)):
                blocks.append(block)
            current, cut = [], False
        if text:
            if here not in kept:
                inside = not under or here == path or here.startswith(path + "/")
                kept[here] = inside and not any(p[-1] == ASIDE_MARK and p not in whole for p in above(here))
            if kept[here]:
                if fixed and text_token(here, text) in fixed:
                    cut = True
                    current.append(" ")
                else:
                    current.append(text)
    return " ".join(blocks)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The article of every page, without what surrounds it.

    Returns one row per input row: the id, the url and ``text``: blocks in page
    order joined by a space, with white space inside them made single and
    character references decoded. Null and empty pages give an empty text, as do
    pages without text outside menus, notices and the like. Pages without a url
    count among the hosts with few pages. Repeated rows and null ids are read like any
    other row. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.coalesce(F.col(html_col), F.lit("")).alias("_html"),
        host.alias("_host"),
    )

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, paths, tokens, counts, chars = [], [], [], [], []
            for i, page in enumerate(batch["_html"].to_pylist()):
                for (path, token), (count, held) in outline(page).items():
                    row.append(i)
                    paths.append(path)
                    tokens.append(token)
                    counts.append(count)
                    chars.append(held)
            row = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["_host"].take(row), batch["_page"].take(row), pa.array(paths, pa.string()),
                 pa.array(tokens, pa.int64()), pa.array(counts, pa.int32()), pa.array(chars, pa.int64())],
                ["_host", "_page", "path", "token", "count", "chars"],
            )

    page = F.xxhash64("_html").alias("_page")
    sizes = stage(
        rows.groupBy("_host", page).agg(F.count("*").alias("_n"))
        .groupBy("_host").agg(F.sum("_n").alias("_pages"), F.count("*").alias("_different")),
        "host-pages",
    )
    # Copies of one page don't tell its article from its template.
    few = (F.col("_different") < MIN_PAGES) | (F.col("_host") == "")
    # The pages that have a token, as a sum that any order and grouping leaves equal.
    vector = F.sum(F.col("_page").cast("decimal(20,0)")).alias("vector")
    by_host = (
        rows.select("_host", "_html", page)
        .mapInArrow(outlined, "_host string, _page bigint, path string, token bigint, count int, chars bigint")
        .groupBy("_host", "path", "token")
        .agg(
            vector, F.count("*").alias("pages"), F.sum("count").alias("count"), F.sum("chars").alias("chars"),
            (F.min("count") == F.max("count")).alias("_even"),
        )
    )
    fixed = ~few & F.col("_even") & (F.col("pages") >= MIN_SUPPORT * F.col("_pages"))
    by_template = stage(
        by_host.join(sizes, "_host")
        .filter((F.col("token") == 0) | fixed)
        .withColumn("_site", F.when(few, F.lit("")).otherwise(F.col("_host")))
        .groupBy("_site", "path", "token")
        .agg(*[F.sum(c).alias(c) for c in ("vector", "pages", "count", "chars")]),
        "page-tokens",
    )
    site_pages = sizes.groupBy(F.when(few, F.lit("")).otherwise(F.col("_host")).alias("_site")).agg(
        F.sum("_pages").alias("_all")
    )
    # An element of the template occurs once on each page that has it, and on most pages.
    frequent = by_template.join(site_pages, "_site").filter(
        (F.col("pages") >= MIN_SUPPORT * F.col("_all")) & ((F.col("count") == F.col("pages")) | (F.col("token") != 0))
    )

    def chosen(site: pd.DataFrame) -> pd.DataFrame:
        path = main_path(site[site["token"] == 0])
        return pd.DataFrame({"_site": [site["_site"].iloc[0]], "_path": [path], "_fixed": [fixed_texts(site)]})

    templates = stage(
        frequent.select("_site", "path", "token", "chars", F.col("vector").cast("string").alias("vector"))
        .groupBy("_site").applyInPandas(chosen, "_site string, _path string, _fixed array<bigint>"),
        "page-templates",
    )

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("_html", "_path", "_fixed")]
            texts = [main_text(page, path, frozenset(fixed or ())) for page, path, fixed in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_url"], pa.array(texts, pa.string())], [id_col, url_col, "text"]
            )

    of_host = stage(
        sizes.withColumn("_site", F.when(few, F.lit("")).otherwise(F.col("_host")))
        .join(templates, "_site", "left")
        .select("_host", "_path", "_fixed"),
        "host-templates",
    )
    id_type = rows.schema["_id"].dataType.simpleString()
    return lookup_join(rows, of_host, ["_host"], "left").mapInArrow(
        extracted, f"`{id_col}` {id_type}, `{url_col}` string, text string"
    )
