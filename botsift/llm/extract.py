"""Main text of web pages, from page templates deduced per host.

Tokens of a page are its containers and its text blocks, each named by its
path.  Tokens that occur the same number of times on the same pages of a host
form an equivalence class.  Classes with enough support are the host's
template: their texts are furniture, and their containers, nested by path,
leave slots.  The innermost slot that holds most of the host's text is the main
one.  Names and tags that suggest furniture are hints, which never remove a
container that holds the main slot.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from hashlib import md5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.columns import with_columns
from botsift.sources.tables import kept
from botsift.llm.reputation import url_host

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?][^>]*>", re.S | re.I)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code del em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body div article main section nav header footer aside form ul ol dl table figure details "
                       "dialog menu".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav footer aside dialog menu".split())
#: Words of a page's head; an article has a head too, which belongs to it.
HEAD_NAMES = frozenset(["header", "masthead"])
#: Words in a class, id or role that suggest that a container is furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


Path = tuple[str, ...]
#: Path of a text block, its hints (length of the path to a container, kind of hint), and the text.
Block = tuple[Path, tuple[tuple[int, str], ...], str]


def container_name(tag: str, attributes: str) -> tuple[str, str]:
    """Name of a container with its classes, numbers left out, and what suggests that it is furniture: tag, name, head or nothing."""
    hints = " ".join(x for m in HINTS.finditer(attributes) for x in m.groups() if x)
    names = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", hints).lower()))
    kind = ""
    if tag in FURNITURE:
        kind = "tag"
    elif tag not in ("html", "body", "article", "main"):
        kind = "name" if tag == "form" or names & FURNITURE_NAMES else "head" if tag == "header" or names & HEAD_NAMES else ""
    return re.sub(r"[0-9]+", "0", f"{tag}.{hints}" if hints else tag), kind


def page_blocks(page: str) -> list[Block]:
    """Blocks of text of a page, in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, str]] = []  # tag, name, hint
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        if pieces:
            text = " ".join(entities.unescape("".join(pieces)).split())
            if text:
                blocks.append((tuple(name for _, name, _ in stack), tuple((k, hint) for k, (_, _, hint) in enumerate(stack, 1) if hint), text))
            pieces.clear()

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag and tag not in INLINE:
            close_block()
            if tag in CONTAINERS and not m[2]:
                name, hint = container_name(tag, m[4])
                if hint == "head" and any(open_tag in ARTICLE for open_tag, _, _ in stack):
                    hint = ""
                stack.append((tag, name, hint))
            elif tag in CONTAINERS and any(tag == open_tag for open_tag, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    pieces.append(page[at:])
    close_block()
    return blocks


def text_token(path: Path, text: str) -> str:
    return "text " + md5(">".join((*path, text)).encode()).hexdigest()[:16]


def chars_below(blocks: list[Block]) -> Counter:
    """Characters of text below each path."""
    chars: Counter = Counter()
    for path, _, text in blocks:
        for depth in range(len(path) + 1):
            chars[path[:depth]] += len(text)
    return chars


def without_furniture(blocks: list[Block], slot: Path = (), confirmed: set[str] | None = None) -> list[Block]:
    """Blocks outside containers that are furniture by their hints.

    Names count only for containers in ``confirmed``, if given.  A container
    that holds the main slot is never furniture; on pages without that slot,
    neither is one that is named so but holds an article, or half of the text
    of a page without articles.
    """
    has_slot = bool(slot) and any(path[:len(slot)] == slot for path, _, _ in blocks)
    chars = chars_below([b for b in blocks if all(kind != "tag" for _, kind in b[1])])
    holds_article = {path[:k] for path, _, _ in blocks for i, name in enumerate(path) if name.partition(".")[0] in ARTICLE for k in range(i + 1)}

    def furniture(path: Path, k: int, kind: str) -> bool:
        container = path[:k]
        if container == slot[:k]:
            return False
        if kind == "tag":
            return True
        if confirmed is not None and ">".join(container) not in confirmed:
            return False
        if has_slot:
            return kind == "name" or path[:len(slot)] != slot
        return container not in holds_article and (bool(holds_article) or 2 * chars[container] < chars[()])

    return [b for b in blocks if not any(furniture(b[0], k, kind) for k, kind in b[1])]


def page_tokens(pages: list[bytes | None]) -> tuple[list]:
    """Tokens of each page: name, occurrences, depth of containers, whether their name is a hint, characters below them."""
    out = []
    for page in pages:
        blocks = page_blocks((page or b"").decode("utf-8", "replace"))
        body = without_furniture(blocks)
        chars = chars_below(body)
        named = {path[:k] for path, hints, _ in blocks for k, kind in hints if kind != "tag"}
        texts = Counter(text_token(path, text) for path, _, text in body)
        out.append([{"token": ">".join(p), "n": 1, "depth": len(p), "named": p in named, "chars": chars[p]} for p in {*chars, *named}]
                   + [{"token": t, "n": n, "depth": -1, "named": False, "chars": 0} for t, n in texts.items()])
    return (out,)


def host_templates(pages: DataFrame, html: str, least_pages: int, slot_share: float) -> DataFrame:
    """One row per host with text: ``slot``, the path of its main slot, ``furniture``, its template's text
    tokens, and ``confirmed``, its recurring containers with names of furniture (null if the host has too few pages)."""
    tokens = (
        with_columns(pages.select("_host", html), "tokens ARRAY<STRUCT<token: STRING, n: INT, depth: INT, named: BOOLEAN, chars: BIGINT>>",
                     page_tokens, html)
        .select("_host", F.xxhash64(html).alias("_page"), F.explode("tokens").alias("t")).select("_host", "_page", "t.*")
        # A page that was collected more than once counts once.
        .groupBy("_host", "token", "depth", "_page").agg(F.max("n").alias("n"), F.max("named").alias("named"), F.max("chars").alias("chars"))
        .groupBy("_host", "token", "depth")
        # The occurrence vector, folded into one number.
        .agg(F.bit_xor(F.xxhash64("_page", "n")).alias("vector"), F.count("*").alias("support"), F.max("named").alias("named"),
             F.sum("chars").alias("chars"))
        .where((F.col("depth") >= 0) | (F.col("support") >= least_pages))
    )
    tokens = kept(tokens)
    frame = tokens.where("depth = 0").select("_host", F.col("support").alias("_pages"), F.col("chars").alias("_chars"))
    framed = F.max(F.col("depth") >= 0).over(Window.partitionBy("_host", "vector", "support"))
    slot = (F.col("depth") >= 0) & (F.col("support") * 2 >= F.col("_pages")) & (F.col("chars") >= F.col("_chars") * slot_share)
    # Copies of an article recur too, but not on most pages, and they bring no containers of their own.
    furniture = (F.col("depth") < 0) & (F.col("support") * F.when(F.col("_framed"), 5).otherwise(2) >= F.col("_pages"))
    confirmed = F.col("named") & (F.col("support") >= least_pages)
    return (
        tokens.withColumn("_framed", framed).join(frame, "_host").where(slot | furniture | confirmed).groupBy("_host").agg(
            F.max_by(F.when(slot, F.col("token")), F.when(slot, F.struct("depth", "chars"))).alias("slot"),
            F.collect_list(F.when(furniture, F.col("token"))).alias("furniture"),
            F.when(F.max("_pages") >= least_pages, F.collect_list(F.when(confirmed, F.col("token")))).alias("confirmed")))


def main_text(page: str, slot: Path, furniture: set[str], confirmed: set[str] | None, slot_share: float) -> str:
    """Text in the host's main slot without the template's texts; on pages that have most text elsewhere, in their own innermost slot.

    Texts of the template that make up most of the slot are an article that many pages hold, and stay.
    """
    whole = without_furniture(page_blocks(page), slot, confirmed)
    body = [b for b in whole if text_token(b[0], b[2]) not in furniture]
    chars = chars_below(body)
    if 2 * chars[slot] < chars_below(whole)[slot]:
        body = [b for b in whole if b[0][:len(slot)] == slot or text_token(b[0], b[2]) not in furniture]
        chars = chars_below(body)
    if chars[slot] < (1 - slot_share) * chars[()]:
        slot = max((p for p, n in chars.items() if n >= slot_share * chars[()]), key=len)
    return "\n\n".join(text for path, _, text in body if path[:len(slot)] == slot)


def extract_text(pages: DataFrame, *, url: str = "url", html: str = "html", least_pages: int = 5,
                 slot_share: float = 0.6) -> DataFrame:
    """``pages`` with ``main_text``, the article of each page.

    Blocks are joined by an empty line; white space inside a block is one
    space.  Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out.  So is a text that stands
    in the same place on ``least_pages`` pages of its host or more, if these are
    half of its pages with text, or a fifth that also share a container, and if
    such texts aren't most of what the page has to say.  Null and empty pages
    have an empty text; pages without a url share one template; repeated pages
    count once.
    """
    hosted = pages.withColumn("_host", url_host(F.col(url)))
    templates = kept(host_templates(hosted, html, least_pages, slot_share))

    def extract(sources, slots, furniture, confirmed):
        return ([main_text((s or b"").decode("utf-8", "replace"), tuple(t.decode().split(">")) if t else (), set(f or ()),
                           None if c is None else set(c), slot_share)
                 for s, t, f, c in zip(sources, slots, furniture, confirmed, strict=True)],)

    made = {"slot": "_slot", "furniture": "_furniture", "confirmed": "_confirmed"}
    hosted = hosted.join(templates.withColumnsRenamed(made), "_host", "left")
    return with_columns(hosted, "main_text STRING", extract, html, *made.values()).drop("_host", *made.values())
