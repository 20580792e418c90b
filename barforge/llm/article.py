"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass classifies each block by its length,
the share of its characters inside links and the share of stop words in it: long running
prose is good, menus and notices are bad, and short blocks stay undecided. The second
pass gives undecided blocks the label of their nearest decided neighbours. Blocks inside page
furniture (navigation, footers, forms, comment sections and the like, by tag, role or class
name) are bad from the start; scripts, styles and markup never become text. Pages with hardly any
listed stop word are in other languages: there, length and links alone decide.

Null and empty pages give an empty string.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from had has have he her his in is it its not of on or she that the their they this to was were which will with you
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qu que qui sa se ses son sur un une vous
    als am auch auf aus bei das dem den der des die durch ein eine einem einen einer es für hat im in ist mit nach nicht noch oder sich sie sind und vom von war wird zu zum zur
    al como con de del el ella en era es esta este fue ha hay la las lo los más no para pero por que se ser sin sobre su sus también un una y ya""".split()
)
#: Elements that hold no text of the page, and elements that hold page furniture.
SILENT = frozenset("script style template noscript svg math iframe object canvas head select textarea title".split())
FURNITURE = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Elements whose content is no markup: only their own end tag ends them.
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in ("script", "style", "textarea", "title")}
#: Elements that can stand in a head. Any other ends it, as its end tag is optional. Images stand in its noscript elements.
IN_HEAD = frozenset("base basefont bgsound img link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class names, ids and roles that mark page furniture.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related reply replies
    search share sharing sidebar social sponsor sponsored subscribe widget widgets toolbar""".split()
)
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]++|<""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")
#: Class names that tell what else a page has, as in ``has-sidebar``.
LAYOUT = re.compile(r"(?<![^\s])(?:has|with|without|no)[-_]\S*")
WORD = re.compile(r"[^\W\d_]+")

LONG, SHORT = 200, 70
HIGH_DENSITY, LOW_DENSITY = 0.32, 0.12
MOST_LINKED = 0.5


class Block:
    """Text between two block-level tags, with how much of it is linked and whether it lies in page furniture or in an article."""

    def __init__(self, bad: bool, article: bool, heading: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.bad, self.article, self.heading = bad, article, heading
        self.text = ""


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in order. Unclosed and wrongly nested tags are taken as browsers do, roughly: an end tag closes what is open inside."""
    stack: list[tuple[str, int]] = []  # open elements, and whether each begins page furniture (below 0: how many it takes back)
    bad = article = links = 0
    silent = ""
    blocks: list[Block] = []
    block = Block(False, False, False)
    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        raw, name = token[0], (token[1] or "").lower()
        if name in RAW_END and raw[1] != "/" and not raw.endswith("/>"):
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if silent == "head" and name and raw[1] != "/" and name not in IN_HEAD:
            silent = ""
        if silent:
            if name == silent and raw[1] == "/":
                silent = ""
            continue
        if not name:
            if raw[:2] not in ("<!", "<?"):
                text = html.unescape(raw)
                block.parts.append(text)
                if links:
                    block.linked += len(text.strip())
            continue
        closing = raw[1] == "/"
        if not closing and name in SILENT and not raw.endswith("/>"):
            silent = name
            continue
        if name == "br":
            block.parts.append(" ")
            continue
        if closing:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), -1)
            if opened >= 0:
                for tag, mark in stack[opened:]:
                    bad -= mark
                    article -= tag in ("article", "main")
                    links -= tag == "a"
                del stack[opened:]
        elif name not in VOID and not raw.endswith("/>"):
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
                bad -= stack.pop()[1]  # these close the one before them
            names = " ".join(x for m in NAMES.findall(token[2]) for x in m if x).lower() if token[2] else ""
            if name in ("html", "body") or name == "header" and article:
                mark = 0
            elif name in ("article", "main"):
                # A form around an article is the whole page's, so it marks nothing inside.
                mark = 0 if article else -sum(m for tag, m in stack if tag == "form")
            else:
                mark = int(name in FURNITURE or bool(names) and not MARKS.isdisjoint(PARTS.findall(LAYOUT.sub("", names))))
            stack.append((name, mark))
            bad += mark
            article += name in ("article", "main")
            links += name == "a"
        if name not in INLINE:
            blocks.append(block)
            heading = not closing and name[0] == "h" and name[1:].isdigit()
            block = Block(bad > 0, article > 0, heading)
    blocks.append(block)
    for b in blocks:
        b.text = " ".join("".join(b.parts).split())
    return [b for b in blocks if b.text]


def density_of(text: str) -> float:
    """The share of listed stop words."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def has_listed_language(blocks: list[Block]) -> bool:
    """Whether the longer blocks outside page furniture hold more than a few listed stop words, weighted by length."""
    texts = [b.text for b in blocks if not b.bad and len(b.text) >= SHORT and b.linked <= MOST_LINKED * len(b.text)]
    return sum(len(t) * density_of(t) for t in texts) >= LOW_DENSITY / 2 * sum(map(len, texts))


def first_pass(block: Block, listed: bool = True) -> bool | None:
    """Good, bad, or None where a block is too short to tell. Stop words count only if the page's language is ``listed``."""
    if block.bad or not block.article and ("©" in block.text or "all rights reserved" in block.text.lower()):
        return False
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return False
    if size < SHORT:
        return None
    if not listed:
        return True
    density = density_of(block.text)
    if density >= HIGH_DENSITY or size >= LONG and density >= LOW_DENSITY:
        return True
    # Prose-length blocks without stop words may be tables or code inside an article, or keyword lists outside one.
    return None if block.article or density >= LOW_DENSITY else False


def main_text(page: str | None) -> str:
    """The article's blocks, one per line."""
    blocks = blocks_of(page or "")
    listed = has_listed_language(blocks)
    labels = [first_pass(b, listed) for b in blocks]
    # Page furniture is told by its markup, so it says nothing about what stands beside it.
    decided = [i for i, x in enumerate(labels) if x is not None and not blocks[i].bad]
    good = []
    after = 0
    for i, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            # Inside an article element only blocks of that element are neighbours: what surrounds it says nothing about it.
            near = [decided[j] for j in (after - 1, after) if 0 <= j < len(decided) and blocks[decided[j]].article == block.article]
            votes = [labels[j] for j in near]
            if len(set(votes)) == 2:
                # A heading belongs to what follows it; other blocks to the nearer side, the text before if both are as near.
                label = votes[1] if block.heading else votes[0] if i - near[0] <= near[1] - i else votes[1]
            else:
                label = votes[0] if votes else True
        if label:
            good.append(block.text)
    return "\n".join(good)


def extract(page: Column) -> Column:
    """Main text of whole HTML pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(page)
